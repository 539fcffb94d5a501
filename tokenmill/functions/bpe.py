"""Byte-level BPE merge kernel used inside pandas functions.

``ranks`` maps a token's bytes to its id; a lower id is an earlier merge.
A pre-token starts as one token per byte and the adjacent pair whose
concatenation has the lowest id is merged, leftmost first, until no pair is
in the vocabulary.
"""

from __future__ import annotations

import heapq


def merge_piece(piece: bytes, ranks: dict) -> list[int]:
    n = len(piece)
    if n == 0:
        return []
    if n == 1:
        return [ranks[piece]]
    if n <= 24:
        parts = [piece[i:i + 1] for i in range(n)]
        while len(parts) > 1:
            best = None
            best_i = -1
            for i in range(len(parts) - 1):
                r = ranks.get(parts[i] + parts[i + 1])
                if r is not None and (best is None or r < best):
                    best, best_i = r, i
            if best is None:
                break
            parts[best_i:best_i + 2] = [parts[best_i] + parts[best_i + 1]]
        return [ranks[p] for p in parts]
    return _merge_long(piece, ranks)


def _merge_long(piece: bytes, ranks: dict) -> list[int]:
    """Heap + linked-list form of the same merge order, O(n log n)."""
    n = len(piece)
    end = list(range(1, n + 1))          # node i covers piece[i:end[i]]
    nxt = list(range(1, n + 1))
    nxt[-1] = -1
    prv = list(range(-1, n - 1))
    alive = [True] * n
    heap = []
    for i in range(n - 1):
        r = ranks.get(piece[i:i + 2])
        if r is not None:
            heap.append((r, i, i + 1, i + 2))
    heapq.heapify(heap)
    while heap:
        r, left, right, right_end = heapq.heappop(heap)
        if not alive[left] or nxt[left] != right or end[right] != right_end:
            continue
        end[left] = right_end
        alive[right] = False
        nn = nxt[right]
        nxt[left] = nn
        if nn != -1:
            prv[nn] = left
            rr = ranks.get(piece[left:end[nn]])
            if rr is not None:
                heapq.heappush(heap, (rr, left, nn, end[nn]))
        p = prv[left]
        if p != -1:
            rr = ranks.get(piece[p:end[left]])
            if rr is not None:
                heapq.heappush(heap, (rr, p, left, end[left]))
    out = []
    i = 0
    while i != -1:
        out.append(ranks[piece[i:end[i]]])
        i = nxt[i]
    return out


class PieceEncoder:
    """Encodes pre-tokens with a bounded memo of already-seen pre-tokens.

    Pre-token frequencies are Zipf-like, so a per-worker memo removes most of
    the merge work without any shuffle of pre-tokens.
    """

    def __init__(self, ranks: dict, max_cache: int = 100_000):
        self.ranks = ranks
        self.cache: dict[str, list[int]] = {}
        self.max_cache = max_cache

    def encode(self, pieces) -> list[int]:
        out: list[int] = []
        cache = self.cache
        for p in pieces:
            ids = cache.get(p)
            if ids is None:
                ids = merge_piece(p.encode("utf-8"), self.ranks)
                if len(cache) >= self.max_cache:
                    cache.clear()
                if len(p) <= 64:
                    cache[p] = ids
            out.extend(ids)
        return out
