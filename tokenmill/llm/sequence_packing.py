"""Packing tokenized documents into training sequences with little padding.

Documents are cut into full windows.  The pieces that remain are packed by
minimum bin slack: for each window, a dynamic programme over subset sums, kept
as the bits of one integer, finds the multiset of remaining lengths that fills
it closest to capacity, and walking back gives how many of each length it took.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.llm.textbytes import TextBytes, hash_spans, release_memory, slices

#: Documents whose rests are packed together; each group leaves a window or two part full.
GROUP_DOCUMENTS = 5000
#: Full windows need no packing.  They are numbered in groups of their own, one for so many bytes of text.
GROUP_BYTES = 8 << 20
#: The rest of one document in so many is cut into powers of two, to fill gaps.
FILLER_EVERY = 16
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


@lru_cache(maxsize=1)
def _encoder(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Encoder(Tokenizer.from_str(definition))


def _segments(text: TextBytes) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts after each word: bounds, and where each text's segments begin.

    The byte-level pre-tokenizer never joins a word with the white space after
    it, so each segment has the same tokens alone as in its text.  A word that
    may end in a wide white-space character isn't cut off.
    """
    _, ends, _ = text.words()
    edge = np.zeros(len(text.data) + 1, bool)
    edge[ends[_ends_clearly(text.data, ends)]] = True
    edge[text.offsets] = True
    bounds = np.flatnonzero(edge)
    return bounds, np.searchsorted(bounds, text.offsets)


def _ends_clearly(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the character before each end can't be wide white space."""
    last, lead = data[ends - 1], data[np.maximum(ends - 2, 0)]
    return (last < 0x80) | ((lead >= 0xC3) & (lead < 0xE0))


class Encoder:
    """Encodes segments, and remembers the ids of those seen lately."""

    LIMIT = 1 << 19
    #: Segments in one call: until it ends, the tokenizer holds much more than the ids.
    AT_ONCE = 1 << 13

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        # A byte-level token has one character for each of its bytes.
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.clear()

    def clear(self) -> None:
        self.keys, self.starts, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and how many each has."""
        encoded = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return np.fromiter(chain.from_iterable(encoded), np.uint32, int(sizes.sum())), sizes

    def encode_joined(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for segments that keep their tokens when joined: one call
        for all is faster, and the widths of the tokens tell where each ends."""
        ids, _ = self.encode([b"".join(segments).decode()])
        token_ends = np.cumsum(self.widths[ids])
        ends = np.cumsum(np.fromiter(map(len, segments), np.int64, len(segments)))
        last = np.searchsorted(token_ends, ends)
        if len(ids) and last[-1] == len(ids) - 1 and np.array_equal(token_ends[last], ends):
            return ids, np.diff(last, prepend=-1)
        return self.encode([x.decode() for x in segments])

    def places(self, keys: np.ndarray, data: np.ndarray, starts: np.ndarray,
               ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` the segments with these distinct, sorted keys are."""
        if len(self.keys) > self.LIMIT:
            self.clear()
        at = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[at] != keys) if len(self.keys) else np.arange(len(keys))
        # White space, then a word: such segments can follow each other.
        first, last = data[starts[new]], data[ends[new] - 1]
        joins = _SPACE[first] & ~_SPACE[last] & _ends_clearly(data, ends[new])
        new = np.concatenate([new[joins], new[~joins]])
        raw = data.tobytes()
        segments = [raw[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
        n = int(joins.sum())
        parts = [self.encode_joined(segments[i:min(i + self.AT_ONCE, n)]) for i in range(0, n, self.AT_ONCE)]
        parts += [self.encode([x.decode() for x in segments[i:i + self.AT_ONCE]])
                  for i in range(n, len(segments) + 1, self.AT_ONCE)]
        flat, sizes = (np.concatenate(x) for x in zip(*parts))
        everything = np.concatenate([self.keys, keys[new]])
        order = np.argsort(everything)
        self.keys = everything[order]
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])[order]
        self.sizes = np.concatenate([self.sizes, sizes])[order]
        self.ids = np.concatenate([self.ids, flat])
        at = np.searchsorted(self.keys, keys)
        return self.starts[at], self.sizes[at]


def tokenize_texts(texts: pa.Array, encoder: Encoder) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, and the offsets of each text's ids.

    Each distinct segment of the texts is encoded once."""
    text = TextBytes(texts)
    bounds, first = _segments(text)
    if len(bounds) < 2:
        return np.zeros(0, np.uint32), np.zeros(len(text) + 1, np.int64)
    starts, ends = bounds[:-1], bounds[1:]
    keys, at, segment = np.unique(hash_spans(text.data, starts, ends), return_index=True,
                                  return_inverse=True)
    places, sizes = encoder.places(keys, text.data, starts[at], ends[at])
    size = sizes[segment]
    total = np.concatenate([[0], np.cumsum(size)])
    return encoder.ids[np.repeat(places[segment] - total[:-1], size) + np.arange(total[-1])], total[first]


def cut(n: int, window: int, as_filler: bool) -> list[int]:
    """Piece lengths of a document of ``n`` ids: full windows, then the rest."""
    full, rest = divmod(n, window)
    parts = [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1] if as_filler else [rest] * (rest > 0)
    return [window] * full + parts


def fill_windows(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces shorter than a window: each piece's window and offset.

    A window starts from the longest piece left.  Bit i of ``sums`` says that
    some multiset of the others adds up to i.  The combination found is used
    as often as its pieces last.
    """
    order = np.argsort(lengths, kind="stable")
    values, firsts, counts = np.unique(lengths[order], return_index=True, return_counts=True)
    left = dict(zip(values.tolist(), counts.tolist()))
    taken = dict(zip(values.tolist(), firsts.tolist()))
    where, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    while left:
        longest = max(left)
        room = window - longest
        left[longest] -= 1
        sums, steps, mask = 1, [], (1 << room + 1) - 1
        for length in sorted((x for x in left if x <= room), reverse=True):
            count, part = min(left[length], room // length), 1
            while count and not sums >> room & 1:
                part = min(part, count)
                steps.append((length, part, sums))
                sums |= sums << length * part & mask
                count -= part
                part *= 2
            if sums >> room & 1:
                break
        left[longest] += 1
        at, chosen = sums.bit_length() - 1, {longest: 1}
        for length, part, before in reversed(steps):
            if not before >> at & 1:
                at -= length * part
                chosen[length] = chosen.get(length, 0) + part
        times = min(left[length] // n for length, n in chosen.items())
        for _ in range(times):
            filled = 0
            for length, n in chosen.items():
                rows = order[taken[length]:taken[length] + n]
                where[rows] = used
                offset[rows] = filled + length * np.arange(n)
                filled += length * n
                taken[length] += n
            used += 1
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return where, offset


def pack_documents(documents: DataFrame, tokenizer_file: str, window: int = 1024, end_id: int = 0,
                   with_ids: bool = True) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``window``.

    A document is the ids of its text, then ``end_id``; a null text is empty.
    Returns one row per piece: doc_id, start (its document's ids before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id, offset in that sequence and, unless ``with_ids`` is off, ids.
    Offsets leave no gap; what is left at the end of a sequence is padding.
    Each row is packed, also if rows or doc_ids repeat.  Other columns are
    ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())
    count, size = documents.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    groups, full_groups = -(-count // GROUP_DOCUMENTS) or 1, -(-(size or 0) // GROUP_BYTES) or 1
    piece = PIECE + (", ids array<int>" if with_ids else "")
    names = [x.split()[0] for x in piece.split(", ")]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in slices(batches):
            ids, offsets = tokenize_texts(batch.column("text"), encoder)
            rows = {name: [] for name in names}
            bounds = offsets.tolist()
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:]):
                own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                start = 0
                for length in cut(len(own), window, zlib.crc32(own.tobytes()) % FILLER_EVERY == 0):
                    part = own[start:start + length]
                    for name, x in zip(names, (doc_id, start, len(part), zlib.crc32(part.tobytes()), len(own), part)):
                        rows[name].append(x)
                    start += length
            kinds = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids
            yield pa.RecordBatch.from_pydict(rows, schema=pa.schema(list(zip(names, kinds))))

    def pack(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        _encoder.cache_clear()  # This worker may have tokenized before.
        release_memory()
        table = table.sort_by([(x, "ascending") for x in ("length", "doc_id", "start", "ids_crc32")])
        lengths = table.column("length").to_numpy()
        short = int(np.searchsorted(lengths, window))
        where, offset = fill_windows(lengths[:short], window)
        full = np.arange(len(lengths) - short) + (where.max() + 1 if short else 0)
        sequence = np.concatenate([where, full]) + (key[0].as_py() << 32)
        table = table.drop_columns("pack")
        at = 5
        table = table.add_column(at, "offset", pa.array(np.concatenate([offset, np.zeros(len(full), np.int64)])))
        return table.add_column(at, "sequence_id", pa.array(sequence))

    mark = F.xxhash64("doc_id", "start", "ids_crc32")
    key = F.when(F.col("length") < window, F.pmod(mark, F.lit(groups))) \
        .otherwise(groups + F.pmod(mark, F.lit(full_groups))).alias("pack")
    out = PIECE + ", sequence_id long, offset long" + (", ids array<int>" if with_ids else "")
    return documents.select("doc_id", "text").mapInArrow(pieces, piece).select("*", key).groupBy("pack") \
        .applyInArrow(pack, out)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens, without the ids."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=False)
