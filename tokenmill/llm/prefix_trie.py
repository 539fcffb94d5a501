"""The prefix trie of conversations: which openings they share.

Conversations are sorted by their turns and dealt to shards by range, so the
conversations below a node follow each other.  A shard lays the ids of turns out
as padded matrices, sorts them, and marks where a turn or any one before it
differs from the conversation above: there a node starts.  All figures of a node
are sums over its conversations, so one pass over the marks gives them for every
depth.  Only the nodes on a shard's first and last conversation can go on in
another shard; their parts are put together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns a shard holds on average, and turns that one padded matrix is wide.
SHARD_TURNS, WIDTH = 200_000, 16
#: Shared nodes that are joined by broadcast; beyond that Spark shuffles them.
BROADCAST_NODES = 200_000
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("edge boolean, key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, first_end long, ends binary")
NODE_TYPES = pa.schema([("edge", pa.bool_()), ("key", pa.binary()), ("parent", pa.binary()), *[
    (c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *SUMS)], ("ends_sha256", pa.string()),
    ("first_end", pa.int64()), ("ends", pa.binary())])
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
_PAD = np.iinfo(np.int64).min


class SortedConversations:
    """Conversations in the order of their turn ids, then of their own ids.

    ``turns`` has two ids for each turn, ``chars`` its length, and
    ``offsets`` says where each conversation starts."""

    def __init__(self, conv_ids: np.ndarray, offsets: np.ndarray, turns: np.ndarray, chars: np.ndarray):
        sizes = np.diff(offsets)
        order = np.argsort(conv_ids, kind="stable")
        # From the last columns to the first, as each sort keeps the order of ties.
        for start in reversed(range(0, int(sizes.max(initial=0)), WIDTH)):
            active = sizes[order] > start
            rows = order[active]
            ids = self._padded(turns, offsets[rows] + start, sizes[rows] - start, _PAD)
            order = np.concatenate([order[~active], rows[np.lexsort(ids.reshape(len(rows), -1).T[::-1])]])
        self.conv_ids, self.sizes, self.starts = conv_ids[order], sizes[order], offsets[:-1][order]
        self.turns, self.chars = turns, chars

    @staticmethod
    def _padded(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pad: int) -> np.ndarray:
        """The next ``WIDTH`` values from each start, with ``pad`` beyond the size."""
        inside = np.arange(WIDTH) < sizes[:, None]
        out = np.full((len(starts), WIDTH, *values.shape[1:]), pad, values.dtype)
        out[inside] = values[(starts[:, None] + np.arange(WIDTH))[inside]]
        return out

    def levels(self) -> Iterator[tuple]:
        """For each depth from 0: the rows that reach it, where its nodes start
        among them, and each row's prefix key and length of its last turn."""
        rows = np.arange(len(self.sizes))
        node, keys = np.zeros(len(rows), np.int64), np.zeros((len(rows), 2), np.uint64)
        yield rows, np.zeros(1, np.int64), keys, np.zeros(len(rows), np.int64)
        for start in range(0, int(self.sizes.max(initial=0)), WIDTH):
            active = self.sizes[rows] > start
            rows, node, keys = rows[active], node[active], keys[active]
            at, left = self.starts[rows] + start, self.sizes[rows] - start
            ids = self._padded(self.turns, at, left, _PAD)
            chars = self._padded(self.chars, at, left, 0)
            changed = np.ones((len(rows), WIDTH), bool)
            changed[1:] = (ids[1:] != ids[:-1]).any(2)
            changed[1:, 0] |= node[1:] != node[:-1]
            changed = np.logical_or.accumulate(changed, axis=1)
            for column in range(int(min(WIDTH, left.max()))):
                inside = left > column
                keys = (keys ^ ids[:, column].view(np.uint64)) * _MIX
                keys ^= keys[:, ::-1] >> np.uint64(29)
                yield rows[inside], np.flatnonzero(changed[inside, column]), keys[inside], chars[inside, column]
            node = np.cumsum(changed[:, -1])

    def nodes(self) -> Iterator[dict]:
        """The nodes of each depth, with the sums over their subtrees.

        A conversation adds a child where it starts a node of the next depth, a
        leaf if no later one goes on from its end, and the turns that it shares
        with the one above."""
        levels = [*self.levels()]
        shared, below = np.zeros(len(self.sizes), np.int64), np.zeros(len(self.sizes), np.int64)
        total = np.zeros(len(self.sizes), np.int64)  # characters shared from a depth on
        for depth, (rows, starts, _, chars) in enumerate(levels):
            old = np.ones(len(rows), bool)
            old[starts] = False
            shared[rows[old]] = depth
            total[rows[old]] += chars[old]
        follows = np.full(len(self.sizes), -1)
        follows[:-1] = shared[1:]
        leaf = follows < self.sizes
        parent_keys, parent_of, parent_ids = None, None, None
        for depth, (rows, starts, keys, chars) in enumerate(levels):
            size = np.diff(starts, append=len(rows))
            ids = np.minimum.reduceat(self.conv_ids[rows], starts)
            below[:] = 0
            if depth + 1 < len(levels):
                deeper, new = levels[depth + 1][:2]
                below[deeper[new]] = 1
            ends = self.sizes[rows] == depth
            first = rows[starts]
            out = {
                "edge": (first == 0) | (np.append(rows[starts[1:] - 1], rows[-1]) == len(self.sizes) - 1),
                "key": [k.tobytes() for k in keys[starts]],
                "parent": [parent_keys[p] for p in parent_of[first]] if depth else [None],
                "conv_id": ids, "depth": np.full(len(ids), depth),
                "parent_conv_id": parent_ids[parent_of[first]] if depth else [None],
                "n_convs": size, "n_children": np.add.reduceat(below[rows], starts),
                "n_leaves": np.add.reduceat(leaf[rows].astype(np.int64), starts),
                "saved_tokens": np.add.reduceat(total[rows], starts)}
            count = np.add.reduceat(ends.astype(np.int64), starts)
            done = np.cumsum(count)
            listed = self.conv_ids[rows[ends]]
            texts = [",".join(map(str, listed[b - n:b].tolist())).encode() for b, n in zip(done.tolist(), count.tolist())]
            out["ends_sha256"] = [hashlib.sha256(t).hexdigest() for t in texts]
            out["first_end"] = [listed[b - n] if n else None for b, n in zip(done.tolist(), count.tolist())]
            out["ends"] = [t if e and t else None for t, e in zip(texts, out["edge"])]
            yield out
            parent_of = np.zeros(len(self.sizes), np.int64)
            parent_of[rows] = np.repeat(np.arange(len(starts)), size)
            parent_keys, parent_ids = out["key"], ids
            old = np.ones(len(rows), bool)
            old[starts] = False
            total[rows[old]] -= chars[old]


def _read(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists and where each list starts."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard, of which those on its edges may be parts."""
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches)
        turns, _ = _read(table["ids"].combine_chunks())
        chars, offsets = _read(table["chars"].combine_chunks())
        for part in SortedConversations(table["conv_id"].to_numpy(), offsets, turns.reshape(-1, 2), chars).nodes():
            yield pa.RecordBatch.from_pydict(part, NODE_TYPES)


def seam_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the parts of two neighbouring shards count twice or miss.

    Only the last conversation of one and the first of the next meet there, so
    it is the figures of both together less those of each alone."""
    for batch in batches:
        for pair in batch.to_pylist():
            for sign, rows in ((1, [pair["last"], pair["next"]]), (-1, [pair["last"]]), (-1, [pair["next"]])):
                turns = np.array([i for r in rows for i in r["ids"]], np.int64).reshape(-1, 2)
                offsets = np.cumsum([0, *[len(r["chars"]) for r in rows]])
                chars = np.array([c for r in rows for c in r["chars"]], np.int64)
                for part in SortedConversations(np.array([r["conv_id"] for r in rows]), offsets, turns, chars).nodes():
                    part |= {c: sign * part[c] for c in SUMS} | {"ends": [None] * len(part["key"])}
                    yield pa.RecordBatch.from_pydict(part, NODE_TYPES)


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the lists of each key, which come in order, as one list."""
    key, state = None, None

    def done():
        return pa.RecordBatch.from_pydict({"key": [key], "joined": [state.hexdigest()]})

    for batch in batches:
        for row in batch.to_pylist():
            if row["key"] == key:
                state.update(b",")
            else:
                if state:
                    yield done()
                key, state = row["key"], hashlib.sha256()
            state.update(row["ends"])
    if state:
        yield done()


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per node: a distinct sequence of first turns, from the root down.

    Takes conv_id and turns, an array of (role, text); a null role or text is an
    empty one, a null array has no turns, and rows without a conv_id take no
    part.  Each row is a conversation of its own.  Returns the smallest conv_id
    below the node and below its parent (root: null), its depth, the numbers of
    conversations, children and leaves below it, the characters that sharing
    saves in its subtree, and the SHA-256 of the ids of the conversations that
    end there, ascending and joined by commas.
    """
    def turn_ids(t):
        said = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.array(F.shiftright(F.xxhash64(*said), 1), F.shiftright(F.xxhash64(F.lit("second"), *said), 1))

    turns = F.coalesce("turns", F.array())
    short = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.flatten(F.transform(turns, turn_ids)).alias("ids"),
        F.transform(turns, lambda t: F.coalesce(F.char_length(t["text"]), F.lit(0)).cast("long")).alias("chars")).checkpoint()
    shards = (short.agg(F.sum(F.size("ids") / 2 + 1)).first()[0] or 0) // SHARD_TURNS + 1
    ranged = short.repartitionByRange(int(shards), "ids", "conv_id").checkpoint()
    parts = ranged.mapInArrow(shard_nodes, NODES).checkpoint()

    row = F.struct("ids", "conv_id", "chars")
    seams = (ranged.groupBy(F.spark_partition_id().alias("shard")).agg(F.min(row).alias("first"), F.max(row).alias("last"))
             .select("last", F.lead("first").over(Window.orderBy("shard")).alias("next"))  # one row per shard
             .where("next IS NOT NULL").mapInArrow(seam_nodes, NODES))
    joined = (parts.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key")
              .sortWithinPartitions("key", "first_end").mapInArrow(hash_ends, "key binary, joined string"))
    edges = (parts.where("edge").unionByName(seams).groupBy("key", "parent", "depth")
             .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]).join(joined, "key", "left")
             .withColumn("ends_sha256", F.coalesce("joined", F.sha2(F.lit(b""), 256))).drop("key", "joined")
             .withColumn("parent_conv_id", F.lit(None).cast("long")))
    above = (parts.where("edge").groupBy(F.col("key").alias("parent")).agg(F.min("conv_id").alias("above")).checkpoint())
    if above.count() <= BROADCAST_NODES:
        above = F.broadcast(above)
    return (parts.where("NOT edge").select(edges.columns).unionByName(edges).join(above, "parent", "left")
            .select("conv_id", "depth", F.coalesce("above", "parent_conv_id").alias("parent_conv_id"), *SUMS, "ends_sha256"))
