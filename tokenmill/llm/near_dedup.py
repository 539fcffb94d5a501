"""Near-duplicate documents by the overlap of their word shingles.

Each document's shingles are hashed once, and the smallest hash in each of a
fixed number of bins is its signature (one-permutation MinHash).  An empty bin
borrows from a bin drawn for it, the same for all documents.  Documents that
agree in a band of bins meet in a bucket.  There each is compared with one
centre, so that a bucket's pairs grow with its size and not with its square.
Centres differ from band to band, so groups hold together through many of them.

A document that its centre rejects may still be near to others of the bucket,
as with pages that share a template.  Two sets that overlap enough have one of
their rarest shingles in common, so these documents are compared with all that
share such a shingle with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenmill.llm.repeats import PACKED, decompress, packed_texts, split_matched
from tokenmill.llm.textbytes import LOWER, Prefix, TextBytes, hash_spans, mix, slices

BINS, BANDS = 128, 32
#: Documents compared with a centre in one group; larger groups are split.
GROUP = 256
#: Text hashed at a time.
SLICE_BYTES = 1 << 20
#: Counters for how common shingles are, as a power of two.  Shingles that share
#: one only make more pairs to compare; the result stays the same.
COUNTER_BITS = 20
#: 64-bit words of the sketch that tells sets apart before they are compared.
SKETCH_WORDS = 8

_random = np.random.Generator(np.random.PCG64(7))
_DONORS = _random.integers(0, BINS, (BINS, 64))
_BAND_FACTORS = _random.integers(1, 1 << 63, BINS // BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _distinct(values: np.ndarray) -> np.ndarray:
    """Sorted and without repeats; for hashes, sorting is faster than numpy's own way."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text.

    A text with fewer words has one shingle, all of them; without words none."""
    text = TextBytes(texts)
    starts, ends, offsets = text.words()
    hashes = Prefix(hash_spans(LOWER[text.data], starts, ends))
    windows = hashes.windows(words)
    return [_distinct(windows[a:b - words + 1]) if b - a >= words else
            hashes.spans(np.array([a]), np.array([b])) if b > a else np.zeros(0, np.uint64)
            for a, b in zip(offsets[:-1], offsets[1:])]


def band_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One key per set and band, from sets that aren't empty."""
    edges = np.arange(BINS, dtype=np.uint64) << np.uint64(57)
    least = np.zeros((len(sets), BINS), np.uint64)
    filled = np.zeros((len(sets), BINS), bool)
    for i, values in enumerate(sets):
        first = np.minimum(np.searchsorted(values, edges), len(values) - 1)
        least[i] = values[first]
        filled[i] = values[first] >> np.uint64(57) == np.arange(BINS, dtype=np.uint64)
    row, empty = np.nonzero(~filled)
    offers = filled[row[:, None], _DONORS[empty]]
    donor = np.where(offers.any(1), _DONORS[empty, offers.argmax(1)], filled[row].argmax(1))
    least[row, empty] = least[row, donor]
    joined = (least.reshape(len(sets), BANDS, -1) * _BAND_FACTORS).sum(2, dtype=np.uint64)
    return mix(joined + np.arange(BANDS, dtype=np.uint64))


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, limit=SLICE_BYTES):
        sets = shingle_sets(batch.column("text"), words)
        full = [i for i, s in enumerate(sets) if len(s)]
        bands = [None] * len(sets)
        for i, keys in zip(full, band_keys([sets[i] for i in full])):
            bands[i] = keys.view(np.int64)
        total = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([a for a, _ in total], pa.int64()), pa.array([b for _, b in total], pa.int64()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])


def _confirm(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Compare the documents of a group with its centre on their full sets."""
    ids = table.column("doc_id").to_numpy()
    centre = table.column("centre")[0].as_py()
    sets = [s for part in slices(iter(table.combine_chunks().to_batches()), "size", SLICE_BYTES)
            for s in shingle_sets(pa.array([decompress(x) for x in part.column("packed").to_pylist()]), words)]
    own = sets[int(np.flatnonzero(ids == centre)[0])]
    near = []
    for doc_id, other in zip(ids.tolist(), sets):
        both = len(np.intersect1d(own, other, assume_unique=True))
        if doc_id != centre and 100 * both >= percent * (len(own) + len(other) - both):
            near.append(doc_id)
    return pa.table({"a": pa.array(near, pa.int64()), "b": pa.array([centre] * len(near), pa.int64())})


def confirmed(docs: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of the pairs (first, centre) those that overlap enough, as links (a, b)."""
    salts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / GROUP).alias("salts"))
    members = pairs.join(salts, "centre").select(
        F.col("first").alias("doc_id"), "centre", F.pmod(F.xxhash64("first"), "salts").alias("salt"))
    heads = salts.select(F.col("centre").alias("doc_id"), "centre",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("salts") - 1)).alias("salt"))
    wanted = members.union(heads)
    texts = split_matched(docs, wanted)[0].mapInArrow(packed_texts, PACKED)
    return (texts.join(wanted, "doc_id").groupBy("centre", "salt")
            .applyInArrow(lambda t: _confirm(t, words, percent), "a long, b long"))


def _how_common(texts: DataFrame, words: int) -> np.ndarray:
    """In how many texts the shingles of each counter occur."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in slices(batches, limit=SLICE_BYTES):
            values = np.concatenate(shingle_sets(batch.column("text"), words))
            total += np.bincount((values >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(total))
        parts = np.split(total, 64)
        yield pa.RecordBatch.from_pydict({"part": pa.array([i for i, x in enumerate(parts) if x.any()], pa.int32()),
                                          "counts": pa.array([x.tobytes() for x in parts if x.any()], pa.binary())})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist())
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    out = np.zeros((64, (1 << COUNTER_BITS) // 64), np.int64)
    schema = "part int, counts binary"
    for row in texts.mapInArrow(tally, schema).groupBy("part").applyInArrow(add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.reshape(-1), (1 << 32) - 1).astype(np.uint32)


def _sketch(values: np.ndarray) -> np.ndarray:
    """For each bit whether an odd number of shingles fall on it.

    Shingles that two sets share cancel out, so their sketches differ in no
    more bits than the sets differ in shingles."""
    odd = np.bincount((mix(values) >> np.uint64(32)) % np.uint64(64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def sharing_rare_shingles(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """All pairs (first, centre) of ``members`` that can overlap enough, of
    which one is open and whose labels differ.

    members: doc_id, label and open.  With shingles in one order for all
    documents, rarest first, the sets of a near pair meet within the share of
    their beginnings that they may differ in.  Pairs whose sketches differ in
    too many bits for that overlap are left out."""
    texts = split_matched(docs, members)[0]
    common = _how_common(texts, words)

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=SLICE_BYTES):
            sets = shingle_sets(batch.column("text"), words)
            heads = []
            for values in sets:
                order = np.lexsort((values, common[values >> np.uint64(64 - COUNTER_BITS)]))
                least = -(-percent * len(values) // 100)
                heads.append(values[order[:len(values) - least + 1]])
            sizes = [len(h) for h in heads]
            bits = np.repeat(np.stack([_sketch(v) for v in sets]), sizes, axis=0)
            yield pa.RecordBatch.from_pydict({
                "doc_id": np.repeat(batch.column("doc_id").to_numpy(), sizes),
                "n": np.repeat([len(v) for v in sets], sizes),
                "at": np.concatenate([np.arange(n) for n in sizes]),
                "shingle": np.concatenate(heads).view(np.int64),
                **{name: bits[:, i] for i, name in enumerate(sketch)}})

    sketch = [f"sketch{i}" for i in range(SKETCH_WORDS)]
    schema = "doc_id long, n long, at long, shingle long, " + ", ".join(f"{name} long" for name in sketch)
    marks = texts.mapInArrow(beginnings, schema).join(members, "doc_id").checkpoint()
    differing = " + ".join(f"bit_count(x.{name} ^ y.{name})" for name in sketch)
    x, y = marks.alias("x"), marks.alias("y")
    # What follows the first shared shingle bounds the overlap.
    near = F.expr(f"""
        x.shingle = y.shingle AND x.label <> y.label AND (x.open OR y.open)
        AND (x.n < y.n OR x.n = y.n AND x.doc_id < y.doc_id)
        AND (least(x.n - x.at, y.n - y.at) * {100 + percent}) >= {percent} * (x.n + y.n)
        AND ({differing}) * {100 + percent} <= {100 - percent} * (x.n + y.n)""")
    return x.join(y, near).select(F.col("x.doc_id").alias("first"), F.col("y.doc_id").alias("centre")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id over links (a, b).

    Labels spread to neighbours and then jump to their own label's label, so
    the steps grow with the logarithm of the longest path."""
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")).checkpoint()
    before = None
    while True:
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == before:
            return labels
        before = now
        heard = both.join(labels, both["b"] == labels["id"]).select(F.col("a").alias("id"), "label")
        spread = labels.union(heard).groupBy("id").agg(F.min("label").alias("label"))
        up = labels.select(F.col("id").alias("label"), F.col("label").alias("up"))
        labels = spread.join(up, "label").select("id", F.least("label", "up").alias("label")).checkpoint()


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more.

    A shingle is ``words`` consecutive words, A-Z in lower case; overlap is
    the intersection's size over the union's.  Links are confirmed on full
    sets.  Returns one row per row of ``documents``: doc_id, n_shingles,
    component_id (the smallest doc_id linked directly or through others) and
    kept (doc_id is component_id).  Null and empty texts stay alone.  Rows
    that share a doc_id count as one document and need the same text; rows
    without one are left out.  Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    signatures = docs.mapInArrow(lambda b: _signatures(b, words), SIGNATURE).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    classes = signatures.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands")).checkpoint()

    met = classes.select("first", F.posexplode("bands").alias("band", "key"))
    # Even bands take the smallest id as centre, odd bands the smallest hash of id and band.
    rank = F.when(F.col("band") % 2 == 0, F.col("first")).otherwise(F.xxhash64("first", "band"))
    centres = met.groupBy("band", "key").agg(F.min_by("first", rank).alias("centre"), F.count("*").alias("n")).where("n > 1")
    pairs = (met.join(centres, ["band", "key"]).where("first <> centre").select("first", "centre").distinct()
             .checkpoint())

    links = confirmed(docs, pairs, words, percent).checkpoint()
    labels = connected(links)
    named = classes.join(labels, classes["first"] == labels["id"], "left").select(
        "first", F.coalesce("label", "first").alias("label"))
    apart = (pairs.join(named, "first")
             .join(named.select(F.col("first").alias("centre"), F.col("label").alias("other")), "centre")
             .where("label <> other").select("first").distinct().checkpoint())
    if not apart.isEmpty():
        shared = met.join(apart, "first").select("band", "key").distinct()
        members = (met.join(shared, ["band", "key"]).select("first").distinct().join(named, "first")
                   .join(apart.withColumn("open", F.lit(True)), "first", "left")
                   .select(F.col("first").alias("doc_id"), "label", F.coalesce("open", F.lit(False)).alias("open"))
                   .checkpoint())
        more = sharing_rare_shingles(docs, members, words, percent).checkpoint()
        labels = connected(links.union(confirmed(docs, more, words, percent)))

    groups = classes.join(labels, classes["first"] == labels["id"], "left").select(
        *same, F.coalesce("label", "first").alias("component_id"))
    return (signatures.select("doc_id", *same).join(groups, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest doc_id.

    A row goes only if its text is a near copy of one that stays: rows without
    a doc_id, or with one that other texts have too, are documents like all
    others.  Of rows with the same doc_id and text one is kept.  For the
    options see near_duplicates()."""
    row = next(name for n in count(1) if (name := "_" * n + "row") not in documents.columns)
    keyed = documents.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col(row).alias("doc_id"), "text"), **options) \
        .groupBy(F.col("doc_id").alias(row), "component_id").agg(F.count("*").alias("copies"))
    named = keyed.select(row, F.col("doc_id").alias("own")).distinct().join(groups, row).checkpoint()
    first = named.groupBy("component_id").agg(
        F.min_by(row, F.struct(F.col("own").isNull().alias("unnamed"), "own", row)).alias("first"))
    going = named.join(first, "component_id").where(F.col(row) != F.col("first")).select(row).checkpoint()
    # Texts travel only if they may go or occur more than once.
    unsure, kept = split_matched(keyed, going.union(named.where("copies > 1").select(row)), row)
    return kept.union(unsure.join(going, row, "left_anti").select(keyed.columns).dropDuplicates([row])).drop(row)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its group by two-word shingles and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), words=2)
