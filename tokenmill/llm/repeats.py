"""Finding repeated stretches of text between all documents of a corpus.

Two documents can only share a long stretch if they share a short piece at a
sampled position inside it.  So the search has two steps, and each asks the
same question, "which of these fingerprints occur elsewhere?":

1. Short pieces at sampled positions.  Most texts end here, without a match.
2. Every full-length window that holds a matched piece.  Where samples are
   regular enough, longer windows at samples settle the inside of long repeats
   first, and only the windows near their ends are left to compare.

Fingerprints travel packed, many to a row, grouped into buckets by value.  A
task sorts one bucket at a time and answers each document with those of its
fingerprints that were found elsewhere.  Repeats inside one slice of a task
are answered on the spot and sent on once, so a passage that a third of all
documents share doesn't pile up in one bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmill.llm.textbytes import Prefix, TextBytes, mix, rows_of, slices

NOTICE = "bucket int, answered boolean, docs binary, counts binary, prints binary"
ANSWER = "part int, docs binary, counts binary, prints binary"
_NOTICE = pa.schema([("bucket", pa.int32()), ("answered", pa.bool_()), ("docs", pa.binary()),
                     ("counts", pa.binary()), ("prints", pa.binary())])
_ANSWER = pa.schema([("part", pa.int32()), ("docs", pa.binary()), ("counts", pa.binary()), ("prints", pa.binary())])


@dataclass(frozen=True)
class Search:
    """What counts as a repeat.

    units: the hashes of a slice's units (bytes or words) and each text's
        first unit.
    length: units in a repeated stretch.
    piece: units in the short pieces of the first step.
    sampled: for positions in a document, which start a piece that is sent.
    anchors: for positions in a document, which pieces can be matched with;
        of two equal pieces one must be an anchor.
    earlier_only: the first occurrence (smallest doc_id, then start) stays.
    """

    units: Callable[[TextBytes], tuple[np.ndarray, np.ndarray]]
    length: int
    piece: int
    sampled: Callable[[np.ndarray], np.ndarray]
    anchors: Callable[[np.ndarray], np.ndarray]
    earlier_only: bool = False
    #: If every run of so many positions has one that is sampled in both of
    #: two equal stretches, long repeats are settled from samples alone.
    period: int = 0


#: Bytes of a fingerprint that travel, besides the bits its bucket stands for.
#: The first step may report a few pieces too many, the second may not.
SCREEN_BYTES, EXACT_BYTES = 4, 7
#: Bits of the set of documents with a match.  Its size is fixed; where it is
#: full, more texts travel and the result stays the same.
MATCHED_BITS = 1 << 23


def _pack(prints: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(prints).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def _unpack(data: bytes, width: int) -> np.ndarray:
    out = np.zeros((len(data) // width, 8), np.uint8)
    out[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return out.reshape(-1).view(np.uint64)


def compress(text: str) -> bytes:
    data = text.encode()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def decompress(packed: bytes) -> str:
    return pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd", asbytes=True).decode()


PACKED = "doc_id long, size long, packed binary"
_PACKED = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("packed", pa.binary())])


def packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that have to travel do so compressed."""
    for batch in slices(batches):
        packed = [None if t is None else compress(t) for t in batch.column("text").to_pylist()]
        size = [0 if x is None else int.from_bytes(x[:8], "little") for x in packed]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "size": size, "packed": packed},
                                         schema=_PACKED)


def _notices(ids: np.ndarray, doc: np.ndarray, prints: np.ndarray, anchor: np.ndarray | None,
             buckets: int, width: int, earlier_only: bool) -> pa.RecordBatch:
    """Pack one slice's fingerprints by bucket.

    ids: the slice's doc_ids in ascending order; doc: for each fingerprint
    its index there, ascending.  Bit 0 of a fingerprint says "anchor".
    """
    flag = np.uint64(1)
    value = prints | flag
    order = np.argsort(value, kind="stable")
    value, doc = value[order], doc[order]
    mark = np.ones(len(value), bool) if anchor is None else anchor[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    firsts = np.flatnonzero(new)
    marked = np.maximum.reduceat(mark, firsts) if len(firsts) else mark
    once = new.copy()
    once[1:] |= doc[1:] != doc[:-1]
    group = np.cumsum(new) - 1
    if earlier_only:
        told = once & (ids[doc] > ids[doc[firsts]][group])
    else:
        told = once & (np.diff(np.append(firsts, len(value)))[group] > 1)
    sent, owner = value[firsts], doc[firsts]
    place = ((sent >> np.uint64(48)) * np.uint64(buckets) >> np.uint64(16)).astype(np.int64)
    rows = {name: [] for name in _NOTICE.names}

    def add(bucket, answered, owner, value):
        by_doc = np.argsort(owner, kind="stable")
        docs, counts = np.unique(owner, return_counts=True)
        for name, x in zip(_NOTICE.names, (bucket, answered, ids[docs].tobytes(),
                                           counts.astype(np.uint32).tobytes(), _pack(value[by_doc], width))):
            rows[name].append(x)

    sent = np.where(marked, sent, sent ^ flag)
    cuts = np.searchsorted(place, np.arange(buckets + 1))
    for b in range(buckets):
        if cuts[b] < cuts[b + 1]:
            add(b, False, owner[cuts[b]:cuts[b + 1]], sent[cuts[b]:cuts[b + 1]])
    if told.any():
        lead = np.where(doc == doc[firsts][group], flag, np.uint64(0))
        add(int(value[0] % np.uint64(buckets)), True, doc[told], (value ^ lead)[told])
    return pa.RecordBatch.from_pydict(rows, schema=_NOTICE)


def _answers(table: pa.Table, width: int, earlier_only: bool, parts: int) -> pa.Table:
    """Sort one bucket and tell each document which fingerprints others have.

    Bit 0 of an answer is 0 for the first document that has the fingerprint."""
    ids, prints, told_ids, told_prints = [], [], [], []
    for answered, docs, counts, packed in zip(*(table.column(c).to_pylist() for c in _NOTICE.names[1:])):
        owner = np.repeat(np.frombuffer(docs, np.int64), np.frombuffer(counts, np.uint32))
        (told_ids if answered else ids).append(owner)
        (told_prints if answered else prints).append(_unpack(packed, width))
    found_ids, found = [np.concatenate([*x, np.zeros(0, kind)]) for x, kind in
                        ((told_ids, np.int64), (told_prints, np.uint64))]
    if ids:
        owner, value = np.concatenate(ids), np.concatenate(prints)
        order = np.argsort(value)
        owner, value = owner[order], value[order]
        key = value | np.uint64(1)
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        firsts = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        hit = np.maximum.reduceat(value & np.uint64(1), firsts)[group] > 0
        if earlier_only:
            hit &= owner > np.minimum.reduceat(owner, firsts)[group]
        else:
            hit &= np.diff(np.append(firsts, len(key)))[group] > 1
        lead = owner == np.minimum.reduceat(owner, firsts)[group]
        key = np.where(lead, key ^ np.uint64(1), key)
        found_ids, found = np.concatenate([found_ids, owner[hit]]), np.concatenate([found, key[hit]])
    part = (mix(found_ids.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
    order = np.lexsort((found_ids, part))
    found_ids, found, part = found_ids[order], found[order], part[order]
    rows = {name: [] for name in _ANSWER.names}
    for p, a, b in _runs(part):
        docs, counts = np.unique(found_ids[a:b], return_counts=True)
        for name, x in zip(rows, (p, docs.tobytes(), counts.astype(np.uint32).tobytes(), _pack(found[a:b], width))):
            rows[name].append(x)
    return pa.table(rows, schema=_ANSWER)


def _runs(keys: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Each value of a sorted array with its bounds."""
    values, at = np.unique(keys, return_index=True)
    return zip(values.tolist(), at.tolist(), [*at[1:].tolist(), len(keys)])


def _by_document(table: pa.Table, width: int) -> pa.Table:
    """Bring together what the buckets found for each document."""
    docs = [np.frombuffer(x, np.int64) for x in table.column("docs").to_pylist()]
    counts = [np.frombuffer(x, np.uint32) for x in table.column("counts").to_pylist()]
    owner = np.repeat(np.concatenate(docs), np.concatenate(counts))
    order = np.argsort(owner, kind="stable")
    prints = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint8).reshape(-1, width)[order]
    runs = list(_runs(owner[order]))
    return pa.table([pa.array([d for d, _, _ in runs], pa.int64()),
                     pa.array([prints[a:b].tobytes() for _, a, b in runs], pa.binary())], names=["doc_id", "found"])


def _elsewhere(notices: DataFrame, width: int, earlier_only: bool, parts: int) -> DataFrame:
    """One row per document with a fingerprint that occurs elsewhere."""
    return (notices.groupBy("bucket").applyInArrow(lambda t: _answers(t, width, earlier_only, parts), ANSWER)
            .groupBy("part").applyInArrow(lambda t: _by_document(t, width), "doc_id long, found binary"))


def split_matched(docs: DataFrame, answers: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Documents with an answer of the same ``key``, and the others.

    The test is a set of hashed ids of at most MATCHED_BITS / 64 rows.  It
    also holds for a few documents whose hash falls on another's; their text
    travels in vain."""
    bit = F.pmod(F.xxhash64(key), F.lit(MATCHED_BITS))
    word, flag = F.floor(bit / 64), F.expr(f"shiftleft(1L, int(pmod(xxhash64(`{key}`), {MATCHED_BITS}) % 64))")
    words = F.broadcast(answers.groupBy(word.alias("word")).agg(F.bit_or(flag).alias("bits")))
    tested = docs.join(words, word == words["word"], "left")
    hit = F.coalesce(words["bits"], F.lit(0)).bitwiseAND(flag) != 0
    own = [docs[f"`{c}`"] for c in docs.columns]
    return tested.where(hit).select(own), tested.where(~hit).select(own)


class _Slice:
    """One slice of documents in doc_id order, with the hashes of its units."""

    def __init__(self, batch: pa.RecordBatch, search: Search):
        self.batch = batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))
        self.ids = self.batch.column("doc_id").to_numpy()
        texts = (self.batch.column("text") if "text" in batch.schema.names else
                 pa.array([None if x is None else decompress(x) for x in self.batch.column("packed").to_pylist()],
                          pa.string()))
        self.text = TextBytes(texts)
        self.units, self.offsets = search.units(self.text)
        self.hashes = Prefix(self.units)
        self.doc = rows_of(self.offsets)

    def starts(self, size: int, chosen: Callable | None = None) -> np.ndarray:
        """Starts of the windows of ``size`` units that lie inside a document."""
        fits = np.arange(len(self.doc)) + size <= self.offsets[1:][self.doc]
        if chosen is not None:
            fits &= chosen(np.arange(len(self.doc)) - self.offsets[self.doc])
        return np.flatnonzero(fits)

    def known(self, starts: np.ndarray, prints: np.ndarray, found: list, width: int,
              earlier_only: bool, led: np.ndarray | None = None) -> np.ndarray:
        """Which windows occur elsewhere: as answered, or in the same document.

        led: set where an earlier document has the window too."""
        out = np.zeros(len(starts), bool)
        low = (prints | np.uint64(1)) & np.uint64((1 << 8 * width) - 1)
        cuts = np.searchsorted(starts, self.offsets)
        for i in range(len(self.ids)):
            a, b = cuts[i], cuts[i + 1]
            if a == b:
                continue
            own = low[a:b]
            _, first, back, count = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
            if len(first) < b - a:
                out[a:b] = count[back] > 1
                if earlier_only:
                    out[a + first] = False
            if found[i]:
                told = _unpack(found[i], width)
                out[a:b] |= np.isin(own, told | np.uint64(1))
                if led is not None:
                    led[a:b] = np.isin(own, told[told & np.uint64(1) > 0])
        return out


def _covered(n: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Positions that lie in one of the stretches of ``size`` from the starts."""
    change = np.zeros(n + size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return np.cumsum(change)[:n] > 0


def repeated(documents: DataFrame, search: Search, digest: Callable[[TextBytes, np.ndarray, np.ndarray], dict],
             schema: pa.Schema, spark_schema: str, bucket_bytes: int = 12 << 20) -> DataFrame:
    """Find every repeated stretch and let ``digest`` turn each slice of
    documents, with its mask of repeated units, into result columns.

    documents: doc_id and text.  A null doc_id can't own a text and is left
    out.  Rows that share a doc_id count as copies of one document.
    bucket_bytes: text per bucket; it bounds what one task sorts.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, min(60_000, -(-size // bucket_bytes)))
    reach = search.length - search.piece

    def announce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = _Slice(batch, search)
            starts = s.starts(search.piece, search.sampled)
            if len(starts):
                prints = s.hashes.spans(starts, starts + search.piece)
                anchor = search.anchors(starts - s.offsets[s.doc[starts]])
                yield _notices(s.ids, s.doc[starts], prints, anchor, buckets, SCREEN_BYTES, False)

    def candidates(s: _Slice, found: list) -> np.ndarray:
        starts = s.starts(search.piece, search.sampled)
        prints = s.hashes.spans(starts, starts + search.piece)
        hits = starts[s.known(starts, prints, found, SCREEN_BYTES, False)]
        near = _covered(len(s.doc) + reach, hits, reach + 1)[reach:] if len(hits) else np.zeros(len(s.doc), bool)
        whole = s.starts(search.length)
        return whole[near[whole]]

    def result(s: _Slice, gone: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"doc_id": s.ids, **digest(s.text, gone, s.offsets)},
                                          schema=pa.schema([("doc_id", pa.int64()), *schema]))

    def unmatched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            s = _Slice(batch, search)
            yield result(s, np.zeros(len(s.doc), bool))

    plain = pa.schema([*_PACKED, ("near", pa.binary()), *schema])

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Finish texts without a candidate; pass the others on, each with its candidates."""
        for batch in slices(batches, "size"):
            s = _Slice(batch, search)
            mask = np.zeros(len(s.doc), bool)
            mask[candidates(s, s.batch.column("found").to_pylist())] = True
            near = [np.packbits(mask[a:b]).tobytes() if mask[a:b].any() else None
                    for a, b in zip(s.offsets, s.offsets[1:])]
            packed = [x if m else None for x, m in zip(s.batch.column("packed").to_pylist(), near)]
            columns = digest(s.text, np.zeros(len(s.doc), bool), s.offsets)
            yield pa.RecordBatch.from_pydict({"doc_id": s.ids, "size": s.batch.column("size"), "packed": packed,
                                              "near": near, **columns}, schema=plain)

    first = _elsewhere(docs.mapInArrow(announce, NOTICE), SCREEN_BYTES, False, buckets).checkpoint()
    matched, others = split_matched(docs, first)
    screened = (matched.mapInArrow(packed_texts, PACKED).join(first, "doc_id", "left")
                .mapInArrow(screen, f"{PACKED}, near binary, {spark_schema}").checkpoint())
    left = screened.where("near IS NOT NULL").select("doc_id", "size", "packed", "near")
    long = search.length + search.period - 1

    def long_windows(s: _Slice) -> np.ndarray:
        starts = s.starts(long, search.sampled)
        return starts[near(s)[starts]]

    def near(s: _Slice) -> np.ndarray:
        masks = [np.unpackbits(np.frombuffer(x, np.uint8), count=n)
                 for x, n in zip(s.batch.column("near").to_pylist(), np.diff(s.offsets))]
        return np.concatenate([*masks, np.zeros(0, np.uint8)]).astype(bool)

    def windows(s: _Slice) -> tuple[np.ndarray, np.ndarray]:
        """Starts of windows known to repeat, and of those still to compare.

        The first document with a long repeat goes on to compare its windows:
        others may share just a part of it."""
        open_ = near(s)
        sure = np.zeros(len(open_), bool)
        if search.period:
            starts = long_windows(s)
            prints = s.hashes.spans(starts, starts + long)
            led = np.zeros(len(starts), bool)
            hit = s.known(starts, prints, s.batch.column("settled").to_pylist(), EXACT_BYTES, search.earlier_only, led)
            sure = _covered(len(open_), starts[hit], search.period)
            open_ &= ~_covered(len(open_), starts[led], search.period)
        return np.flatnonzero(sure), np.flatnonzero(open_)

    def announce_windows(size: int, pick: Callable[[_Slice], np.ndarray]) -> Callable:
        def notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "size"):
                s = _Slice(batch, search)
                starts = pick(s)
                if len(starts):
                    yield _notices(s.ids, s.doc[starts], s.hashes.spans(starts, starts + size), None, buckets,
                                   EXACT_BYTES, search.earlier_only)
        return notices

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "size"):
            s = _Slice(batch, search)
            sure, starts = windows(s)
            prints = s.hashes.spans(starts, starts + search.length)
            hit = s.known(starts, prints, s.batch.column("found").to_pylist(), EXACT_BYTES, search.earlier_only)
            yield result(s, _covered(len(s.doc), np.concatenate([sure, starts[hit]]), search.length))

    if search.period:
        settled = _elsewhere(left.mapInArrow(announce_windows(long, long_windows), NOTICE), EXACT_BYTES,
                             search.earlier_only, buckets).withColumnRenamed("found", "settled")
        left = left.join(settled, "doc_id", "left")
    second = _elsewhere(left.mapInArrow(announce_windows(search.length, lambda s: windows(s)[1]), NOTICE),
                        EXACT_BYTES, search.earlier_only, buckets)
    return (others.mapInArrow(unmatched, f"doc_id long, {spark_schema}")
            .unionByName(screened.where("near IS NULL").select("doc_id", *schema.names))
            .unionByName(left.join(second, "doc_id", "left").mapInArrow(finish, f"doc_id long, {spark_schema}")))
