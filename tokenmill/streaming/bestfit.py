"""Best-fit packing of a stream of tokenized documents.

Each reader rank keeps documents waiting and always puts the longest that fits
into the open row.  Waiting documents and the open row are carried between
micro-batches in the state store, so the rows don't depend on how the input was
cut into batches, and a restart goes on where the last batch ended.  The packer
itself only sees lengths.  The ids of a micro-batch stay in memory up to a fixed
amount and the rest goes to the state, where each document costs several calls.

A stream has no end, so the last waiting documents stay in the state.
``drained_rows`` packs them from there without changing it: later input can
still go on from the same checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tokenmill.operators.packing import BestFitCrop
from tokenmill.plans.packing import BUFFERS, documents
from tokenmill.session import fresh_dir
from tokenmill.sources.tables import stream_table
from tokenmill.streaming.runner import rocksdb_state, run_available

ROWS = "rank int, row_no long, inputs array<int>, targets array<int>"
PRETRAINING = BUFFERS["bestfit_crop"]
#: The open row, how many documents have joined, and which ones wait, in the
#: order they joined.  Ids are stored as bytes.
PROGRESS = "row_no long, row binary, joined long, waiting array<long>, lengths array<int>, ids array<binary>"
#: Bytes of ids that one rank keeps in memory during a micro-batch.
IN_MEMORY = 1 << 26


class OpenRows:
    """A packer that can be stored, and the ids of the row it is filling."""

    def __init__(self, cap: int, buffer: dict[str, int], row_no: int = 0, row=b"", joined: int = 0, waiting=(), lengths=()):
        self.packer = BestFitCrop(cap, **buffer)
        self.row = bytes(row)
        self.packer.row, self.packer.pos, self.packer.seq = int(row_no), len(self.row) // 4, int(joined)
        for place, (key, n) in enumerate(zip(waiting, lengths)):
            self.packer.buf.add(place - len(waiting), int(key), int(n))

    def progress(self, take_ids) -> tuple:
        """What has to be stored, with the ids of the documents that wait."""
        buffer = self.packer.buf.by_len
        waiting = sorted((place, key, n) for n, queue in buffer.items() for place, key in queue)
        return (self.packer.row, self.row, self.packer.seq, [key for _, key, _ in waiting], [n for *_, n in waiting],
                [take_ids(key) for _, key, _ in waiting])

    def fill(self, placed: Iterator[tuple], take_ids) -> Iterator[tuple[int, np.ndarray]]:
        """The rows that these placements complete; ``take_ids`` hands out a document."""
        for key, row_no, _, _, take in placed:
            self.row += take_ids(key)[:4 * take]
            if len(self.row) == 4 * self.packer.cap:
                yield row_no, np.frombuffer(self.row, np.int32)
                self.row = b""


def as_rows(rank: int, rows: list[tuple[int, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame([(rank, n, ids[:-1], ids[1:]) for n, ids in rows], columns=["rank", "row_no", "inputs", "targets"])


class BestFitProcessor(StatefulProcessor):
    """Packs the documents of one rank."""

    def __init__(self, cap: int, buffer: dict[str, int], in_memory: int = IN_MEMORY):
        self.cap, self.buffer, self.in_memory = cap, buffer, in_memory

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.documents = handle.getMapState("documents", "seq_id long", "ids binary")
        self.progress = handle.getValueState("progress", PROGRESS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        *stored, waiting_ids = self.progress.get() or ((),)
        state = OpenRows(self.cap, self.buffer, *stored)
        held = dict(zip(stored[3], map(bytes, waiting_ids))) if stored else {}
        size = 0

        def take(seq_id: int) -> bytes:
            if seq_id in held:
                return held.pop(seq_id)
            ids = bytes(self.documents.getValue((seq_id,))[0])
            self.documents.removeKey((seq_id,))
            return ids

        arrived = []
        for batch in rows:
            for seq_id, ids in zip(batch["seq_id"].tolist(), batch["ids"]):
                ids = np.asarray(ids[:self.cap]).astype(np.int32, casting="same_kind").tobytes()
                size += len(ids)
                if size <= self.in_memory:
                    held[seq_id] = ids
                else:
                    self.documents.updateValue((seq_id,), (ids,))
            arrived.append(batch[["shard", "row_idx", "seq_id", "n"]])
        done = []
        for row in pd.concat(arrived).sort_values(["shard", "row_idx"]).itertuples():
            done += state.fill(state.packer.feed(int(row.seq_id), int(row.n)), take)
            if len(done) >= 256:
                yield as_rows(int(key[0]), done)
                done = []
        self.progress.update(state.progress(take))
        yield as_rows(int(key[0]), done)

    def close(self) -> None:
        pass


def packed_rows(docs: DataFrame, seq_len: int = 2048, buffer: dict[str, int] = PRETRAINING,
                in_memory: int = IN_MEMORY) -> DataFrame:
    """Full rows of the streamed documents (rank, seq_id, shard, row_idx, ids, n).

    Documents must arrive in (shard, row_idx) order from batch to batch; within
    a batch they are sorted here."""
    processor = BestFitProcessor(seq_len + 1, buffer, in_memory)
    return docs.groupBy("rank").transformWithStateInPandas(processor, ROWS, "Append", "None")


def drained_rows(spark: SparkSession, checkpoint: str, seq_len: int = 2048,
                 buffer: dict[str, int] = PRETRAINING) -> DataFrame:
    """The full rows that the documents still waiting at a checkpoint make."""
    progress = spark.read.format("statestore").option("path", checkpoint).option("stateVarName", "progress").load()

    def drain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rank, *stored, waiting_ids in batch.itertuples(index=False):
                rows, ids = OpenRows(seq_len + 1, buffer, *stored), dict(zip(stored[3], waiting_ids))
                yield as_rows(rank, [*rows.fill(rows.packer.finish(), ids.pop)])

    # A row holds one rank's buffer, which the packer keeps at a fixed size.
    return progress.select("key.rank", "value.*").mapInPandas(drain, ROWS)


def run_bestfit_pack(spark: SparkSession, base_dir: str, work_dir: str, world_size: int = 4, seq_len: int = 2048,
                     files_per_trigger: int = 1, buffer: dict[str, int] = PRETRAINING,
                     in_memory: int = IN_MEMORY) -> tuple[str, str]:
    """Pack the files that are there now; returns the table of rows and the checkpoint."""
    docs = documents(stream_table(spark, base_dir, "token_seqs", files_per_trigger), world_size)
    out, checkpoint = os.path.join(work_dir, "rows"), os.path.join(work_dir, "checkpoint")
    with rocksdb_state(spark):
        run_available(spark, packed_rows(docs, seq_len, buffer, in_memory).writeStream.format("parquet")
                      .option("path", out).outputMode("append"), checkpoint, keys=world_size)
    return out, checkpoint


def stream_bestfit_pack(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows of the token stream, those of the last waiting documents included."""
    out, checkpoint = run_bestfit_pack(spark, base_dir, fresh_dir(spark, "stream-bestfit"))
    return spark.read.schema(ROWS).parquet(out).unionByName(drained_rows(spark, checkpoint))
