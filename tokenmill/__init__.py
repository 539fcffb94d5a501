"""tokenmill: Spark jobs for the data side of language-model work.

Corpus ingest, sharding and mixing; byte-level BPE statistics, encoding and
decoding; sequence packing; chat-conversation validation and rendering;
benchmark prompt building and scoring; generative grading; and analysis of
training-run and scaling-sweep tables.  Every job is a function from
DataFrames to a DataFrame; query entry points take ``(spark, base_dir)``.
"""

__all__ = ["session"]
