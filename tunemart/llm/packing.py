"""Pack documents into fixed-length training sequences with minimal padding.

Only documents longer than a sequence are split. Chunks of equal length are interchangeable, so the packing is
planned on the histogram of chunk lengths (see `configurations`). Each chunk is then assigned to a sequence by
joining to that plan on its length and its rank among chunks of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemart.llm.columns import collection_literal, make_temp_column_names, with_rank
from tunemart.llm.configurations import Configuration, plan_packing
from tunemart.llm.tokens import TOKEN_ID_DTYPE, Encoder, shared_encoder
from tunemart.llm.words import split_batches, lengths_to_offsets, ranges
from tunemart.llm.workers import prepare_workers
from tunemart.session import create_literal_df, materialize

SEQUENCE_CAPACITY = 2048

_CHUNK_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_RUN_SCHEMA = "length bigint, first_rank bigint, last_rank bigint, copies bigint, first_sequence bigint, offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text` in full, append `end_id`, and split the result into chunks of at most `capacity` tokens.

    Each output row has the `doc_id`, the 0-based chunk index `piece`, the chunk's `start` and `length` in the
    document's tokens, and the token `ids` as little-endian unsigned 32-bit integers. Set `by_word` for a tokenizer
    that drops whitespace (see `tokens.Encoder`). The tokenizer file only needs to exist on the driver.

    A null or empty text produces one chunk containing `end_id`. Duplicate rows and rows with null ids each produce
    their own chunks. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    Encoder(definition, by_word)
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ids, offsets = shared_encoder(broadcast_definition.value, by_word).encode(
                batch["text"]
            )
            ids = np.insert(ids, offsets[1:], end_id)
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // capacity)
            rows = np.repeat(np.arange(len(batch)), chunk_counts)
            chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
            lengths = np.minimum(doc_lengths[rows] - chunk_indices * capacity, capacity)
            byte_offsets = (
                lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ).astype(np.int32)
            binary_ids = pa.Array.from_buffers(
                pa.binary(),
                len(rows),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            columns = {
                "piece": chunk_indices.astype(np.int32),
                "start": chunk_indices * capacity,
                "length": lengths,
                "ids": binary_ids,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), **columns})

    texts = docs.select("doc_id", "text")
    return texts.mapInArrow(
        chunk_batches, f"doc_id {texts.dtypes[0][1]}, {_CHUNK_SCHEMA}"
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Add or replace each chunk's 0-based `sequence_id` and its `offset` in that sequence, contiguous from 0.

    Chunks need `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises `ValueError`. All
    columns are preserved. Duplicate rows are packed separately, and empty input gives an empty result. Sequences
    with adjacent ids contain chunks of the same lengths, so shuffle them before training.

    The plan is broadcast. It lists configurations rather than sequences, so its size is bounded in terms of `capacity`.
    """
    chunks = materialize(chunks)
    length_counts = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} piece(s) have no length from 1 to {capacity}")
        length_counts[length] = count

    rank, run = make_temp_column_names(chunks, "rank", "run")
    runs = create_literal_df(
        chunks.sparkSession,
        _iter_rank_runs(plan_packing(length_counts)),
        StructType.fromDDL(_RUN_SCHEMA),
    )
    group_size = collection_literal(length_counts.tolist(), "array<bigint>")[
        F.col("length").cast("int")
    ]
    ranked = with_rank(
        chunks, rank, "length", F.xxhash64("doc_id", "piece"), group_size
    )
    join_condition = F.expr(
        f"length = {run}.length AND {rank} BETWEEN {run}.first_rank AND {run}.last_rank"
    )
    assignment = {
        "sequence_id": F.expr(
            f"{run}.first_sequence + ({rank} - {run}.first_rank) div {run}.copies"
        ),
        "offset": F.expr(
            f"{run}.offset + ({rank} - {run}.first_rank) % {run}.copies * length"
        ),
    }
    return (
        ranked.join(F.broadcast(runs.select(F.struct("*").alias(run))), join_condition)
        .withColumns(assignment)
        .drop(rank, run)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            chunks["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def _iter_rank_runs(plan: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield the run of consecutive chunk ranks assigned to each length in each configuration."""
    next_rank, first_sequence = Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(configuration).items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_sequences * copies - 1, copies, first_sequence, offset
            next_rank[length] += num_sequences * copies
            offset += length * copies
        first_sequence += num_sequences
