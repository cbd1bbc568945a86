"""Bin-pack documents into as few training sequences as possible, splitting only those longer than a sequence.

The planner sees only a histogram of chunk lengths. Each chunk is placed by its rank among chunks of
the same length, so no step has to hold all the documents of one length, or the whole corpus.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.columns import column
from quayside.llm.batches import (
    from_byte_buffer,
    bounds_of,
    map_texts,
    bounds_to_segment_ids,
    select_texts,
)
from quayside.llm.packing_plan import plan_packing
from quayside.llm.tokens import ID_TYPE, BroadcastTokenizer
from quayside.scratch import materialize
from quayside.session import create_report_df

MAX_SEQUENCE_LENGTH = 4096
LARGE_CHUNK_FRACTIONS = (0.25, 0.4)
NUM_LENGTH_GROUPS = 256
# Chunks are ranked in about this many equal-sized shards, regardless of skew in the length distribution.
RANK_SHARDS = 16_384
MIN_SHARD_ROWS = 64

_PLAN_SCHEMA = "length bigint, first_rank bigint, first_sequence bigint, sequences bigint, each bigint, base bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. An empty text yields one chunk containing only the EOS token.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, eos_token_id)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        token_ids, doc_bounds = tokenizer.encode(batch["text"])
        doc_chunk_bounds = bounds_of(-(-np.diff(doc_bounds) // capacity))
        doc_indices = bounds_to_segment_ids(doc_chunk_bounds)
        chunk_indices = np.arange(len(doc_indices)) - doc_chunk_bounds[doc_indices]
        chunk_offsets = np.append(
            doc_bounds[doc_indices] + chunk_indices * capacity, len(token_ids)
        )
        chunk_bytes = from_byte_buffer(token_ids, chunk_offsets * ID_TYPE.itemsize)
        return [
            batch["doc_id"].take(doc_indices),
            chunk_indices,
            chunk_indices * capacity,
            np.diff(chunk_offsets),
            chunk_bytes,
        ]

    return map_texts(
        select_texts(docs),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    large_shares: Sequence[float] = LARGE_CHUNK_FRACTIONS,
    groups: int = NUM_LENGTH_GROUPS,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` (contiguous from 0) and a token ``offset`` within that sequence.

    Large chunks (see ``plan_packing``) are rounded up into ``groups`` length buckets and packed optimally; the rest
    are placed by best fit. Existing ``sequence_id`` and ``offset`` columns are replaced and all others pass through.
    Duplicate rows are placed separately. Raises ``ValueError`` if a ``length`` is null or outside 1 to ``capacity``.
    """
    if not (
        capacity >= 1
        and groups >= 1
        and large_shares
        and all(0 < fraction < 1 for fraction in large_shares)
    ):
        raise ValueError(
            "capacity and groups must be positive, and large_shares between 0 and 1"
        )
    passthrough_cols = [
        column(name)
        for name in chunks.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    chunk_hash = F.xxhash64("doc_id", "piece").alias("lot")
    materialized_chunks = materialize(
        chunks.select(
            F.struct(*passthrough_cols).alias("row"),
            F.col("length").cast("bigint"),
            chunk_hash,
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(materialized_chunks.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length between 1 and {capacity}"
        )

    plan = create_report_df(
        chunks.sparkSession,
        plan_packing(length_counts, capacity, large_shares, groups),
        _PLAN_SCHEMA,
    )
    return _with_placement(materialized_chunks, length_counts, plan).selectExpr(
        "row.*",
        "first_sequence + nth DIV each AS sequence_id",
        "base + nth % each * length AS offset",
    )


def _with_placement(
    chunks: DataFrame, length_counts: dict[int, int], plan: DataFrame
) -> DataFrame:
    """Rank chunks within each length, then add each chunk's plan step and its index in that step (``nth``).

    Short chunks may fill gaps in thousands of steps, so a chunk is joined only to steps that overlap its shard's
    rank range. The broadcast tables have at most one row per length, per shard and per step.
    """
    rows_per_shard = max(MIN_SHARD_ROWS, sum(length_counts.values()) // RANK_SHARDS)
    shard_counts = [
        (length, -(-count // rows_per_shard)) for length, count in length_counts.items()
    ]
    shard_counts_df = create_report_df(
        chunks.sparkSession, shard_counts, "length bigint, shards bigint"
    )
    sharded = chunks.join(F.broadcast(shard_counts_df), "length").withColumn(
        "shard", F.pmod("lot", "shards")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard").count().withColumn("before", rank_offset)
    )
    overlaps_shard = (
        "first_rank < before + count AND before < first_rank + sequences * each"
    )
    shard_steps = shard_offsets.join(F.broadcast(plan), "length").filter(overlaps_shard)
    rank_in_shard = (
        F.row_number().over(Window.partitionBy("length", "shard").orderBy("lot")) - 1
    )
    candidates = sharded.withColumn("place", rank_in_shard).join(
        F.broadcast(shard_steps), ["length", "shard"]
    )
    return candidates.withColumn("nth", F.expr("before + place - first_rank")).filter(
        "nth >= 0 AND nth < sequences * each"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .withColumn("ids", concatenated_ids)
    )
    return sequences.selectExpr(
        "sequence_id", "ids", "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )
