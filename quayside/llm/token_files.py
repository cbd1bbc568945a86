"""Token ids stored as ORC, in ascending order of document id.

A folder holds ``tokens``, with one ORC file per shard of the id range, and ``shards``, which records each shard's
global token offset. ORC run-length encodes the ids and their counts. Each file has several stripes, which are
read in parallel, and row indexes with a Bloom filter on ``doc_id``, which let lookups skip most of the file.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import orc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.batches import (
    from_byte_buffer,
    map_batches,
    slice_text_batches,
    select_texts,
)
from quayside.llm.joins import MaterializedTable
from quayside.llm.tokens import ID_TYPE, BroadcastTokenizer
from quayside.scratch import materialize
from quayside.sources.parquet import literal_pattern
from quayside.sources.tasks import map_records, repartition_by_file_size
from quayside.sources.zones import to_full_uri, open_zone

STRIPE_BYTES = 16 * 1024 * 1024
ROWS_PER_INDEX_ENTRY = 1000
BLOOM_FILTER_FPP = 0.01

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, ids array<int>, n_tokens bigint"
)
SHARDS_SCHEMA = (
    "shard int, file_name string, shard_start bigint, documents bigint, tokens bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize every text, append ``end_id``, and write the ids to ``folder``, which must not contain token files.

    An empty text is stored as the end id alone. Null document ids sort first, and rows with duplicate ids are all
    kept, adjacent to each other. The shard table is written last, so a partially written folder cannot be read.
    """
    spark = docs.sparkSession
    folder = to_full_uri(folder)
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in slice_text_batches(batches):
            ids, offsets = tokenizer.encode(batch["text"])
            id_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.view(np.int32)
            )
            yield [
                batch["doc_id"],
                np.full(len(id_lists), shard),
                shard_offset + offsets[:-1],
                id_lists,
                np.diff(offsets),
            ]
            shard_offset += offsets[-1]

    # Texts are smaller than their token ids, so sort first and tokenize in the write tasks to shuffle less data.
    sorted_texts = select_texts(docs).orderBy("doc_id")
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 256,
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": BLOOM_FILTER_FPP,
        # Format 0.12 uses integer run-length encoding v2, with delta and bit-packed runs.
        "orc.write.format": "0.12",
    }
    encoded = map_batches(sorted_texts, encode_shard, TOKENS_SCHEMA)
    encoded.write.options(**orc_options).orc(f"{folder}/tokens", compression="zstd")

    shard_sizes = _read_tokens(spark, folder).groupBy("shard", "_metadata.file_name")
    shard_sizes = shard_sizes.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_sizes.withColumn("shard_start", shard_start).write.orc(f"{folder}/shards")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    The ``doc_ids`` filter, like any later filter on that column, is pushed down to the ORC indexes and Bloom filters.
    """
    tokens = _read_tokens(spark, folder)
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    joined = MaterializedTable(
        _read_shards(spark, folder).select("shard", "shard_start")
    ).join_to(tokens, ["shard"])
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def read_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """Read all rows of ``read_token_files``, with ``ids`` packed as little-endian uint32 for data loaders.

    Stripes are distributed across tasks, and each stripe is decoded directly into a single buffer.
    """
    zone = open_zone(spark, folder).child("tokens")

    def list_stripes(shards: Iterator[tuple]) -> Iterator[tuple]:
        for file_name, shard_start in shards:
            with zone.store.open_input_file(zone.path(file_name)) as file:
                n_stripes = orc.ORCFile(file).nstripes
                yield from (
                    (file_name, shard_start, stripe, file.size() // n_stripes)
                    for stripe in range(n_stripes)
                )

    def decode_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for file_name, shard_start, stripe, _ in (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            with zone.store.open_input_file(zone.path(file_name)) as file:
                rows = orc.ORCFile(file).read_stripe(stripe)
            ids = rows["ids"].values.to_numpy().astype("<i4", copy=False)
            packed_ids = from_byte_buffer(
                ids, rows["ids"].offsets.to_numpy() * np.int64(ID_TYPE.itemsize)
            )
            yield [
                rows["doc_id"],
                rows["shard_offset"].to_numpy() + shard_start,
                rows["n_tokens"],
                packed_ids,
            ]

    files = (
        _read_shards(spark, folder)
        .select("file_name", "shard_start")
        .repartition(spark.sparkContext.defaultParallelism)
    )
    stripes = materialize(
        map_records(
            files,
            list_stripes,
            "name string, shard_start bigint, stripe int, bytes bigint",
        )
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(
        repartition_by_file_size(stripes, F.col("bytes")), decode_stripes, schema
    )


def _read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(
        literal_pattern(f"{to_full_uri(folder)}/tokens")
    )


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SHARDS_SCHEMA).orc(
        literal_pattern(f"{to_full_uri(folder)}/shards")
    )
