"""Land files in the raw zone from a stream of load requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.keys import is_safe_key
from quayside.operators.landing import (
    FAILED,
    LANDED,
    Sources,
    copy_absent,
    with_file_sizes,
    with_digests,
)
from quayside.scratch import materialize, scratch_scope
from quayside.sources.parquet import literal_pattern
from quayside.sources.zones import to_full_uri, open_zone
from quayside.streaming.arrivals import create_checkpointed_writer

KEPT = "kept"

# Each entry records a key's file size at some point during a batch, or null if the file did not exist.
_JOURNAL_SCHEMA = (
    "batch_id bigint, object_key string, request_count bigint, size_bytes bigint"
)


def land_arriving_requests(
    requests: DataFrame,
    raw_root: str,
    journal_root: str,
    checkpoint: str,
    sources: Sources = None,
    every: str | None = None,
) -> StreamingQuery:
    """Copy each batch's missing files to the raw zone and journal the results. Unsafe keys are ignored.

    Each batch journals the initial state before copying. If it is interrupted and replayed, its
    files may already be in the zone, but the first entry still shows that they were originally missing.
    """
    zone = open_zone(requests.sparkSession, raw_root)
    journal = open_zone(requests.sparkSession, journal_root)
    journal.create()

    def land_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_to_journal(entries: DataFrame) -> None:
            entries.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
                "append"
            ).parquet(journal.uri)

        valid_df = batch_df.filter(is_safe_key(F.col("object_key")))
        with scratch_scope(batch_df.sparkSession):
            snapshot = with_file_sizes(
                valid_df.groupBy("object_key").agg(F.count("*").alias("request_count")),
                zone,
            )
            append_to_journal(snapshot)
            append_to_journal(
                copy_absent(valid_df, snapshot, zone, sources).select(
                    "object_key", "size_bytes"
                )
            )

    return (
        create_checkpointed_writer(requests, checkpoint, every)
        .foreachBatch(land_batch)
        .start()
    )


def get_landing_outcomes(
    spark: SparkSession, raw_root: str, journal_root: str
) -> DataFrame:
    """Return each requested key's status ('kept', 'landed' or 'failed'), ``request_count`` and file ``sha256``."""
    entries = spark.read.schema(_JOURNAL_SCHEMA).parquet(
        literal_pattern(to_full_uri(journal_root))
    )
    key_stats = (
        # Deduplicate the entries of replayed batches so that their requests are counted only once.
        entries.groupBy("object_key", "batch_id")
        .agg(
            F.max("request_count").alias("request_count"),
            F.max("size_bytes").alias("size_bytes"),
            F.bool_or(F.isnull("size_bytes")).alias("was_absent"),
        )
        .groupBy("object_key")
        .agg(
            F.sum("request_count").alias("request_count"),
            F.max("size_bytes").alias("size_bytes"),
            F.bool_or("was_absent").alias("was_absent"),
        )
    )
    status = (
        F.when(F.isnull("size_bytes"), FAILED)
        .when(F.col("was_absent"), LANDED)
        .otherwise(KEPT)
    )
    return with_digests(materialize(key_stats), open_zone(spark, raw_root)).select(
        "object_key", status.alias("status"), "request_count", "sha256"
    )
