"""Exact deduplication using a three-stage salted aggregation, so large duplicate groups do not skew a single task.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. The digest
only routes rows: every stage compares the full content, so hash collisions never merge different texts.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.batches import select_texts, sanitize_text
from quayside.llm.joins import MaterializedTable
from quayside.scratch import materialize, materialize_and_measure

NUM_SALT_BUCKETS = 64


def normalize_whitespace(text: Column) -> Column:
    # The pattern skips single spaces, which avoids a replacement for nearly every word.
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    num_salts: int = NUM_SALT_BUCKETS,
    digest_fn: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``digest`` for each row.

    The smallest id in each duplicate group is kept. Null and empty texts are treated as equal. Every occurrence of a
    repeated row counts toward the group size, and a null id is kept only if the group has no non-null id.
    """
    texts = select_texts(docs)

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        normalized = df.select(
            "doc_id", normalize_whitespace(F.col("text")).alias("content")
        )
        return normalized.withColumn("digest", digest_fn(F.col("content")))

    # A text with a unique digest has no duplicates, so skip shuffling its content through the aggregation.
    doc_digests = materialize(normalize_and_hash(texts).drop("content"))
    duplicate_digests = MaterializedTable(
        doc_digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidate_ids = MaterializedTable(
        duplicate_digests.join_to(doc_digests, ["digest"], "left_semi").select("doc_id")
    )
    candidates = normalize_and_hash(
        candidate_ids.join_to_texts(texts, ["doc_id"], "left_semi")
    )

    groups, num_collisions = materialize_and_measure(
        _aggregate_by_content(candidates, num_salts), F.count("content")
    )
    assignments = MaterializedTable(
        groups.filter("content IS NULL").drop("content")
    ).join_to(doc_digests, ["digest"])
    if num_collisions:
        collision_groups = MaterializedTable(groups.filter("content IS NOT NULL"))
        content_matches = collision_groups.join_to(
            candidates, ["digest", "content"], "inner"
        ).drop("content")
        assignments = collision_groups.join_to(
            assignments, ["digest"], "left_anti"
        ).unionByName(content_matches)
    keep_id = F.coalesce("keep_id", "doc_id")
    return assignments.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def _aggregate_by_content(candidates: DataFrame, num_salts: int) -> DataFrame:
    """Return one row per distinct content. ``content`` is null unless it is needed to resolve a digest collision."""
    # Salt by partition, so the partial aggregate deduplicates each partition locally before the shuffle.
    salted = candidates.withColumn(
        "salt", F.pmod(F.spark_partition_id(), F.lit(num_salts))
    )
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = (
        partial_groups.repartition("digest")
        .groupBy("digest", "content")
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    return groups.withColumn(
        "content",
        F.when(F.count("*").over(Window.partitionBy("digest")) > 1, F.col("content")),
    )


def drop_exact_duplicates(
    docs: DataFrame, num_salts: int = NUM_SALT_BUCKETS
) -> DataFrame:
    """Keep the row with the smallest id for each distinct text, breaking ties arbitrarily."""
    duplicates = materialize(
        find_exact_duplicates(docs, num_salts)
        .filter("group_size > 1")
        .select("doc_id", "digest", "kept")
    )
    join_keys = {
        "doc_id": F.col("doc_id"),
        "digest": sha256(normalize_whitespace(sanitize_text())),
    }
    keep_counts = MaterializedTable(
        duplicates.groupBy(*join_keys).agg(F.count_if("kept").alias("kept_rows"))
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        *(expr.alias(key) for key, expr in join_keys.items())
    )
    joined = keep_counts.join_to_texts(keyed_docs, list(join_keys))
    deduplicated = joined.filter("coalesce(kept_rows, 1) = 1")
    if not keep_counts.rows.filter("kept_rows > 1").isEmpty():
        deduplicated = deduplicated.unionByName(
            joined.filter("kept_rows > 1").dropDuplicates(list(join_keys))
        )
    return deduplicated.select("document.*")
