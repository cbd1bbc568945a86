"""Find files that share trips, without pairwise comparison.

The files containing a given trip form a file set (the ``circle`` column). Trips with the same file set are
redundant for overlap detection, so only one is kept: a thousand copies of one file form a single file set.

Duplicate data also compresses so well that a huge table can look small enough to broadcast, which
is why joins here use sort-merge hints.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.components import connected_components
from quayside.operators.skew import lookup_join
from quayside.scratch import materialize, materialize_and_measure
from quayside.sources.archives import decode_archive
from quayside.sources.decoding import READABLE
from quayside.trips import TRIP_KEY, TRIP_KEY_LAYOUT

BLOCK_BITS = 32_768
FILES_PER_BLOCK = 30_000
PATHS_PER_TILE = 2_000


def find_overlapping_trip_files(archive: DataFrame) -> DataFrame:
    """Run ``find_overlap_groups`` on an archive's readable data files, ignoring trips with an incomplete key."""
    has_complete_key = " AND ".join(f"{name} IS NOT NULL" for name in TRIP_KEY)
    decoded = decode_archive(archive, TRIP_KEY_LAYOUT).filter(
        f"file_status = '{READABLE}' OR {has_complete_key}"
    )
    deduplicated = materialize(decoded.drop("nulled_values").distinct())
    return find_overlap_groups(
        deduplicated.filter("file_status IS NOT NULL").select("object_key"),
        deduplicated.filter("file_status IS NULL").drop("file_status"),
    )


def find_overlap_groups(files: DataFrame, file_trips: DataFrame) -> DataFrame:
    """Return each file's ``group_key``, ``group_size`` and ``overlap_count``.

    ``file_trips`` has distinct rows of an ``object_key`` and the trip key columns. A group is a
    connected component of files linked by shared trips, identified by its smallest key.
    ``overlap_count`` is the number of other files that a file directly shares a trip with.
    """
    members = _get_file_set_members(file_trips)
    roots = connected_components(
        members.select("object_key", "first_file")
    ).withColumnRenamed("node", "object_key")
    grouped = materialize(
        files.join(roots, "object_key", "left")
        .join(_count_neighbours(members.drop("first_file")), "object_key", "left")
        .selectExpr(
            "object_key",
            "coalesce(root, object_key) AS group_key",
            "zeroifnull(neighbours) AS overlap_count",
        )
    )
    group_sizes = grouped.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return lookup_join(grouped, group_sizes, ["group_key"], "inner").select(
        "object_key", "group_key", "group_size", "overlap_count"
    )


def _get_file_set_members(file_trips: DataFrame) -> DataFrame:
    """Return one row per member of each distinct set of two or more files, with its ``size`` and ``first_file``.

    A file set is identified by a 128-bit hash of its files (``circle``), so no file list is ever built.
    """
    key_cols = [name for name in file_trips.columns if name != "object_key"]
    set_id = F.expr(
        "struct(bit_xor(xxhash64(1, object_key)) AS a, bit_xor(xxhash64(2, object_key)) AS b) AS circle"
    )
    file_sets = (
        file_trips.groupBy(key_cols)
        .agg(
            set_id, F.count("*").alias("size"), F.min("object_key").alias("first_file")
        )
        .filter("size > 1")
        .groupBy("circle", "size", "first_file")
        .agg(F.min(F.struct(*key_cols)).alias("trip"))
        .select("trip.*", "circle", "size", "first_file")
    )
    return materialize(
        lookup_join(file_trips, file_sets.hint("merge"), key_cols, "inner").drop(
            *key_cols
        )
    )


def _count_neighbours(members: DataFrame) -> DataFrame:
    """For each file, count the other files in the union of its file sets.

    Files in the same file sets share a signature (``path``), and the count is computed once per signature. Its
    largest set contributes its size. The others are unioned as bitmaps, only in the blocks where they have members.
    This avoids a row per pair of files, and the blocks distribute very large file sets across tasks.
    """
    file_window = Window.partitionBy("object_key")
    signature = F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(seed), "circle")).over(file_window).alias(seed)
            for seed in "ab"
        )
    )
    is_largest = F.row_number().over(file_window.orderBy(F.desc("size"), "circle")) == 1
    memberships = members.withColumns({"largest": is_largest, "path": signature})
    memberships, file_count = materialize_and_measure(
        memberships, F.count_if("largest")
    )
    bitmaps = _build_file_set_bitmaps(memberships, file_count)

    signature_sets = memberships.select("path", "circle", "largest").distinct()
    smaller_sets = lookup_join(
        signature_sets.filter("NOT largest"),
        bitmaps.select("circle", "block").hint("merge"),
        ["circle"],
    )
    largest_sets = (
        smaller_sets.select("path", "block")
        .distinct()
        .join(signature_sets.filter("largest").hint("merge"), "path")
    )
    bucket = F.pmod(F.xxhash64("path"), F.lit(file_count // PATHS_PER_TILE + 1))
    bitmap_refs = materialize(
        smaller_sets.unionByName(largest_sets).withColumn("tile", bucket)
    )

    # Shuffle each bitmap once per signature bucket (tile) that uses it, then forward-fill it within the bucket.
    bucket_bitmaps = (
        bitmap_refs.select("circle", "block", "tile")
        .distinct()
        .join(bitmaps.hint("merge"), ["circle", "block"])
    )
    fill_window = Window.partitionBy("block", "tile", "circle").orderBy(
        F.asc_nulls_first("path")
    )
    filled_bitmap = F.first("bitmap").over(
        fill_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    extra_counts = (
        bitmap_refs.unionByName(bucket_bitmaps, allowMissingColumns=True)
        .repartition(num_partitions, "block", "tile")
        .withColumn("bitmap", filled_bitmap)
        .filter("path IS NOT NULL AND bitmap IS NOT NULL")
        .groupBy("block", "tile", "path")
        .agg(
            F.expr(
                "bitmap_count(bitmap_or_agg(bitmap)) - sum(if(largest, bitmap_count(bitmap), 0)) AS gain"
            )
        )
        .groupBy("path")
        .agg(F.sum("gain").alias("gain"))
    )
    counts = lookup_join(memberships.filter("largest"), extra_counts, ["path"])
    return counts.selectExpr("object_key", "size + zeroifnull(gain) - 1 AS neighbours")


def _build_file_set_bitmaps(memberships: DataFrame, file_count: int) -> DataFrame:
    """Encode each file set as one ``bitmap`` per ``block`` of files in which it has members."""
    num_buckets = file_count // FILES_PER_BLOCK + 1
    bucket = F.pmod(F.xxhash64("object_key"), F.lit(num_buckets))
    index = F.row_number().over(Window.partitionBy(bucket).orderBy("object_key")) - 1
    bit_positions = memberships.filter("largest").select(
        "object_key",
        (F.floor(index / BLOCK_BITS) * num_buckets + bucket).alias("block"),
        (index % BLOCK_BITS).alias("bit"),
    )
    member_bits = memberships.join(bit_positions.hint("merge"), "object_key")
    return materialize(
        member_bits.groupBy("circle", "block").agg(
            F.bitmap_construct_agg("bit").alias("bitmap")
        )
    )
