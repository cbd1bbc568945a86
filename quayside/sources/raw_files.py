"""Read raw zone files whose schemas may differ.

Files are first validated with Arrow on executors, because Spark's reader keeps the leading rows of a partially corrupt
file. Valid files are then grouped by schema and scanned by Spark. Arrow decoding is the fallback for files that Spark
cannot open, that need more than a cast, or that exceed the limits on schemas and paths per query plan.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from quayside.errors import SchemaConflict
from quayside.functions.columns import quote_identifier
from quayside.functions.keys import is_data_file
from quayside.scratch import materialize
from quayside.session import create_report_df
from quayside.sources.decoding import (
    READABLE,
    INSPECTION_SCHEMA,
    decode,
    inspect_parquet,
    label_batches,
    open_parquet,
    open_stored,
)
from quayside.sources.layouts import (
    BatchConverter,
    StoredColumn,
    conform_columns,
    merge_columns,
)
from quayside.sources.listing import list_files
from quayside.sources.parquet import scan_files
from quayside.sources.tasks import map_records, repartition_by_file_size
from quayside.sources.zones import Zone, open_zone

PART_BYTES = 128 * 1024 * 1024
SMALL_FILE_BYTES = 256 * 1024
MAX_SCANNED_LAYOUTS = 32
SCANNED_FILES = 500_000

# Spark skips names starting with '.' or '_', Hadoop rejects colons, and non-ASCII handling depends on the JVM locale.
_SPARK_UNSAFE_KEY_PATTERN = r"(^|/)[._]|\._COPYING_$|[^ -~]|[:\\]"


@dataclass(frozen=True)
class RawScan:
    """Rows read from a zone, with reports of unreadable files, dropped columns and nulled values."""

    rows: DataFrame
    unreadable_files: DataFrame
    dropped_columns: DataFrame
    nulled_values: DataFrame


def scan_raw_zone(spark: SparkSession, root: str, layout: str) -> RawScan:
    """Read all valid data files under ``root`` with the DDL schema ``layout``, adding ``object_key`` to each row.

    Values that cannot be converted become null (see ``BatchConverter``); their rows and files are kept.
    """
    zone = open_zone(spark, root)
    schema = StructType.fromDDL(layout)
    files_df = inspect_data_files(spark, zone, BatchConverter(to_arrow_schema(schema)))
    dropped_columns_df = (
        files_df.select(F.explode("columns.name").alias("column_name"))
        .where(~F.lower("column_name").isin([name.lower() for name in schema.names]))
        .groupBy("column_name")
        .agg(F.count("*").alias("file_count"))
    )
    is_readable = F.col("status") == READABLE
    unreadable_df = files_df.where(~is_readable).select("object_key", "status")
    rows_df = read_tagged_files(
        files_df.where(is_readable), zone, schema, round_to_double=False
    )
    return RawScan(rows_df, unreadable_df, dropped_columns_df, nulled_values(files_df))


def inspect_data_files(
    spark: SparkSession, zone: Zone, conversion: BatchConverter | None = None
) -> DataFrame:
    """Run ``inspect_files`` on the zone's Parquet files, skipping marker, temporary and other non-data files."""
    return inspect_files(
        list_files(spark, zone).where(is_data_file(F.col("object_key"))),
        zone,
        conversion=conversion,
    )


def inspect_files(
    files_df: DataFrame,
    zone: Zone,
    part_bytes: int = PART_BYTES,
    conversion: BatchConverter | None = None,
) -> DataFrame:
    """Decode the listed files and return each file's key, size and ``InspectionResult`` fields.

    ``status`` is 'readable', 'empty', 'not_parquet' or 'damaged'. Storage errors fail the task
    instead, so an outage is never misreported as file corruption.
    """

    def inspect_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, size, split_index, num_splits in records:
            with open_stored(zone, key, whole=num_splits == 1) as source:
                yield key, size, *inspect_parquet(
                    source, split_index, num_splits, conversion
                )

    results_df = map_records(
        _split_files(files_df, part_bytes),
        inspect_partition,
        f"object_key string, size_bytes bigint, {INSPECTION_SCHEMA}",
    )
    error_status = F.max(F.nullif(F.col("status"), F.lit(READABLE)))
    return materialize(
        results_df.groupBy("object_key", "size_bytes").agg(
            F.coalesce(error_status, F.lit(READABLE)).alias("status"),
            F.when(error_status.isNull(), F.sum("row_count")).alias("row_count"),
            F.when(error_status.isNull(), F.first("columns")).alias("columns"),
            F.when(error_status.isNull(), F.first("plain")).alias("plain"),
            F.when(error_status.isNull(), F.flatten(F.collect_list("nulled"))).alias(
                "nulled"
            ),
        )
    )


def inspect_footers(files_df: DataFrame, zone: Zone) -> DataFrame:
    """Like ``inspect_files``, but check only footers. A corrupt page causes a failure later, when the file is read."""

    def inspect_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for key, size in records:
            with open_stored(zone, key, whole=size <= SMALL_FILE_BYTES) as source:
                yield key, size, *inspect_parquet(source, part=None)

    repartitioned_df = repartition_by_file_size(
        files_df.select("object_key", "size_bytes"), F.lit(SMALL_FILE_BYTES)
    )
    return materialize(
        map_records(
            repartitioned_df,
            inspect_partition,
            f"object_key string, size_bytes bigint, {INSPECTION_SCHEMA}",
        )
    )


def nulled_values(files_df: DataFrame) -> DataFrame:
    """Return the ``value_count`` nulled by conversion for each inspected ``object_key`` and ``column_name``."""
    grouped_counts = files_df.select("object_key", F.inline("nulled")).groupBy(
        "object_key", "column_name"
    )
    return grouped_counts.agg(F.sum("value_count").alias("value_count"))


def read_files(
    files_df: DataFrame, zone: Zone, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Read all rows and columns of validated files, widening numeric types. Fail if any value would be lost."""
    schema = merge_file_schemas(files_df)
    return (
        _read(files_df, zone, schema, part_bytes, round_to_double=True, lossless=True)
        .drop("_0")
        .toDF(*schema.names)
    )


def read_tagged_files(
    files_df: DataFrame,
    zone: Zone,
    layout: StructType,
    part_bytes: int = PART_BYTES,
    *,
    round_to_double: bool = True,
) -> DataFrame:
    """Read validated files, returning ``object_key`` followed by the columns of ``layout``.

    An existing ``object_key`` column is renamed to ``source_object_key``. Values that cannot be converted become null.
    """
    reserved_names = {"object_key", *map(str.lower, layout.names)}

    def make_unique_name(name: str) -> str:
        return (
            make_unique_name(f"source_{name}")
            if name.lower() in reserved_names
            else name
        )

    names = [
        make_unique_name(name) if name.lower() == "object_key" else name
        for name in layout.names
    ]
    return _read(
        files_df, zone, layout, part_bytes, round_to_double, lossless=False
    ).toDF("object_key", *names)


def _read(
    files_df: DataFrame,
    zone: Zone,
    layout: StructType,
    part_bytes: int,
    round_to_double: bool,
    lossless: bool,
) -> DataFrame:
    """Read rows with their object key, using positional column names to avoid collisions with the key column."""
    spark = files_df.sparkSession
    types = [StringType(), *(field.dataType for field in layout)]
    schema = StructType(
        [StructField(f"_{index}", data_type) for index, data_type in enumerate(types)]
    )
    is_spark_readable = F.expr("plain AND size(nulled) = 0") & ~F.col(
        "object_key"
    ).rlike(_SPARK_UNSAFE_KEY_PATTERN)
    files_df = files_df.where("row_count > 0").withColumn(
        "group", F.when(is_spark_readable, F.xxhash64("columns")).otherwise(0)
    )
    groups = files_df.groupBy("group").agg(
        F.count("*").alias("files"), F.first("columns").alias("columns")
    )
    groups = (
        groups.orderBy(F.desc("files"), "group")
        .limit(MAX_SCANNED_LAYOUTS + 1)
        .collect()
    )

    scan_schemas = {}
    remaining_capacity = SCANNED_FILES
    for group in groups[:MAX_SCANNED_LAYOUTS]:
        if (
            group.group
            and group.files <= remaining_capacity
            and _needs_only_casts(file_schema := _build_schema(group.columns), layout)
        ):
            scan_schemas[group.group], remaining_capacity = (
                file_schema,
                remaining_capacity - group.files,
            )
    is_scanned = F.col("group").isin(list(scan_schemas))
    keys = (
        files_df.where(is_scanned).select("group", "object_key").collect()
        if scan_schemas
        else []
    )
    dfs = [create_report_df(spark, [], schema.toDDL())]
    for group, file_schema in scan_schemas.items():
        group_df = scan_files(
            spark,
            (f"{zone.uri}/{key}" for file_group, key in keys if file_group == group),
            file_schema,
        )
        dfs.append(
            group_df.select(
                _extract_object_key(group_df, zone),
                *conform_columns(file_schema, layout),
            )
        )
    if len(scan_schemas) < len(groups):
        conversion = BatchConverter(to_arrow_schema(layout), round_to_double)
        dfs.append(
            _decode(
                _split_files(files_df.where(~is_scanned), part_bytes),
                zone,
                conversion,
                lossless,
                schema,
            )
        )
    return reduce(DataFrame.union, dfs)


def _build_schema(columns: list[Row]) -> StructType:
    return StructType.fromDDL(
        f"struct<{', '.join(f'{quote_identifier(column.name)}: {column.type}' for column in columns)}>"
    )


def _needs_only_casts(file_schema: StructType, layout: StructType) -> bool:
    target_types = {field.name.lower(): field.dataType for field in layout}
    type_pairs = (
        {field.dataType, target_types.get(field.name.lower(), field.dataType)}
        for field in file_schema
    )
    return all(
        len(pair) == 1 or all(isinstance(data_type, NumericType) for data_type in pair)
        for pair in type_pairs
    )


def _extract_object_key(rows: DataFrame, zone: Zone) -> Column:
    """Extract the zone-relative key from the full, URL-encoded file path that Spark reports."""
    depth = urlsplit(zone.uri.replace("?", "").replace("#", "")).path.count("/")
    file_uri = rows.metadataColumn("_metadata")["file_path"]
    relative_path = F.regexp_replace(
        file_uri, f"^[^:]+:(//[^/]*)?(/[^/]*){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))


def _decode(
    splits_df: DataFrame,
    zone: Zone,
    conversion: BatchConverter,
    lossless: bool,
    schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        nulled_counts = Counter()
        for split_batch in batches:
            for key, _, split_index, num_splits in zip(
                *split_batch.to_pydict().values()
            ):
                with open_stored(zone, key, whole=num_splits == 1) as source:
                    for batch in decode(open_parquet(source), split_index, num_splits):
                        yield (key,), conversion.apply(batch, nulled_counts)
                if lossless and nulled_counts:
                    raise SchemaConflict(
                        f"{key} has values that do not fit the columns {sorted(nulled_counts)}"
                    )

    return splits_df.mapInArrow(
        lambda batches: label_batches(decode_partition(batches), arrow_schema), schema
    )


def _split_files(files_df: DataFrame, part_bytes: int) -> DataFrame:
    """Return one row per file split, so that large files can be decoded in parallel."""
    num_splits = F.greatest(F.ceil(F.col("size_bytes") / part_bytes), F.lit(1))
    split_index = F.explode(F.sequence(F.lit(0), num_splits - 1))
    splits_df = files_df.select(
        "object_key", "size_bytes", split_index.alias("part"), num_splits.alias("parts")
    )
    return repartition_by_file_size(splits_df, F.col("size_bytes") / F.col("parts"))


def merge_file_schemas(
    files_df: DataFrame, *, commonest_wins: bool = False
) -> StructType:
    """Merge the schemas of all inspected files, using the most common column order.

    Type conflicts raise an error unless ``commonest_wins`` is set, which uses the type from the most common schema.
    Only distinct (column name, type) pairs are collected to the driver.
    """
    schema_counts_df = files_df.groupBy("columns").count()
    variants = (
        schema_counts_df.select(
            "count", F.xxhash64("columns").alias("layout"), F.posexplode("columns")
        )
        .groupBy("col.name", "col.type")
        .agg(F.min(F.struct(-F.col("count"), "layout", "pos")).alias("place"))
        .collect()
    )
    variants.sort(key=lambda variant: tuple(variant.place))
    columns = (
        StoredColumn(position, field.name, field.dataType)
        for position, field in enumerate(_build_schema(variants))
    )
    return merge_columns(columns, first_wins=commonest_wins)


def read_first_rows(
    spark: SparkSession, root: str, key: str, n: int = 5
) -> pd.DataFrame:
    """Return the first ``n`` rows of a file as a preview, decoding only the batches needed."""
    with open_stored(open_zone(spark, root), key, whole=False) as source:
        parquet_file = open_parquet(source)
        batches = []
        for batch in decode(parquet_file):
            batches.append(batch)
            if sum(map(len, batches)) >= n:
                break
        return (
            pa.Table.from_batches(batches, parquet_file.schema_arrow)
            .slice(0, n)
            .to_pandas()
        )
