"""Detect schema drift between files and a table before a load modifies the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.columns import sql_string_literal


def detect_column_drift(files: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return one row per inspected file and column that is 'missing', 'extra', 'retyped' or 'recased'.

    Names are matched case-insensitively and column order is ignored. Each file is compared in the
    partition where it was inspected, so there is no shuffle.
    """
    expected_fields_sql = ", ".join(
        f"named_struct('name', {sql_string_literal(field.name)}, 'type', {sql_string_literal(field.dataType.simpleString())})"
        for field in expected_schema
    )
    drift = (
        F.when(F.isnull("found"), "missing")
        .when(F.isnull("wanted"), "extra")
        .when(F.lower("found.type") != F.lower("wanted.type"), "retyped")
        .when(F.col("found.name") != F.col("wanted.name"), "recased")
    )
    return (
        files.filter("columns IS NOT NULL")
        .withColumn(
            "found_names", F.expr("transform(columns.name, name -> lower(name))")
        )
        .withColumn(
            "wanted_names", F.lit([name.lower() for name in expected_schema.names])
        )
        .withColumn(
            "column_name", F.explode(F.array_union("found_names", "wanted_names"))
        )
        .selectExpr(
            "object_key",
            "column_name",
            "get(columns, int(array_position(found_names, column_name)) - 1) AS found",
            f"get(array({expected_fields_sql}), int(array_position(wanted_names, column_name)) - 1) AS wanted",
        )
        .select(
            "object_key",
            "column_name",
            drift.alias("drift"),
            F.col("found.name").alias("found_name"),
            F.lower("found.type").alias("found_type"),
            F.lower("wanted.type").alias("expected_type"),
        )
        .filter("drift IS NOT NULL")
    )
