"""Schema merging and conversion for files that differ in columns, column name case and numeric types."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from quayside.errors import SchemaConflict
from quayside.functions.columns import column, quote_identifier

# Decimal precision needed to represent each integer type.
_INTEGER_PRECISION = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}

# Arrow primitive types mapped to the types that Spark's Parquet reader infers for them.
_SPARK_TYPE_NAMES = {
    pa.null(): "void",
    pa.bool_(): "boolean",
    pa.int8(): "tinyint",
    pa.int16(): "smallint",
    pa.int32(): "int",
    pa.int64(): "bigint",
    pa.uint8(): "smallint",
    pa.uint16(): "int",
    pa.uint32(): "bigint",
    pa.uint64(): "decimal(20,0)",
    pa.float32(): "float",
    pa.float64(): "double",
    pa.string(): "string",
    pa.large_string(): "string",
    pa.string_view(): "string",
    pa.binary(): "binary",
    pa.large_binary(): "binary",
    pa.binary_view(): "binary",
    pa.date32(): "date",
    pa.date64(): "date",
}


class StoredColumn(NamedTuple):
    position: int
    name: str
    data_type: DataType


def spark_type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark SQL name of an Arrow type, or its Arrow name if Spark has no equivalent."""
    if pa.types.is_dictionary(arrow_type):
        return spark_type_name(arrow_type.value_type)
    if pa.types.is_timestamp(arrow_type):
        return "timestamp" if arrow_type.tz else "timestamp_ntz"
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    if pa.types.is_fixed_size_binary(arrow_type):
        return "binary"
    if pa.types.is_map(arrow_type):
        return f"map<{spark_type_name(arrow_type.key_type)},{spark_type_name(arrow_type.item_type)}>"
    if pa.types.is_struct(arrow_type):
        return f"struct<{','.join(f'{_quote_field_name(field.name)}:{spark_type_name(field.type)}' for field in arrow_type)}>"
    if pa.types.is_nested(arrow_type):
        return f"array<{spark_type_name(arrow_type.value_type)}>"
    if isinstance(arrow_type, pa.BaseExtensionType):
        return spark_type_name(arrow_type.storage_type)
    return _SPARK_TYPE_NAMES.get(arrow_type) or str(arrow_type)


def _quote_field_name(name: str) -> str:
    return (
        name if re.fullmatch("[A-Za-z_][A-Za-z0-9_]*", name) else quote_identifier(name)
    )


def merge_columns(
    columns: Iterable[StoredColumn], *, first_wins: bool = False
) -> StructType:
    """Merge the given columns into one schema, independent of input order.

    Names are matched case-insensitively and lowercased when their case differs between files.
    Columns are ordered by their earliest position. Incompatible types raise ``SchemaConflict``
    unless ``first_wins`` is set, in which case conflicting types at later positions are ignored.
    """
    variants = defaultdict(list)
    for col in columns:
        variants[col.name.lower()].append(col)
    fields = []
    for name in sorted(
        variants, key=lambda name: (min(col.position for col in variants[name]), name)
    ):
        spellings = {col.name for col in variants[name]}
        types = set()
        for col in sorted(variants[name], key=lambda col: col.position):
            if not first_wins or _can_merge_types(name, types | {col.data_type}):
                types.add(col.data_type)
        data_type = _find_widest_type(name, types)
        fields.append(
            StructField(spellings.pop() if len(spellings) == 1 else name, data_type)
        )
    return StructType(fields)


def _can_merge_types(name: str, types: set[DataType]) -> bool:
    try:
        _find_widest_type(name, types)
    except SchemaConflict:
        return False
    return True


def _find_widest_type(name: str, types: set[DataType]) -> DataType:
    # A column that is NullType in every file holds only nulls, but needs a concrete type to be written.
    types = types - {NullType()} or {StringType()}
    if len(types) == 1:
        return types.pop()
    if types <= _INTEGER_PRECISION.keys():
        return max(types, key=_INTEGER_PRECISION.get)
    if all(isinstance(t, NumericType) for t in types):
        if types & {FloatType(), DoubleType()}:
            return DoubleType()
        decimal_types = [
            DecimalType(_INTEGER_PRECISION[t], 0) if t in _INTEGER_PRECISION else t
            for t in types
        ]
        scale = max(t.scale for t in decimal_types)
        precision = scale + max(t.precision - t.scale for t in decimal_types)
        if precision <= 38:
            return DecimalType(precision, scale)
    raise SchemaConflict(
        f"column {name!r} is stored as {' and '.join(sorted(t.simpleString() for t in types))}"
    )


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge several schemas into one. The widest schema sets the column order; other columns are appended."""
    widest_first = sorted(schemas, key=lambda schema: (-len(schema), schema.json()))
    fields = (field for schema in widest_first for field in schema.toNullable())
    return merge_columns(
        StoredColumn(position, field.name, field.dataType)
        for position, field in enumerate(fields)
    )


def union_with_merged_schema(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` using their merged schema, filling missing columns with nulls."""
    merged_schema = merge_schemas(df.schema for df in dfs)
    return reduce(
        DataFrame.union,
        (df.select(conform_columns(df.schema, merged_schema)) for df in dfs),
    )


def conform_columns(
    source_schema: StructType, target_schema: StructType
) -> list[Column | str]:
    """Return expressions that cast columns to ``target_schema``, ignoring name case. Missing columns become null."""
    source_fields = {field.name.lower(): field for field in source_schema}
    select_exprs = []
    for target_field in target_schema:
        source_field = source_fields.get(target_field.name.lower())
        if source_field == target_field:
            select_exprs.append(quote_identifier(target_field.name))
        else:
            expr = column(source_field.name) if source_field else F.lit(None)
            select_exprs.append(
                expr.cast(target_field.dataType).alias(target_field.name)
            )
    return select_exprs


class BatchConverter(NamedTuple):
    """Converts record batches to a target schema.

    Columns are matched by name case-insensitively. Missing columns are filled with nulls and extra ones are dropped.

    Values are never reinterpreted: any that the target type cannot represent exactly, or that belong to another
    type family (string, numeric, temporal), are set to null and counted. With ``round_to_double``, any number
    may be cast to a double, even if it loses precision.
    """

    layout: pa.Schema
    round_to_double: bool = False

    def apply(self, batch: pa.RecordBatch, nulled_counts: Counter) -> pa.RecordBatch:
        if batch.schema.equals(self.layout):
            return batch
        by_name = dict(zip(batch.schema.names, batch.columns))
        by_lowercase_name = {
            name.lower(): values for name, values in reversed(by_name.items())
        }
        columns = []
        for name, target_type in zip(self.layout.names, self.layout.types):
            source = by_name.get(name, by_lowercase_name.get(name.lower()))
            columns.append(
                pa.nulls(batch.num_rows, target_type)
                if source is None
                else self._convert(source, target_type)
            )
            if source is not None and columns[-1].null_count > source.null_count:
                nulled_counts[name] += columns[-1].null_count - source.null_count
        return pa.RecordBatch.from_arrays(columns, schema=self.layout)

    def _convert(self, values: pa.Array, target_type: pa.DataType) -> pa.Array:
        if values.type == target_type:
            return values
        if pa.types.is_dictionary(values.type):
            values = values.dictionary_decode()
        if pa.types.is_float16(values.type):
            values = values.cast(pa.float32())
        if _is_numeric(values.type) and _is_numeric(target_type):
            return _cast_numeric(values, target_type, self.round_to_double)
        if _is_temporal(values.type) and _is_temporal(target_type):
            converted = values.cast(target_type, safe=False)
            return pc.if_else(
                pc.equal(converted.cast(values.type, safe=False), values),
                converted,
                None,
            )
        is_same_spark_type = spark_type_name(values.type) == spark_type_name(
            target_type
        )
        return (
            values.cast(target_type)
            if is_same_spark_type
            else pa.nulls(len(values), target_type)
        )


def _is_numeric(arrow_type: pa.DataType) -> bool:
    return (
        pa.types.is_integer(arrow_type)
        or pa.types.is_floating(arrow_type)
        or pa.types.is_decimal(arrow_type)
    )


def _is_temporal(arrow_type: pa.DataType) -> bool:
    return pa.types.is_timestamp(arrow_type) or pa.types.is_date(arrow_type)


def _cast_numeric(
    values: pa.Array, target_type: pa.DataType, round_to_double: bool
) -> pa.Array:
    """Cast numeric values, setting to null any that do not round-trip exactly or that change sign."""
    converted = _cast_to_nearest(values, target_type)
    if round_to_double and pa.types.is_float64(target_type):
        return converted
    round_trips = pc.equal(_cast_to_nearest(converted, values.type), values)
    signs = (
        pc.sign(array.cast(pa.float64(), safe=False)) for array in (converted, values)
    )
    return pc.if_else(
        pc.or_(pc.and_(round_trips, pc.equal(*signs)), pc.is_nan(converted)),
        converted,
        None,
    )


def _cast_to_nearest(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if pa.types.is_decimal(target_type):
        magnitude = pc.abs(values.cast(pa.float64(), safe=False))
        values = pc.if_else(
            pc.less_equal(
                magnitude, 10.0 ** (target_type.precision - target_type.scale)
            ),
            values,
            None,
        )
        values = (
            values.cast(pa.decimal128(20, 0))
            if pa.types.is_integer(values.type)
            else values
        )
    elif pa.types.is_decimal(values.type) and pa.types.is_floating(target_type):
        # Cast via string because Arrow's direct decimal-to-float cast can be off in the last bit.
        values = values.cast(pa.string())
    return values.cast(target_type, safe=False)
