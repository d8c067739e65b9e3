"""Normalize feed columns to nullable scalar types and resolve schema drift across batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from scorelake.functions.quoting import quoted
from scorelake.operators.frames import union_all

_NESTED_TYPES = (StructType, ArrayType, MapType, VariantType)
_FLOAT_TYPES = (FloatType, DoubleType)
_PORTABLE_TYPES = (
    BooleanType,
    IntegerType,
    LongType,
    DecimalType,
    StringType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# By default, Spark truncates JSON timestamps to milliseconds and handles nulls per session config.
_JSON_OPTIONS = r"""map(
    'ignoreNullFields', 'true',
    'timeZone', 'UTC',
    'timestampFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSSXXX',
    'timestampNTZFormat', 'yyyy-MM-dd\'T\'HH:mm:ss.SSSSSS')"""


def normalize_types(df: DataFrame) -> DataFrame:
    """Convert each column to a scalar that any serving store supports, based only on its type.

    Nested values become compact JSON, NaN becomes null, small integers widen to int, binary values
    are hex-encoded and unsupported types are cast to string. All other columns are unchanged.
    """
    return _convert_to_scalars(df, keep=_PORTABLE_TYPES)


def select_nested(relation: str, schema: StructType) -> str:
    """Return SQL that parses JSON from :func:`normalize_types` back to the types in ``schema``."""
    exprs = [
        (
            f"from_json({quoted(field.name)}, '{field.dataType.simpleString()}', {_JSON_OPTIONS})"
            if isinstance(field.dataType, _NESTED_TYPES)
            else quoted(field.name)
        )
        for field in schema
    ]
    select_list = ", ".join(
        f"{expr} AS {quoted(name)}" for expr, name in zip(exprs, schema.names)
    )
    return f"SELECT {select_list} FROM {relation}"


def union_with_schema_drift(batches: Sequence[DataFrame]) -> DataFrame:
    """Union batches whose columns may be missing, reordered or of different types."""
    flat_dfs = [
        _convert_to_scalars(df, keep=(*_PORTABLE_TYPES, NullType)) for df in batches
    ]
    schema = merge_schemas(df.schema for df in flat_dfs)
    return union_all(align_to_schema(df, schema) for df in flat_dfs)


def merge_schemas(schemas: Iterable[StructType]) -> StructType:
    """Merge ``schemas`` into one schema of nullable fields, widening types as needed.

    Names match case-insensitively, as in Spark. Mixed integer types widen to bigint, integers
    mixed with floating-point types widen to double, and any other mix falls back to string.
    A plain union would implicitly cast strings to numbers and fail on non-numeric values.
    """
    fields_by_name: dict[str, list[StructField]] = {}
    for schema in schemas:
        for field in schema:
            fields_by_name.setdefault(field.name.lower(), []).append(field)
    return StructType(
        [
            StructField(
                fields[0].name, _find_common_type([field.dataType for field in fields])
            )
            for fields in fields_by_name.values()
        ]
    )


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, filling missing ones with null."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"cast({quoted(field.name) if field.name.lower() in existing_columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        )
    )


def _convert_to_scalars(df: DataFrame, keep: tuple[type[DataType], ...]) -> DataFrame:
    columns = [(quoted(field.name), field.dataType) for field in df.schema]
    return df.selectExpr(
        *(
            (
                column
                if isinstance(dtype, keep)
                else f"{_to_scalar_sql(column, dtype)} AS {column}"
            )
            for column, dtype in columns
        )
    )


def _to_scalar_sql(column: str, dtype: DataType) -> str:
    if isinstance(dtype, _FLOAT_TYPES):
        return f"if(isnan({column}), NULL, {column})"
    if isinstance(dtype, _NESTED_TYPES):
        return f"to_json({column}, {_JSON_OPTIONS})"
    if isinstance(dtype, IntegralType):
        return f"int({column})"
    if isinstance(dtype, BinaryType):
        return f"hex({column})"
    return f"string({column})"


def _find_common_type(dtypes: Sequence[DataType]) -> DataType:
    dtypes = [dtype for dtype in dtypes if not isinstance(dtype, NullType)] or [
        StringType()
    ]
    if len(set(dtypes)) == 1:
        return dtypes[0]
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return LongType()
    if all(isinstance(dtype, (IntegralType, *_FLOAT_TYPES)) for dtype in dtypes):
        return DoubleType()
    return StringType()
