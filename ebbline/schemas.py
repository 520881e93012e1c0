"""Compare schemas and conform DataFrames to them. Fields match by name, ignoring case and order."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from ebbline.errors import RetentionError

# Lossless cast targets for each type, and the decimal precision required by each integer type.
_WIDENING_CASTS = {
    "byte": {"short", "integer", "long", "float", "double"},
    "short": {"integer", "long", "float", "double"},
    "integer": {"long", "double"},
    "float": {"double"},
    "boolean": {"string"},
    "date": {"timestamp_ntz", "string"},
    "timestamp_ntz": {"string"},
    "string": {"string"},
}
_INTEGER_DIGITS = {"byte": 3, "short": 5, "integer": 10, "long": 19}


def missing_columns(source: StructType, target: StructType) -> list[StructField]:
    """Return the top-level columns of ``source`` that are missing from ``target``."""
    target_names = {name.lower() for name in target.names}
    return [field for field in source.fields if field.name.lower() not in target_names]


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    type_name = source.typeName()
    if (
        source == target
        or type_name == "void"
        or target.typeName() in _WIDENING_CASTS.get(type_name, ())
    ):
        return True
    if not isinstance(target, DecimalType):
        return isinstance(source, NumericType) and target.typeName() == "string"
    if isinstance(source, DecimalType):
        return 0 <= target.scale - source.scale <= target.precision - source.precision
    return (
        type_name in _INTEGER_DIGITS
        and _INTEGER_DIGITS[type_name] <= target.precision - target.scale
    )


def _find_incompatible_fields(
    source: DataType, target: DataType, prefix: str = ""
) -> list[str]:
    """Recursively list the fields that are missing from ``target`` or cannot be cast to it losslessly."""
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return _find_incompatible_fields(source.elementType, target.elementType, prefix)
    if isinstance(source, MapType) and isinstance(target, MapType):
        key_mismatches = _find_incompatible_fields(
            source.keyType, target.keyType, prefix
        )
        return key_mismatches + _find_incompatible_fields(
            source.valueType, target.valueType, prefix
        )
    if not (isinstance(source, StructType) and isinstance(target, StructType)):
        return (
            []
            if _is_lossless_cast(source, target)
            else [f"room for {prefix[:-1]} as {source.simpleString()}"]
        )
    target_types = {field.name.lower(): field.dataType for field in target.fields}
    mismatches = []
    for field in source.fields:
        path = prefix + field.name
        if field.name.lower() in target_types:
            mismatches += _find_incompatible_fields(
                field.dataType, target_types[field.name.lower()], f"{path}."
            )
        else:
            mismatches.append(path)
    return mismatches


def require_compatible_schema(
    source: StructType, target: StructType, target_name: str
) -> None:
    """Raise unless ``target`` can store every column and nested field of ``source`` without data loss."""
    mismatches = _find_incompatible_fields(source, target)
    if mismatches:
        raise RetentionError(
            "SCHEMA_MISMATCH", f"{target_name} lacks {', '.join(mismatches)}"
        )


def conform_to_schema(df: DataFrame, target: StructType, target_name: str) -> DataFrame:
    """Cast ``df`` to the target schema as an insert would, raising if data could be lost.

    Columns that exist only in the target are filled with nulls.
    """
    require_compatible_schema(df.schema, target, target_name)
    return df.to(target.toNullable())


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark supports equality comparison for this type; maps and variants are unsupported."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type.fields)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))
