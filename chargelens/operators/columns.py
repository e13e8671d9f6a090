"""Schema helpers for flattening, selecting and validating columns."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

from chargelens.errors import SchemaError
from chargelens.functions.coercion import nan_to_null
from chargelens.functions.names import quoted_col
from chargelens.functions.text import empty_to_null

log = logging.getLogger(__name__)


def flatten_structs(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into columns named by field path. Arrays are left unchanged."""

    def flatten(path: str, value: Column, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from flatten(
                    path + separator + field.name, value[field.name], field.dataType
                )
        else:
            yield value.alias(path)

    return df.select(
        [
            leaf
            for root in df.schema
            for leaf in flatten(root.name, quoted_col(root.name), root.dataType)
        ]
    )


def find_missing_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    """Return the expected columns that are missing from ``df``."""
    existing = set(df.columns)
    return [name for name in expected if name not in existing]


def require_columns(df: DataFrame, expected: Iterable[str], table_name: str) -> None:
    """Raise ``SchemaError`` if any expected column is missing."""
    if missing := find_missing_columns(df, expected):
        raise SchemaError(f"{table_name} lacks {', '.join(missing)}")


def select_core_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``renames``, logging and skipping any that are missing."""
    missing = find_missing_columns(df, renames)
    if missing:
        log.warning("Columns absent from the input: %s", ", ".join(missing))
    return df.select(
        [
            quoted_col(old).alias(new)
            for old, new in renames.items()
            if old not in missing
        ]
    )


def require_schema(
    df: DataFrame, expected: Iterable[StructField], table_name: str
) -> None:
    """Raise ``SchemaError`` if any expected column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {expected_type} but is {actual_types.get(field.name, 'absent')}"
        for field in expected
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")


@cache
def present_value(field: StructField) -> Column:
    """Return the column with missing-value sentinels (empty strings and NaN) replaced by null."""
    if isinstance(field.dataType, StringType):
        return empty_to_null(quoted_col(field.name))
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return nan_to_null(quoted_col(field.name))
    return quoted_col(field.name)


def nullify_empty_values(df: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null in every top-level column."""
    return df.select([present_value(field).alias(field.name) for field in df.schema])
