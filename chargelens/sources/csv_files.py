"""Lossless reads and writes of UTF-8 CSV with a header row, in a dialect other tools can read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from chargelens.errors import expecting_input
from chargelens.functions.names import quoted_col, quoted
from chargelens.functions.text import missing_to_null
from chargelens.schemas import TEXT, build_schema

# Multiline CSV files are not splittable, so file size determines read parallelism.
ROWS_PER_FILE = 500_000

_DIALECT = {"header": True, "escape": '"', "encoding": "UTF-8"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": ROWS_PER_FILE,
}
_READ_OPTIONS = {
    **_DIALECT,
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV to a new directory, with nulls as empty fields and nested columns as JSON."""
    serialized_df = df.select([_serialize_field(field) for field in df.schema])
    serialized_df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    missing_marks: bool = True,
    splittable: bool = False,
    **options: str,
) -> DataFrame:
    """Read CSV files, validating their headers against ``schema``.

    Without a schema, all columns are strings. Empty fields are read as null, as are ``N/A``,
    ``nan`` and other missing-value markers unless ``missing_marks`` is false. Set ``splittable``
    to parse a single file across multiple tasks; this is only safe if no field contains a newline.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=not splittable, **options)
    if schema is not None:
        csv_types = {
            field.name: TEXT if _is_nested(field) else field.dataType
            for field in schema
        }
        reader = reader.schema(build_schema(**csv_types))
    with expecting_input(str(path)):
        df = reader.csv(path)
    return df.select(
        [_deserialize_field(field, missing_marks) for field in schema or df.schema]
    )


def _serialize_field(field: StructField) -> Column | str:
    name = quoted(field.name)
    return F.to_json(name).alias(field.name) if _is_nested(field) else name


def _deserialize_field(field: StructField, missing_marks: bool) -> Column | str:
    if _is_nested(field):
        return F.from_json(quoted_col(field.name), field.dataType).alias(field.name)
    if missing_marks and field.dataType == TEXT:
        return missing_to_null(quoted_col(field.name)).alias(field.name)
    return quoted(field.name)


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, (ArrayType, MapType, StructType))
