"""Decode each station's connector list and explode it into one row per connector."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from chargelens.functions.decoding import (
    parse_json_objects,
    python_literal_to_json,
    parse_repr_objects,
)
from chargelens.operators.sequences import with_running_total
from chargelens.schemas import CONNECTOR_DOCUMENT_SCHEMA, CONNECTOR_PATHS, build_schema


def decode_connections(
    df: DataFrame, fields: StructType = CONNECTOR_DOCUMENT_SCHEMA
) -> DataFrame:
    """Add the typed ``connectors`` array and its ``decode_status``: decoded, missing or malformed.

    ``connections`` may be an array already, or a list of dictionaries serialised as a Python
    literal, from which ``fields`` are read. Only the few literals that the JVM fast path cannot
    parse fall back to Python.
    """
    source = F.col("connections")
    if isinstance(df.schema["connections"].dataType, ArrayType):
        decoded = df.withColumn("connectors", source)
        is_present = source.isNotNull()
    else:
        fast_path_result = F.col("_regular")
        fallback_input = F.when(
            fast_path_result.isNull() & source.contains("]"), source
        )
        fallback_result = parse_json_objects(
            F.col("_json"), fields, allowNonNumericNumbers=True
        )
        decoded = (
            df.withColumn("_regular", parse_repr_objects(source, fields))
            .withColumn("_json", python_literal_to_json(fallback_input))
            .withColumn("connectors", F.coalesce(fast_path_result, fallback_result))
            .drop("_regular", "_json")
        )
        is_present = source != ""
    status = F.when(F.isnotnull("connectors"), "decoded").when(is_present, "malformed")
    return decoded.withColumn("decode_status", status.otherwise("missing"))


def explode_connections(
    decoded: DataFrame,
    row_key: Sequence[str] = ("row_no",),
    paths: Mapping[str, str] = CONNECTOR_PATHS,
) -> DataFrame:
    """Return one row per connector, with its original ``station_id`` and array index ``pos``."""
    # An inner explode would make Spark check for an empty array first and so decode it twice.
    exploded = decoded.select(
        *row_key,
        "station_id",
        F.posexplode_outer("connectors").alias("pos", "connector"),
    ).filter(F.isnotnull("pos"))
    fields = [F.col(f"connector.{path}").alias(name) for name, path in paths.items()]
    return exploded.select(*row_key, "pos", "station_id", *fields)


def malformed_connections(decoded: DataFrame) -> DataFrame:
    """Return the rows whose ``connections`` could not be decoded, including the raw text."""
    return decoded.filter(F.col("decode_status") == "malformed").select(
        "row_no", "station_id", "connections"
    )


def station_ordinal(core: DataFrame) -> DataFrame:
    """Assign zero-based ordinals to decodable rows in ``row_no`` order, keeping ``station_id``."""
    audit = decode_connections(core, fields=build_schema()).select(
        "row_no",
        "station_id",
        "decode_status",
        F.array_size("connectors").alias("connection_count"),
    )
    is_decoded = F.col("decode_status") == "decoded"
    return with_running_total(audit, [], ["row_no"], is_decoded.cast("long")).select(
        *audit.columns,
        F.when(is_decoded, F.col("total_before")).alias("station_ordinal"),
    )
