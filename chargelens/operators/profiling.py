"""Data profiling: missing values, value frequencies and cardinalities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructField

from chargelens.functions.arithmetic import percent, sum_or_zero
from chargelens.functions.names import quoted_col
from chargelens.operators.columns import present_value

# 2^16 HyperLogLog registers keep the standard error of a distinct count estimate near 0.4%.
SKETCH_PRECISION = 16


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column's data type, missing values and numeric sum in a single pass."""
    row_count = F.count("*")

    def profile_field(field: StructField) -> Column:
        value = present_value(field)
        missing_count = row_count - F.count(value)
        if isinstance(field.dataType, IntegralType):
            value = value.cast("decimal(20,0)")
        numeric_sum = (
            sum_or_zero(value)
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            row_count.alias("row_count"),
            missing_count.alias("missing_count"),
            percent(missing_count, row_count).alias("missing_pct"),
            numeric_sum.cast("double").alias("numeric_sum"),
        )

    return df.agg(F.array(*map(profile_field, df.schema)).alias("profiles")).select(
        F.inline("profiles")
    )


def count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each raw value per column, treating empty strings as null."""
    values = [
        present_value(df.schema[name]).cast("string").alias(name) for name in columns
    ]
    return (
        df.select(values)
        .unpivot([], None, "column_name", "raw_value")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(quoted_col(column)).distinct()


def approx_distinct_profile(
    df: DataFrame, fields: Mapping[str, Column], timestamp: Column
) -> DataFrame:
    """Compute exact non-null counts and approximate distinct counts per field, monthly and overall.

    The overall row has a null month and merges the monthly HLL sketches to avoid a second scan.
    """

    def summarize_field(name: str, value: Column) -> Column:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count(value).alias("values"),
            F.hll_sketch_agg(hashed, SKETCH_PRECISION).alias("sketch"),
        )

    monthly = (
        df.groupBy(F.trunc(timestamp.cast("date"), "month").alias("month"))
        .agg(
            F.array(
                *(summarize_field(name, value) for name, value in fields.items())
            ).alias("fields")
        )
        .select("month", F.inline("fields"))
    )
    grouping_sets = [["field_name", "month"], ["field_name"]]
    return monthly.groupingSets(grouping_sets, "field_name", "month").agg(
        F.sum("values").alias("value_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )
