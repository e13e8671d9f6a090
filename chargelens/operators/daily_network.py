"""Daily network snapshots per operator, forward-filling each station's last polled state.

To avoid a station-by-day cross join, each state's validity interval is split into a few aligned
blocks of 1, 2, 4, ... days. States are aggregated per operator and block, and only those aggregates
are exploded into days. Nothing is subtracted, so an outlier price cannot introduce floating-point
error into the means of later days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import percent, ratio, sum_or_zero
from chargelens.functions.operator_names import operator_name
from chargelens.operators.cleaning import parse_tariffs
from chargelens.operators.history import POLL_ORDER
from chargelens.schemas import DATE, INT, build_schema
from chargelens.sources.scratch import checkpoint
from chargelens.sources.tables import create_local_dataframe

_COUNT_COLUMNS = (
    "station_count",
    "polled_count",
    "operational_count",
    "charging_points",
)


def get_polled_days(feed: DataFrame, first_day: date, last_day: date) -> list[date]:
    """Return the sorted UTC dates in the inclusive range that have at least one poll."""
    days = feed.select(_poll_date().alias("day")).distinct().collect()
    return sorted(day for (day,) in days if first_day <= day <= last_day)


def daily_network(feed: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compute network size, market share and mean AC price per operator and day.

    ``days`` must be consecutive entries from ``get_polled_days``.
    """
    calendar = F.broadcast(
        create_local_dataframe(
            feed.sparkSession,
            [
                {"snapshot_date": day, "day_no": day_no}
                for day_no, day in enumerate(days, start=1)
            ],
            build_schema(snapshot_date=DATE, day_no=INT),
        )
    )
    states = _get_daily_states(
        feed.filter(_poll_date() <= max(days, default=None)), calendar
    )
    next_poll_day = F.lead("day_no").over(
        Window.partitionBy("station_id").orderBy("day_no")
    )
    block_start = F.col("start")
    sum_exprs = [
        sum_or_zero(name).alias(name) for name in (*_COUNT_COLUMNS, "prices", "priced")
    ]
    daily_metrics = (
        states.withColumn("until", F.coalesce(next_poll_day, F.lit(len(days) + 1)))
        .select(
            "*",
            F.inline(
                _covering_blocks(
                    F.coalesce("day_no", F.lit(1)), F.col("until"), len(days)
                )
            ),
        )
        .withColumn("polled_count", (block_start == F.col("day_no")).cast("int"))
        .groupBy("operator", "start", "length")
        .agg(*sum_exprs)
        .withColumn(
            "day_no",
            F.explode(F.sequence(block_start, block_start + F.col("length") - 1)),
        )
        .withColumn(
            "polled_count",
            F.when(F.col("day_no") == block_start, F.col("polled_count")),
        )
        .groupBy("day_no", "operator")
        .agg(*sum_exprs)
    )
    # Checkpoint so that the daily totals do not recompute every station's states.
    daily_metrics = checkpoint(daily_metrics)
    totals = daily_metrics.groupBy("day_no").agg(
        F.sum("station_count").alias("all_stations")
    )
    return (
        daily_metrics.join(F.broadcast(totals), "day_no")
        .join(calendar, "day_no")
        .select(
            "snapshot_date",
            "operator",
            *_COUNT_COLUMNS,
            percent(F.col("station_count"), F.col("all_stations")).alias(
                "market_share_pct"
            ),
            ratio(F.col("prices"), F.col("priced")).alias("avg_ac_price"),
        )
    )


def _poll_date() -> Column:
    return F.col("fetched_at").cast("date")


def _get_daily_states(feed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the latest poll per station and day. Days before the calendar share a null ``day_no``."""
    # Ranking shuffles flat rows, which are smaller than the structs that ``max_by`` would need.
    # Spark applies the rank limit before the shuffle, so frequently polled stations cause no skew.
    recency_window = Window.partitionBy("station_id", "day_no").orderBy(
        *map(F.desc, POLL_ORDER)
    )
    state_columns = (
        "operator_info.title",
        "status_type.is_operational",
        "number_of_points",
        "usage_cost",
    )
    latest_polls = (
        feed.join(calendar, _poll_date() == F.col("snapshot_date"), "left")
        .select("station_id", "day_no", *POLL_ORDER, *state_columns)
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") == 1)
    )
    return parse_tariffs(latest_polls).select(
        "station_id",
        "day_no",
        operator_name(F.col("title")).alias("operator"),
        F.lit(1).alias("station_count"),
        F.col("is_operational").cast("int").alias("operational_count"),
        F.col("number_of_points").alias("charging_points"),
        F.col("ac_price_huf_kwh").alias("prices"),
        F.isnotnull("ac_price_huf_kwh").cast("int").alias("priced"),
    )


def _covering_blocks(start: Column, end: Column, n_days: int) -> Column:
    """Return the fewest aligned power-of-two blocks that cover the day numbers ``[start, end)``."""
    blocks = []
    for level in range((n_days + 1).bit_length()):
        length = 1 << level
        low = F.shiftright(start + length - 1, level)
        high = F.shiftright(end, level)
        for boundary, block_idx in ((low, low), (high, high - 1)):
            block = F.struct(
                (block_idx * length).alias("start"), F.lit(length).alias("length")
            )
            blocks.append(F.when((low < high) & (boundary % 2 == 1), block))
    return F.array_compact(F.array(*blocks))
