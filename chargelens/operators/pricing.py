"""What charging costs: by operator, by place and by kind of price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.functions import categories
from chargelens.functions.arithmetic import (
    histogram_quantile,
    to_hundredths,
    mean_price,
    ratio,
    rounded_mean_price,
    rounded_ratio,
    sum_or_zero,
)
from chargelens.functions.text import any_of
from chargelens.schemas import PRICE_COLUMNS
from chargelens.sources.scratch import materialize

AC_PRICE, DC_PRICE, MINUTE_PRICE = PRICE_COLUMNS.values()

# An estimated quantile's rank is off by at most the group's size divided by this.
QUANTILE_ACCURACY = 1000


def operator_avg_ac_price(stations: DataFrame) -> DataFrame:
    """Each operator's mean AC price over its stations that are known not to be free."""
    return (
        stations.filter(~F.col("is_free") & F.isnotnull(AC_PRICE))
        .groupBy("operator")
        .agg(rounded_mean_price(F.col(AC_PRICE), 2).alias("average_ac_price_per_kwh"))
        .orderBy(F.desc("average_ac_price_per_kwh"), F.asc_nulls_last("operator"))
    )


def pricing_model_mix(stations: DataFrame) -> DataFrame:
    """Size, prices and market share of the working stations by pricing model and kind of place."""
    ac_price = F.col(AC_PRICE)
    minute_price = F.col(MINUTE_PRICE)
    points = F.col("num_charging_points")
    count = F.col("station_count")
    model = categories.pricing_model(ac_price, minute_price, F.col("is_free"))
    place = categories.location_type(F.col("city"))
    mix = (
        stations.filter("is_operational")
        .groupBy(model.alias("pricing_model"), place.alias("location_type"))
        .agg(
            F.count("*").alias("station_count"),
            rounded_ratio(F.sum(points), F.count(points), 1).alias(
                "avg_charging_points"
            ),
            rounded_mean_price(ac_price, 0).alias("avg_kwh_price_huf"),
            rounded_mean_price(minute_price, 1).alias("avg_minute_price_huf"),
        )
    )
    # Five models in three kinds of place make at most fifteen rows.
    share = rounded_ratio(count * 100, F.sum(count).over(Window.partitionBy()), 1)
    return mix.withColumn("market_share_pct", share).orderBy(
        "pricing_model", "location_type"
    )


def operator_strategy(stations: DataFrame, min_stations: int = 5) -> DataFrame:
    """How each sizeable operator prices its working stations.

    ``price_consistency_score`` is the standard deviation of the AC price: lower is more uniform.
    """

    def share(condition: Column) -> Column:
        return rounded_ratio(F.count_if(condition) * 100, F.count("*"), 1)

    return (
        stations.filter("is_operational")
        .groupBy("operator")
        .agg(
            F.count("*").alias("total_stations"),
            share(F.isnotnull(AC_PRICE)).alias("kwh_model_pct"),
            share(F.isnotnull(MINUTE_PRICE)).alias("minute_model_pct"),
            share(F.col("is_free")).alias("free_model_pct"),
            rounded_mean_price(F.col(AC_PRICE), 0).alias("avg_kwh_price"),
            F.round(F.stddev_samp(AC_PRICE), 1).alias("price_consistency_score"),
        )
        .filter(F.col("total_stations") >= min_stations)
        .orderBy(F.desc("total_stations"), F.asc_nulls_last("operator"))
    )


def city_competition(stations: DataFrame, min_stations: int = 3) -> DataFrame:
    """Price competition per city, from its number of operators and its AC price spread."""
    market = stations.filter(
        F.col("is_operational") & F.isnotnull(AC_PRICE) & F.isnotnull("city")
    )
    operators = F.col("operator_count")
    level = (
        F.when((operators >= 3) & (F.col("price_spread") > 50), "High Competition")
        .when(operators == 2, "Moderate Competition")
        .otherwise("Low Competition")
    )
    return (
        market.groupBy("city")
        .agg(
            F.count("*").alias("station_count"),
            F.count_distinct("operator").alias("operator_count"),
            mean_price(F.col(AC_PRICE)).alias("avg_market_price"),
            F.min(AC_PRICE).cast("double").alias("min_price"),
            F.max(AC_PRICE).cast("double").alias("max_price"),
            (F.max(AC_PRICE) - F.min(AC_PRICE)).cast("double").alias("price_spread"),
        )
        .filter(F.col("station_count") >= min_stations)
        .withColumn("competition_level", level)
        .orderBy(F.desc("price_spread"), "city")
    )


def unpivot_prices(stations: DataFrame, *keep: str) -> DataFrame:
    """One row per station and stated price, as ``price_kind`` and ``price``."""
    prices = [F.col(column).alias(kind) for kind, column in PRICE_COLUMNS.items()]
    return stations.unpivot(list(keep), prices, "price_kind", "price").filter(
        F.isnotnull("price")
    )


def price_stats(stations: DataFrame) -> DataFrame:
    """Count, range and mean of each kind of price, and the exact median of the per-kWh ones."""
    frequencies = _price_frequencies(unpivot_prices(stations), ["price_kind"])

    def stats(kind: str) -> Column:
        def own(name: str) -> Column:
            return F.when(F.col("price_kind") == kind, F.col(name))

        amount, count = own("amount"), own("count")
        median = histogram_quantile(amount, own("before"), own("total"), 0.5) / 100
        return F.struct(
            F.lit(kind).alias("price_kind"),
            sum_or_zero(count).alias("price_count"),
            (F.min(amount) / 100).alias("min_price"),
            (F.max(amount) / 100).alias("max_price"),
            ratio(F.sum(amount * count), F.sum(count) * 100).alias("mean_price"),
            F.when(F.lit(kind != "minute"), median).alias("median_price"),
        )

    kinds = F.array(*map(stats, PRICE_COLUMNS)).alias("kinds")
    return frequencies.agg(kinds).select(F.inline("kinds"))


def price_outliers(stations: DataFrame, min_prices: int = 5) -> DataFrame:
    """Prices outside Tukey's fences among the same operator's prices of the same kind."""
    prices = unpivot_prices(stations, "station_id", "operator")
    group = F.struct("operator", "price_kind").alias("group")
    first, third = (
        histogram_quantile(F.col("amount"), F.col("before"), F.col("total"), share)
        for share in (0.25, 0.75)
    )
    # In hundredths the fences are multiples of an eighth, which doubles hold exactly.
    fences = (
        _price_frequencies(prices, ["operator", "price_kind"])
        .filter(F.col("total") >= min_prices)
        .groupBy("operator", "price_kind")
        .agg(
            (first - 1.5 * (third - first)).alias("lower"),
            (third + 1.5 * (third - first)).alias("upper"),
        )
        .select(group, "lower", "upper")
    )
    # Once written, the fences are known to be small, and the prices are not shuffled to meet them.
    return (
        prices.select("*", group)
        .join(materialize(fences, "price-fences"), "group")
        .filter(~to_hundredths(F.col("price")).between(F.col("lower"), F.col("upper")))
        .select(
            "station_id",
            "price_kind",
            "operator",
            F.col("price").cast("double"),
            (F.col("lower") / 100).alias("lower_fence"),
            (F.col("upper") / 100).alias("upper_fence"),
        )
    )


def approx_price_quantiles(
    stations: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Budget, typical and premium price levels per county, from a mergeable sketch."""
    shares = [percentile / 100 for percentile in percentiles]
    return (
        unpivot_prices(stations, "county")
        .groupBy("county", "price_kind")
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx("price", shares, QUANTILE_ACCURACY).alias("estimates"),
        )
        .select("*", F.posexplode("estimates").alias("index", "price_estimate"))
        .withColumn("percentile", F.get(F.lit(list(percentiles)), "index"))
        .select("county", "price_kind", "percentile", "price_count", "price_estimate")
    )


def summarize_pricing(stations: DataFrame) -> DataFrame:
    """One row: how many stations are free, restricted, unspecified or priced, and the means."""
    return stations.agg(
        F.count("*").alias("total_stations"),
        F.count_if("is_free").alias("free_stations"),
        F.count_if("is_inaccessible").alias("restricted_stations"),
        F.count_if("is_paid_unspecified").alias("paid_unspecified_stations"),
        F.count(AC_PRICE).alias("ac_count"),
        mean_price(F.col(AC_PRICE)).alias("ac_mean_price"),
        F.count(DC_PRICE).alias("dc_count"),
        mean_price(F.col(DC_PRICE)).alias("dc_mean_price"),
    )


def sample_priced_stations(stations: DataFrame, size: int = 10) -> DataFrame:
    """Tariff text beside the parsed prices for the first stations that should have a price."""
    flags = ("is_free", "is_inaccessible", "is_paid_unspecified")
    return (
        stations.filter(~any_of(F.col(flag).eqNullSafe(True) for flag in flags))
        .select(
            "station_id", "original_text", *PRICE_COLUMNS.values(), "additional_fees"
        )
        .orderBy(F.asc_nulls_last("station_id"))
        .limit(size)
    )


def price_by_power_band(stations: DataFrame, connectors: DataFrame) -> DataFrame:
    """Operators' mean prices among working, paid stations whose fastest connector is alike."""
    speeds = (
        connectors.withColumn("band_no", categories.power_band_no(F.col("power_kw")))
        .filter(F.isnotnull("band_no"))
        .groupBy("station_id")
        .agg(F.max("band_no").alias("band_no"))
    )
    return (
        stations.filter(F.col("is_operational") & ~F.col("is_free"))
        .join(speeds, "station_id")
        .groupBy(
            "operator",
            categories.power_band_label(F.col("band_no")).alias("power_category"),
        )
        .agg(
            F.count("*").alias("station_count"),
            mean_price(F.col(AC_PRICE)).alias("avg_ac_price"),
            mean_price(F.col(DC_PRICE)).alias("avg_dc_price"),
        )
    )


def ac_price_histogram(
    stations: DataFrame, width: float = categories.PRICE_BIN_WIDTH
) -> DataFrame:
    """Stations per bin of the AC price, with the empty bins between occupied ones kept."""
    bin_no = F.col("bin_no")
    occupied = (
        stations.filter(F.isnotnull(AC_PRICE))
        .groupBy(categories.price_bin(F.col(AC_PRICE), width).alias("occupied_no"))
        .count()
    )
    # Stored prices stay below 10,000, so the window sees a few hundred bins at most.
    last_before_next = F.lead("occupied_no").over(Window.orderBy("occupied_no")) - 1
    count = F.when(bin_no == F.col("occupied_no"), F.col("count")).otherwise(0)
    return (
        occupied.withColumn("until", F.coalesce(last_before_next, "occupied_no"))
        .withColumn("bin_no", F.explode(F.sequence("occupied_no", "until")))
        .select(
            bin_no,
            (bin_no.cast("long") * round(width * 100) / 100).alias("bin_start"),
            count.alias("station_count"),
        )
    )


def _price_frequencies(prices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The frequency table of each group's prices, in hundredths, for ``histogram_quantile``.

    A six-digit price has under two million possible values, which bounds each window.
    """
    in_group = Window.partitionBy(*keys)
    return (
        prices.groupBy(*keys, to_hundredths(F.col("price")).alias("amount"))
        .count()
        .withColumns(
            {
                "before": F.sum("count").over(in_group.orderBy("amount"))
                - F.col("count"),
                "total": F.sum("count").over(in_group),
            }
        )
    )
