"""DuckDB reference queries for the ``pricing`` jobs that produce exact results."""

from chargelens.plans.common_sql import POWER_BANDS, round_quotient


def _mean(column: str, scale: int) -> str:
    return round_quotient(f"100 * sum({column})", f"100 * count({column})", scale)


def _share_pct(count_expr: str) -> str:
    return round_quotient(f"100 * {count_expr}", "count(*)", 1)


_PRICES = """(
    SELECT station_id, operator, unnest(['ac', 'dc', 'minute']) AS price_kind,
        unnest([ac_price_huf_kwh, dc_price_huf_kwh, time_based_price_huf_min]) AS price
    FROM stations
)"""

OPERATOR_AVG_AC_PRICE = f"""
SELECT operator, {_mean("ac_price_huf_kwh", 2)} AS average_ac_price_per_kwh
FROM stations WHERE NOT is_free GROUP BY operator HAVING count(ac_price_huf_kwh) > 0
"""

PRICING_MODEL_MIX = f"""
SELECT
    CASE (ac_price_huf_kwh IS NOT NULL, time_based_price_huf_min IS NOT NULL)
        WHEN (true, false) THEN 'Per kWh Only'
        WHEN (false, true) THEN 'Per Minute Only'
        WHEN (true, true) THEN 'Hybrid Pricing'
        ELSE if(is_free, 'Free', 'Unknown/Other') END AS pricing_model,
    CASE WHEN city IN ('Budapest', 'Debrecen', 'Szeged', 'Miskolc', 'Pécs') THEN 'Major City'
        WHEN city[1] BETWEEN 'A' AND 'Z' THEN 'Town/City' ELSE 'Rural/Other' END AS location_type,
    count(*) AS station_count,
    {_mean("num_charging_points", 1)} AS avg_charging_points,
    {_mean("ac_price_huf_kwh", 0)} AS avg_kwh_price_huf,
    {_mean("time_based_price_huf_min", 1)} AS avg_minute_price_huf,
    {round_quotient("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS market_share_pct
FROM stations WHERE is_operational GROUP BY 1, 2
"""

OPERATOR_STRATEGY = f"""
SELECT operator, count(*) AS total_stations,
    {_share_pct("count(ac_price_huf_kwh)")} AS kwh_model_pct,
    {_share_pct("count(time_based_price_huf_min)")} AS minute_model_pct,
    {_share_pct("count(*) FILTER (is_free)")} AS free_model_pct,
    {_mean("ac_price_huf_kwh", 0)} AS avg_kwh_price,
    round(stddev_samp(ac_price_huf_kwh), 1) AS price_consistency_score
FROM stations WHERE is_operational GROUP BY operator HAVING total_stations >= 5
"""

CITY_COMPETITION = """
SELECT city, count(*) AS station_count, count(DISTINCT operator) AS operator_count,
    avg(price) AS avg_market_price, min(price)::DOUBLE AS min_price,
    max(price)::DOUBLE AS max_price, (max(price) - min(price))::DOUBLE AS price_spread,
    CASE WHEN operator_count >= 3 AND price_spread > 50 THEN 'High Competition'
        WHEN operator_count = 2 THEN 'Moderate Competition'
        ELSE 'Low Competition' END AS competition_level
FROM (SELECT city, operator, ac_price_huf_kwh AS price FROM stations WHERE is_operational)
WHERE city IS NOT NULL AND price IS NOT NULL GROUP BY city HAVING station_count >= 3
"""

PRICE_STATS = f"""
SELECT price_kind, count(price) AS price_count, min(price)::DOUBLE AS min_price,
    max(price)::DOUBLE AS max_price, avg(price) AS mean_price,
    median(price::DOUBLE) FILTER (price_kind <> 'minute') AS median_price
FROM (VALUES ('ac'), ('dc'), ('minute')) kinds(price_kind) LEFT JOIN {_PRICES} USING (price_kind)
GROUP BY price_kind
"""

PRICED_SAMPLE = """
SELECT station_id, original_text, ac_price_huf_kwh, dc_price_huf_kwh, time_based_price_huf_min,
    additional_fees
FROM stations WHERE (is_free OR is_inaccessible OR is_paid_unspecified) IS NOT TRUE
ORDER BY station_id LIMIT 10
"""

PRICE_OUTLIERS = f"""
WITH quartiles AS (
    SELECT *, (price * 100)::BIGINT AS cents, count(*) OVER peers AS peer_count,
        quantile_cont(cents, 0.25) OVER peers AS q1, quantile_cont(cents, 0.75) OVER peers AS q3
    FROM {_PRICES} WHERE price IS NOT NULL WINDOW peers AS (PARTITION BY operator, price_kind)
), fences AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM quartiles
)
SELECT station_id, price_kind, operator, price::DOUBLE AS price, low / 100 AS lower_fence,
    high / 100 AS upper_fence
FROM fences WHERE peer_count >= 5 AND (cents < low OR cents > high)
"""

PRICING_SUMMARY = """
SELECT count(*) AS total_stations, count(*) FILTER (is_free) AS free_stations,
    count(*) FILTER (is_inaccessible) AS restricted_stations,
    count(*) FILTER (is_paid_unspecified) AS paid_unspecified_stations,
    count(ac_price_huf_kwh) AS ac_count, avg(ac_price_huf_kwh) AS ac_mean_price,
    count(dc_price_huf_kwh) AS dc_count, avg(dc_price_huf_kwh) AS dc_mean_price
FROM stations
"""

PRICE_BY_POWER_BAND = f"""
SELECT operator, power_category, count(*) AS station_count, avg(ac_price_huf_kwh) AS avg_ac_price,
    avg(dc_price_huf_kwh) AS avg_dc_price
FROM stations
JOIN (
    SELECT station_id, max(power_kw) AS power FROM connectors
    WHERE power_kw > 0 AND power_kw <= 1000 GROUP BY station_id
) USING (station_id)
JOIN {POWER_BANDS} ON power > above AND power <= up_to
WHERE is_operational AND NOT is_free GROUP BY ALL
"""

STANDARD_CHARGE_COST = """
WITH fastest AS (
    SELECT station_id, left(current_type_title, 2) AS current_kind, max(power_kw) AS power_kw
    FROM connectors
    WHERE is_operational IS NOT FALSE AND power_kw > 0 AND power_kw <= 1000
        AND current_kind IN ('AC', 'DC')
    GROUP BY ALL
), costs AS (
    SELECT station_id, current_kind, county, power_kw, 1800 / power_kw AS charge_minutes,
        CASE WHEN coalesce(ac, dc, per_minute) IS NULL THEN if(is_free, 0, NULL)
            WHEN if(current_kind = 'AC', ac, dc) IS NOT NULL OR coalesce(ac, dc) IS NULL
            THEN 30 * coalesce(if(current_kind = 'AC', ac, dc), 0)
                + charge_minutes * coalesce(per_minute, 0) END AS cost_huf
    FROM fastest JOIN (
        SELECT *, ac_price_huf_kwh::DOUBLE AS ac, dc_price_huf_kwh::DOUBLE AS dc,
            time_based_price_huf_min::DOUBLE AS per_minute
        FROM stations WHERE is_operational
    ) USING (station_id)
)
SELECT *, median(cost_huf) OVER (PARTITION BY county, current_kind) AS county_median_huf FROM costs
"""
