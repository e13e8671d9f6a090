"""DuckDB reference queries for ``equipment``."""

from chargelens.plans.common_sql import POWER_BANDS

_CONNECTORS = "(SELECT *, if(isnan(power_kw), NULL, power_kw) AS kw FROM connectors)"


def _round_half_even(expr: str) -> str:
    return f"round_even({expr}::DECIMAL(38, 9) * 100, 0) / 100"


CONNECTION_OVERVIEW = """
SELECT count(*) AS connection_count, count(DISTINCT station_id) AS station_count,
    connection_count / nullif(station_count, 0) AS connections_per_station,
    count(*) FILTER (is_operational) AS operational_count,
    count(*) FILTER (is_operational IS NOT TRUE) AS non_operational_count,
    100 * operational_count / nullif(connection_count, 0) AS operational_pct,
    100 * non_operational_count / nullif(connection_count, 0) AS non_operational_pct,
    count(*) FILTER (is_fast_charge_capable) AS fast_charge_count,
    100 * avg(is_fast_charge_capable::INT) AS fast_charge_pct,
    avg(quantity) AS mean_quantity, max(quantity) AS max_quantity,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM connectors
"""

CONNECTION_MIX = """
SELECT dimension, title, count(*) AS connection_count,
    100 * count(*) / (SELECT count(*) FROM connectors) AS share_pct,
    (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, title))::INT AS title_rank
FROM (
    SELECT unnest(['type', 'level', 'current']) AS dimension,
        unnest([connection_type_title, level_title, current_type_title]) AS title
    FROM connectors
)
WHERE title IS NOT NULL GROUP BY dimension, title QUALIFY dimension <> 'type' OR title_rank <= 10
"""

POWER_STATS = f"""
SELECT count(kw) AS value_count, avg(kw) AS mean_kw, stddev_samp(kw) AS stddev_kw,
    min(kw) AS min_kw, quantile_cont(kw, 0.25) AS p25_kw, quantile_cont(kw, 0.5) AS median_kw,
    quantile_cont(kw, 0.75) AS p75_kw, max(kw) AS max_kw
FROM {_CONNECTORS}
"""

CONNECTOR_TYPE_SUMMARY = f"""
SELECT connection_type_title, level_title, count(connection_id) AS connection_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, {_round_half_even("avg(kw)")} AS mean_power_kw,
    {_round_half_even("max(kw)")} AS max_power_kw, {_round_half_even("min(kw)")} AS min_power_kw,
    count(*) FILTER (is_operational) AS operational_count
FROM {_CONNECTORS} WHERE connection_type_title IS NOT NULL AND level_title IS NOT NULL
GROUP BY connection_type_title, level_title
"""

STATION_CONNECTOR_SUMMARY = f"""
WITH titles AS (
    SELECT station_id, string_agg(title, ', ' ORDER BY first_pos, title) AS listed
    FROM (
        SELECT station_id, connection_type_title AS title, min(pos) AS first_pos
        FROM connectors GROUP BY ALL
    ) GROUP BY station_id
)
SELECT station_id, count(connection_id) AS connection_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, max(kw) AS max_power_kw,
    coalesce(listed, '') AS connection_types,
    count(*) FILTER (NOT is_operational) = 0 AS all_operational
FROM {_CONNECTORS} JOIN titles USING (station_id) GROUP BY station_id, listed
"""

POWER_BAND_SUMMARY = f"""
SELECT band_no, power_category, count(connection_id) AS connection_count,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, {_round_half_even("avg(kw)")} AS mean_power_kw,
    {_round_half_even("max(kw)")} AS max_power_kw,
    count(*) FILTER (is_fast_charge_capable) AS fast_charge_count
FROM {POWER_BANDS} LEFT JOIN {_CONNECTORS} ON kw > above AND kw <= up_to
GROUP BY band_no, power_category
"""
