"""DuckDB reference queries that reproduce the exact results of ``quality``."""

from chargelens.plans.cleaning_sql import CLEAN_STATIONS, build_nearest_place_query
from chargelens.plans.common_sql import VALID_POSITION

OPERATOR_COMPLETENESS = f"""
SELECT operator, count(*) AS station_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM ({CLEAN_STATIONS}) GROUP BY operator
"""

PROFILE_COLUMNS = """
WITH cells AS (
    FROM (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM poi_raw)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), marked AS (
    SELECT column_name, replace(lower(column_type), 'varchar', 'string') AS data_type, cell,
        cell = '' OR (column_type = 'DOUBLE' AND cell IN ('nan', '-nan')) AS is_missing
    FROM (DESCRIBE poi_raw) LEFT JOIN cells USING (column_name)
)
SELECT column_name, data_type, count(cell) AS row_count,
    count(*) FILTER (is_missing) AS missing_count,
    100 * missing_count / nullif(row_count, 0) AS missing_pct,
    CASE WHEN data_type IN ('bigint', 'double')
        THEN coalesce(sum(try_cast(cell AS DOUBLE)) FILTER (NOT is_missing), 0) END AS numeric_sum
FROM marked GROUP BY column_name, data_type
"""

VALUE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, nullif({name}, '') AS raw_value, count(*) AS row_count
    FROM poi_raw GROUP BY raw_value"""
    for name in ("state_or_province", "usage_cost", "operator_title")
)

DISTINCT_VALUES = "SELECT DISTINCT usage_cost FROM poi_raw"

DATA_ISSUES = """
SELECT station_id, city, operator,
    CASE WHEN NOT is_free AND ac_price_huf_kwh IS NULL THEN 'Missing price'
        WHEN is_operational IS NULL THEN 'Missing operational status'
        WHEN num_charging_points IS NULL THEN 'Missing charging points count'
        WHEN last_verified_date < creation_date THEN 'Verification before creation'
    END AS data_issue
FROM stations WHERE data_issue IS NOT NULL
"""

MISPLACED_STATIONS = f"""
WITH close AS ({build_nearest_place_query("stations", "station_id", 5)}
), others AS (FROM stations ANTI JOIN close USING (station_id)
), distant AS ({build_nearest_place_query("others", "station_id", 50)})
SELECT station_id,
    CASE WHEN NOT ({VALID_POSITION}) THEN 'invalid_position'
        WHEN close.place_id IS NULL AND distant.place_id IS NULL THEN 'no_place_nearby'
        WHEN stations.county <> close.map_county THEN 'county_mismatch' END AS problem,
    stations.county, close.map_county
FROM stations LEFT JOIN close USING (station_id) LEFT JOIN distant USING (station_id)
WHERE problem IS NOT NULL
"""

RECONCILE_CONNECTORS = """
WITH once AS (SELECT DISTINCT * FROM connectors
), totals AS (
    SELECT station_id, count(*) AS connector_count, sum(quantity)::BIGINT AS total_quantity
    FROM once GROUP BY station_id
), issues AS (
    SELECT station_id, 'unknown_station' AS issue FROM totals ANTI JOIN stations USING (station_id)
    UNION SELECT station_id, 'no_connectors' FROM stations ANTI JOIN totals USING (station_id)
    UNION SELECT station_id, 'conflicting_rows' FROM once
        GROUP BY station_id, pos HAVING count(*) > 1
    UNION SELECT station_id, 'points_mismatch' FROM stations JOIN totals USING (station_id)
        WHERE num_charging_points <> total_quantity
    UNION SELECT station_id, 'status_mismatch' FROM stations JOIN once USING (station_id)
        GROUP BY station_id HAVING bool_and(stations.is_operational <> once.is_operational)
)
SELECT station_id, issue, coalesce(connector_count, 0) AS connector_count, total_quantity,
    num_charging_points
FROM issues LEFT JOIN totals USING (station_id) LEFT JOIN stations USING (station_id)
"""
