"""DuckDB reference queries for the ``history`` jobs."""

from chargelens.plans.cleaning_sql import OPERATOR, PRICES, TARIFF_FLAGS

DELIVERIES = """(
    SELECT DISTINCT ON (delivery_id) *, operator_info.title AS operator_title,
        status_type.is_operational AS is_operational
    FROM poi_feed
)"""

STATION_TIME_WINDOW = "(PARTITION BY station_id ORDER BY fetched_at, delivery_id)"

STATION_HISTORY = f"""
WITH compared AS (
    SELECT *, (operator_title, is_operational, number_of_points, usage_cost) AS tracked,
        tracked IS DISTINCT FROM lag(tracked) OVER {STATION_TIME_WINDOW} AS is_change
    FROM {DELIVERIES}
)
SELECT station_id, version_no, min(fetched_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY station_id ORDER BY version_no) AS valid_to,
    operator_title, is_operational, number_of_points, usage_cost, count(*) AS delivery_count
FROM (SELECT *, (sum(is_change::INT) OVER {STATION_TIME_WINDOW})::INT AS version_no FROM compared)
GROUP BY station_id, version_no, operator_title, is_operational, number_of_points, usage_cost
"""

TARIFF_CHANGES = f"""
WITH changes AS (
    SELECT *, ac_price_huf_kwh - lag(ac_price_huf_kwh) OVER {STATION_TIME_WINDOW} AS change
    FROM (SELECT *, {PRICES}, {OPERATOR} FROM {DELIVERIES}) WHERE ac_price_huf_kwh IS NOT NULL
)
SELECT date_trunc('month', fetched_at)::DATE AS month, operator,
    count(*) FILTER (change > 0) AS rise_count, count(*) FILTER (change < 0) AS cut_count,
    count(DISTINCT station_id) AS stations_changed, avg(abs(change)) AS mean_abs_change
FROM changes WHERE change <> 0 GROUP BY ALL
"""

OPERATOR_UPTIME = f"""
WITH spans AS (
    SELECT station_id, is_operational AS works,
        (epoch_us(lead(fetched_at) OVER {STATION_TIME_WINDOW}) - epoch_us(fetched_at)) / 3.6e9 AS hours
    FROM {DELIVERIES} WHERE is_operational IS NOT NULL
)
SELECT operator, count(DISTINCT station_id) AS station_count,
    coalesce(sum(hours), 0) AS observed_hours,
    coalesce(sum(hours) FILTER (NOT works), 0) AS down_hours,
    100 * (observed_hours - down_hours) / nullif(observed_hours, 0) AS uptime_pct
FROM spans LEFT JOIN stations USING (station_id) GROUP BY operator
"""

CONNECTOR_UPTIME = f"""
WITH spans AS (
    SELECT station_id, is_operational AS station_works, connections,
        (epoch_us(lead(fetched_at) OVER {STATION_TIME_WINDOW}) - epoch_us(fetched_at)) / 3.6e9 AS hours
    FROM {DELIVERIES} WHERE connections IS NOT NULL
), plugs AS (
    SELECT spans.*, plug.connection_type.title AS title, plug.status_type.is_operational AS works
    FROM spans, unnest(connections) AS listed(plug)
)
SELECT title AS connection_type_title, count(DISTINCT station_id) AS station_count,
    coalesce(sum(hours) FILTER (works), 0) AS up_hours,
    coalesce(sum(hours) FILTER (NOT works), 0) AS down_hours,
    coalesce(sum(hours) FILTER (works IS NULL), 0) AS unknown_hours,
    coalesce(sum(hours) FILTER (works AND NOT station_works), 0) AS station_down_hours,
    100 * up_hours / nullif(up_hours + down_hours + unknown_hours, 0) AS operational_pct
FROM plugs GROUP BY title
"""

_AUDITED_VALUES = " UNION ALL ".join(
    [
        f"""SELECT station_id, fetched_at, delivery_id, '{name}' AS column_name,
            s.{name}::DOUBLE AS stored_value,
            coalesce(try_cast(p.{name}::TEXT AS DECIMAL(15, 2))::DOUBLE, p.{name}) AS polled_value
        FROM polled p JOIN stations s USING (station_id)"""
        for name in ("ac_price_huf_kwh", "dc_price_huf_kwh", "time_based_price_huf_min")
    ]
    + [
        f"""SELECT station_id, fetched_at, delivery_id, 'is_{name}',
            (s.is_{name} IS TRUE)::DOUBLE, (p.is_{name} IS TRUE)::DOUBLE
        FROM polled p JOIN stations s USING (station_id)"""
        for name in "free paid_unspecified inaccessible pay_at_location membership_required".split()
    ]
)

AUDIT_STALE_TARIFFS = f"""
WITH polled AS MATERIALIZED (
    SELECT station_id, fetched_at, delivery_id, usage_type.*, {PRICES}, {TARIFF_FLAGS}
    FROM {DELIVERIES}
), compared AS (
    SELECT *, stored_value IS NOT DISTINCT FROM polled_value AS agrees, lead(fetched_at)
        OVER (PARTITION BY station_id, column_name ORDER BY fetched_at, delivery_id) AS next_poll
    FROM ({_AUDITED_VALUES})
)
SELECT station_id, column_name, stored_value, polled_value, delivery_id,
    coalesce(max(next_poll) FILTER (agrees) OVER w, min(fetched_at) OVER w) AS stale_since
FROM compared WINDOW w AS (PARTITION BY station_id, column_name)
QUALIFY next_poll IS NULL AND NOT agrees
"""

BACKFILL_DAILY_NETWORK = f"""
WITH states AS MATERIALIZED (
    SELECT fetched_at::DATE AS since, (lead(fetched_at) OVER {STATION_TIME_WINDOW})::DATE AS until,
        is_operational, number_of_points, {PRICES}, {OPERATOR}
    FROM {DELIVERIES}
)
SELECT snapshot_date, operator, count(*) AS station_count,
    count(*) FILTER (since = snapshot_date) AS polled_count,
    count(*) FILTER (is_operational) AS operational_count,
    coalesce(sum(number_of_points), 0) AS charging_points,
    100 * station_count / sum(station_count) OVER (PARTITION BY snapshot_date) AS market_share_pct,
    avg(ac_price_huf_kwh) AS avg_ac_price
FROM (SELECT DISTINCT since AS snapshot_date FROM states)
JOIN states ON since <= snapshot_date AND snapshot_date < coalesce(until, DATE 'infinity')
GROUP BY snapshot_date, operator
"""
