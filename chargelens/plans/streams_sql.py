"""DuckDB reference queries for the output of ``streams`` after all input has been processed."""

from chargelens.plans.acquisition_sql import DOCUMENTS_CTES
from chargelens.plans.cleaning_sql import build_cleaning_ctes
from chargelens.plans.history_sql import DELIVERIES, STATION_TIME_WINDOW
from chargelens.plans.loading_sql import (
    UPDATE_COLUMNS,
    build_export_cte,
    build_loading_ctes,
)

_IS_LATEST = """1 = row_number() OVER (
    PARTITION BY station_id ORDER BY fetched_at DESC, delivery_id DESC)"""

STREAM_LANDED_RESPONSES = f"""
WITH {DOCUMENTS_CTES}
SELECT b.fetched_at::DATE AS fetch_date, count(DISTINCT response_id) AS response_count,
    count(*) FILTER (is_bad) AS bad_count, count(pos) AS document_count,
    count(DISTINCT station_id) AS station_count,
    coalesce(sum(connection_count), 0)::BIGINT AS connection_count
FROM (SELECT response_id, fetched_at, items IS NULL AS is_bad FROM bodies) b
LEFT JOIN documents USING (response_id) GROUP BY fetch_date
"""

STREAM_LATEST_STATIONS = f"""
SELECT station_id, delivery_id, fetched_at, address_info.town AS city, operator_title,
    is_operational, usage_cost, number_of_points, len(connections)::INT AS connection_count,
    list_max(list_transform(connections, lambda c: if(isnan(c.power_kw), NULL, c.power_kw)))
        AS max_power_kw
FROM {DELIVERIES} QUALIFY {_IS_LATEST}
"""

_UPSERTED_COLUMNS = ", ".join(
    f"if(delivery_id IS NULL, s.{name}, w.{name}) AS {name}" for name in UPDATE_COLUMNS
)

# Treat each delivery as a separate export so deliveries are not deduplicated against each other.
STREAM_UPSERT_STATIONS = f"""
WITH polled AS (
    SELECT delivery_id AS row_no, station_id AS id, fetched_at, address_info.* EXCLUDE (country),
        address_info.country.title AS country_title, number_of_points, is_operational,
        date_last_verified, date_created, usage_cost, usage_type.*, operator_title
    FROM {DELIVERIES}
), {build_cleaning_ctes("polled")}, {build_export_cte("row_no")}, {build_loading_ctes("lines")},
winners AS (
    SELECT sound.*, fetched_at, row_no AS delivery_id FROM sound JOIN polled ON row_no = line_no
    WHERE county IS NOT NULL QUALIFY {_IS_LATEST}
)
SELECT station_id, {_UPSERTED_COLUMNS},
    if(s.station_id IS NULL, w.ac_price_huf_kwh, s.ac_price_huf_kwh) AS ac_price_huf_kwh,
    delivery_id AS last_delivery_id
FROM stations s FULL JOIN winners w USING (station_id)
"""

STREAM_DAILY_COUNTY_STATUS = f"""
SELECT fetched_at::DATE AS fetch_date, county, count(*) AS delivery_count,
    count(*) FILTER (is_operational) AS up_count,
    count(*) FILTER (NOT is_operational) AS down_count,
    count(*) FILTER (is_operational IS NULL) AS unknown_count,
    count(DISTINCT station_id) AS station_count,
    count(DISTINCT station_id) FILTER (NOT is_operational) AS stations_down
FROM {DELIVERIES} LEFT JOIN county_aliases
    ON alias_name = coalesce(nullif(address_info.state_or_province, ''), 'Unknown')
GROUP BY ALL
"""

# Gaps and islands: the down polls of one outage share the same running count of operational polls.
STREAM_OUTAGES = f"""
WITH polls AS (
    SELECT *, sum(is_operational::INT) OVER {STATION_TIME_WINDOW} AS successes
    FROM {DELIVERIES} WHERE is_operational IS NOT NULL
)
SELECT down.station_id,
    first(down.delivery_id ORDER BY down.fetched_at, down.delivery_id) AS first_delivery_id,
    min(down.fetched_at) AS started_at, min(up.fetched_at) AS ended_at, count(*) AS down_polls
FROM polls down LEFT JOIN polls up
    ON up.station_id = down.station_id AND up.is_operational AND up.successes = down.successes + 1
WHERE NOT down.is_operational GROUP BY down.station_id, down.successes
"""
