"""DuckDB reference queries for the ``publishing`` jobs."""

from chargelens.plans.common_sql import NULL_MARKERS

_TEXT_COLUMNS = (
    "city county postal_code country operator additional_fees usage_cost tesla_type"
    " access_comments notes original_text"
).split()

_NULLIFIED_TEXT_COLUMNS = ", ".join(
    f"CASE WHEN {name} NOT IN {NULL_MARKERS} THEN {name} END AS {name}"
    for name in _TEXT_COLUMNS
)

EXPORT_STATIONS_CSV = f"""
SELECT * REPLACE ({_NULLIFIED_TEXT_COLUMNS}),
    (SELECT count(*) FROM connectors c WHERE c.station_id = s.station_id) AS connector_count
FROM stations s
"""

WRITE_CLUSTERED = " UNION ALL ".join(
    f"""SELECT '{lookup}' AS lookup, station_id, latitude, longitude, city, operator, is_operational
    FROM stations WHERE {condition}"""
    for lookup, condition in {
        "location": "latitude BETWEEN 47.4 AND 47.6 AND longitude BETWEEN 18.9 AND 19.2",
        "city": "city = 'Debrecen'",
        "operator": "operator = 'Business Owner'",
        "status": "NOT is_operational",
    }.items()
)

PUBLISH_TO_DATABASE = """
SELECT * EXCLUDE (created_at), longitude::DOUBLE AS point_lon, latitude::DOUBLE AS point_lat,
    created_at
FROM stations
WHERE (length(city) > 100 OR length(county) > 100 OR length(operator) > 100
    OR length(country) > 50 OR length(postal_code) > 20) IS NOT TRUE
"""
