"""DuckDB reference queries for ``spatial``, using brute-force pairwise comparison."""

from chargelens.plans.common_sql import VALID_POSITION, great_circle_km

_OPERATIONAL_STATIONS = f"(FROM stations WHERE is_operational AND {VALID_POSITION})"
_CAPITAL = "(SELECT 19.0402 AS longitude, 47.4979 AS latitude)"


def _northing(latitude: str) -> str:
    return f"CASE WHEN abs({latitude}) < 90 THEN ln(tan(pi() / 4 + radians({latitude}) / 2)) END"


_MERCATOR_DISTANCE_KM = f"""round(6378.137 * sqrt(pow(radians(s.longitude) - radians(o.longitude), 2)
    + pow({_northing("s.latitude")} - {_northing("o.latitude")}, 2)), 2) AS distance_km"""

NEAREST_STATIONS = f"""
SELECT origin_no,
    (row_number() OVER (PARTITION BY origin_no ORDER BY north * north + east * east, station_id))
        ::INT AS nearness_rank,
    station_id, city, operator, num_charging_points, usage_cost, distance_km
FROM (
    SELECT origin_no, s.*, {_MERCATOR_DISTANCE_KM},
        ((s.latitude - o.latitude)::DECIMAL(28, 8) * 100000000)::HUGEINT AS north,
        ((s.longitude - o.longitude)::DECIMAL(28, 8) * 100000000)::HUGEINT AS east
    FROM stations s,
        (VALUES (1, 19.0402, 47.4979), (2, 20.3188, 46.4303)) o(origin_no, longitude, latitude)
)
WHERE is_operational AND usage_cost IS NOT NULL QUALIFY nearness_rank <= 10
"""

NEAREST_STATIONS_PER_USER = f"""
SELECT location_id,
    (row_number() OVER (PARTITION BY location_id ORDER BY distance_km, station_id))::INT
        AS nearness_rank,
    station_id, distance_km
FROM (
    SELECT location_id, station_id, {great_circle_km("u", "s")} AS distance_km
    FROM (FROM user_locations WHERE {VALID_POSITION}) u, {_OPERATIONAL_STATIONS} s WHERE usage_cost IS NOT NULL
)
WHERE distance_km <= 50 QUALIFY nearness_rank <= 10
"""

PROJECTED_STATIONS = f"""
SELECT station_id, 6378137 * radians(s.longitude) AS mercator_x,
    6378137 * {_northing("s.latitude")} AS mercator_y, {_MERCATOR_DISTANCE_KM}
FROM stations s, {_CAPITAL} o
"""

COVERAGE_GAPS = f"""
WITH cells AS (
    SELECT r::INT AS cell_row, c::INT AS cell_col, (45.725 + 0.05 * r)::DOUBLE AS latitude,
        (16.125 + 0.05 * c)::DOUBLE AS longitude
    FROM range(58) rows(r), range(136) columns(c)
), nearest AS (
    SELECT cell_row, cell_col, min({{'km': {great_circle_km("cells", "s")}, 'id': station_id}}) AS best
    FROM cells, {_OPERATIONAL_STATIONS} s GROUP BY ALL
)
SELECT cells.*, best.id AS nearest_station_id, best.km AS distance_km
FROM cells LEFT JOIN nearest USING (cell_row, cell_col) WHERE best IS NULL OR best.km > 50
"""

STATION_MAP_TILES = f"""
SELECT zoom,
    (((longitude::DECIMAL(28, 8) + 180) * 100000000)::HUGEINT * (1 << zoom) // 36000000000)::INT
        AS tile_x,
    floor((1 << zoom) * (1 - {_northing("latitude")} / pi()) / 2)::INT AS tile_y,
    count(*) AS station_count, count(*) FILTER (is_operational) AS operational_count,
    coalesce(sum(num_charging_points), 0)::BIGINT AS charging_points
FROM stations, (VALUES (6), (9), (12)) zooms(zoom)
WHERE abs(latitude) < 85 AND longitude >= -180 AND longitude < 180 GROUP BY ALL
"""

LOCAL_PRICE_BENCHMARK = f"""
WITH market AS (
    SELECT station_id, operator, ac_price_huf_kwh::DOUBLE AS price, latitude, longitude
    FROM {_OPERATIONAL_STATIONS} WHERE NOT is_free AND ac_price_huf_kwh IS NOT NULL AND operator IS NOT NULL
), rivals AS (
    SELECT s.station_id, r.station_id AS rival_id, r.price AS rival_price,
        {great_circle_km("s", "r")} AS km,
        row_number() OVER (PARTITION BY s.station_id ORDER BY km, rival_id) AS place
    FROM market s JOIN market r ON r.latitude BETWEEN s.latitude - 0.1 AND s.latitude + 0.1
    WHERE r.operator <> s.operator AND km <= 10 QUALIFY place <= 5
)
SELECT station_id, operator, price AS ac_price_huf_kwh, count(rival_id)::INT AS rival_count,
    arg_min(rival_id, place) AS nearest_rival_id, avg(rival_price) AS rival_mean_price,
    (count(*) FILTER (rival_price < price))::INT AS cheaper_rivals
FROM market LEFT JOIN rivals USING (station_id) GROUP BY station_id, operator, price
"""

DUPLICATE_SITES = f"""
WITH RECURSIVE placed AS (FROM stations WHERE {VALID_POSITION}
), links AS (
    SELECT a.station_id, b.station_id AS other
    FROM placed a JOIN placed b ON a.operator = b.operator
        AND b.latitude BETWEEN a.latitude - 0.0003 AND a.latitude + 0.0003
    WHERE {great_circle_km("a", "b")} <= 0.03
), connected(station_id, other) AS (
    FROM links
    UNION SELECT c.station_id, l.other FROM connected c JOIN links l ON l.station_id = c.other
)
SELECT station_id, site_id, site_size, 1 = row_number() OVER (
    PARTITION BY site_id ORDER BY last_verified_date DESC NULLS LAST, station_id) AS is_keeper
FROM (SELECT station_id, min(other) AS site_id, count(*) AS site_size FROM connected GROUP BY ALL)
JOIN stations USING (station_id) WHERE site_size >= 2
"""

UNDERSERVED_COUNTIES = """
WITH supply AS (
    SELECT county, CASE WHEN area_km2 > 0 AND isfinite(area_km2) THEN area_km2 / 1000 END AS area,
        (SELECT count(*) FROM stations s WHERE s.is_operational AND s.county = k.county) AS n,
        (
            SELECT coalesce(sum(power_kw * coalesce(quantity, 1)), 0)
            FROM stations s JOIN (SELECT DISTINCT * FROM connectors) c USING (station_id)
            WHERE s.is_operational AND s.county = k.county AND c.is_operational IS NOT FALSE
                AND power_kw > 0 AND power_kw <= 1000
        ) AS kw
    FROM counties k
)
SELECT county, n AS station_count, kw AS installed_kw, n / area AS stations_per_1000_km2,
    kw / area AS kw_per_1000_km2,
    (row_number() OVER (ORDER BY n / area NULLS LAST, county))::INT AS need_rank
FROM supply
"""

CHARGING_HOPS = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT *, cell_row * 10000 + cell_col AS cell, 0.05 * (cell_row + 0.5) AS latitude,
        0.05 * (cell_col + 0.5) AS longitude
    FROM (
        SELECT floor(latitude * 20)::INT AS cell_row, floor(longitude * 20)::INT AS cell_col,
            count(*) AS fast_stations
        FROM {_OPERATIONAL_STATIONS}
        WHERE station_id IN (SELECT station_id FROM connectors WHERE is_fast_charge_capable)
        GROUP BY ALL
    )
), legs AS MATERIALIZED (
    SELECT a.cell AS start, b.cell AS finish FROM cells a, cells b WHERE {great_circle_km("a", "b")} <= 50
), reached(cell, hops) USING KEY (cell) AS (
    SELECT cell, 1 FROM cells, {_CAPITAL} o WHERE {great_circle_km("o", "cells")} <= 50
    UNION ALL
    SELECT DISTINCT finish, hops + 1 FROM reached JOIN legs ON start = cell
    WHERE finish NOT IN (SELECT cell FROM recurring.reached)
)
SELECT cell_row, cell_col, fast_stations, hops FROM cells LEFT JOIN reached USING (cell)
"""
