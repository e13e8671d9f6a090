"""DuckDB reference queries for ``dashboards``."""

PAYMENT = """CASE WHEN is_pay_at_location THEN 'Pay at Location'
    WHEN is_membership_required THEN 'Membership Required' ELSE 'Unknown' END"""

ALWAYS_OPEN = "regexp_matches(lower(access_comments), '24/7|éjjel-nappal|0-24|0 - 24h')"

_AVAILABILITY = f"""CASE WHEN {ALWAYS_OPEN} THEN '24/7 Available'
    WHEN coalesce(access_comments, '') = '' THEN 'Unknown' ELSE 'Time Restricted' END"""

_SCORE = """CASE WHEN is_free THEN 5 WHEN NOT is_membership_required THEN 4
    WHEN is_pay_at_location THEN 3 ELSE 2 END"""

_MARKS = """count(*) AS station_count, avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude"""

_MEMBERSHIP = "avg((is_membership_required IS TRUE)::INT) AS membership_share"

CLASSIFY_STATIONS = f"""
SELECT station_id, {PAYMENT} AS payment_method, {_SCORE} AS accessibility_score,
    {_AVAILABILITY} AS availability_class,
    CASE WHEN is_free THEN 'Free' WHEN is_paid_unspecified THEN 'Paid (Unspecified)'
        ELSE 'Paid (Specified)' END AS price_category,
    if(ac_price_huf_kwh IS NULL, 'No', 'Yes') AS has_ac_pricing,
    if(dc_price_huf_kwh IS NULL, 'No', 'Yes') AS has_dc_pricing
FROM stations
"""

CAPACITY_TREND = """
SELECT *,
    nullif(regr_slope(station_count, creation_year) OVER dated, 'NaN') AS stations_slope,
    regr_intercept(station_count, creation_year) OVER dated + stations_slope * creation_year
        AS stations_trend,
    nullif(regr_slope(charging_points, creation_year) OVER dated, 'NaN') AS points_slope,
    regr_intercept(charging_points, creation_year) OVER dated + points_slope * creation_year
        AS points_trend
FROM (
    SELECT year(creation_date)::INT AS creation_year, count(*) AS station_count,
        sum(num_charging_points)::BIGINT AS charging_points
    FROM stations GROUP BY ALL
)
WINDOW dated AS (PARTITION BY creation_year IS NULL)
"""

OPERATOR_SCORECARD = """
SELECT is_operational, operator, count(*) AS station_count,
    avg(num_charging_points) AS avg_charging_points
FROM stations GROUP BY ALL
"""

CUMULATIVE_GROWTH = """
SELECT date_trunc('month', creation_date)::DATE AS month, count(*) AS stations_added,
    (sum(count(*)) OVER (ORDER BY month NULLS FIRST))::BIGINT AS cumulative_stations
FROM stations GROUP BY month
"""

POSTAL_COVERAGE = f"""
SELECT postal_code, city, if(count(DISTINCT county) > 1, '*', min(county)) AS county, {_MARKS}
FROM stations GROUP BY postal_code, city
"""

ACCESSIBILITY_KPIS = f"""
SELECT grouping(county) = 1 AS is_overall, county, count(*) AS station_count,
    avg({_SCORE}) AS avg_accessibility_score, {_MEMBERSHIP}
FROM stations GROUP BY ROLLUP (county)
"""

MEMBERSHIP_SHARE = f"""
SELECT operator, count(*) AS station_count, {_MEMBERSHIP} FROM stations GROUP BY operator
"""

PAYMENT_BY_OPERATOR = f"""
SELECT operator, {PAYMENT} AS payment_method, count(*) AS station_count,
    (sum(count(*)) OVER (PARTITION BY operator))::BIGINT AS operator_total
FROM stations GROUP BY operator, payment_method
"""

AVAILABILITY_CENTROIDS = f"""
SELECT {_AVAILABILITY} AS availability_class, {_MARKS} FROM stations GROUP BY ALL
"""

ACCESSIBILITY_OVER_TIME = f"""
WITH scored AS (
    SELECT *, year(creation_date)::INT AS creation_year, {_SCORE} AS score
    FROM stations WHERE creation_date IS NOT NULL
)
SELECT county, creation_year, count(*) AS station_count, avg(score) AS avg_accessibility_score,
    100 * count(*) FILTER ({ALWAYS_OPEN}) / count(*) AS always_open_pct,
    avg(ac_price_huf_kwh) FILTER (NOT is_free) AS avg_ac_price,
    (SELECT avg(score) FROM scored o WHERE o.county IS NOT DISTINCT FROM s.county
        AND o.creation_year = s.creation_year - 1) AS previous_year_score,
    (SELECT avg(score) FROM scored o WHERE o.county IS NOT DISTINCT FROM s.county
        AND o.creation_year <= s.creation_year) AS network_score
FROM scored s GROUP BY county, creation_year
"""
