"""DuckDB reference queries for the ``market`` jobs."""

from chargelens.plans.common_sql import round_quotient

STATUS_COUNTS = """
SELECT is_operational,
    CASE is_operational WHEN true THEN 'Operational' WHEN false THEN 'Non-Operational' END
        AS status_label,
    count(*) AS station_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM stations GROUP BY is_operational
"""

TOP_CITIES = """
SELECT city, count(*) AS no_of_charging_stations,
    (row_number() OVER (ORDER BY count(*) DESC, city NULLS LAST))::INT AS city_rank
FROM stations GROUP BY city QUALIFY city_rank <= 5
"""

OPERATOR_SHARE = f"""
SELECT operator, count(*) AS station_count,
    {round_quotient("100 * count(*)", "sum(count(*)) OVER ()", 2)} AS percentage_of_total_stations
FROM stations GROUP BY operator QUALIFY operator IS NOT NULL
"""

MONTHLY_ADDITIONS = """
SELECT date_trunc('month', creation_date)::DATE AS month, count(*) AS stations_added
FROM stations GROUP BY 1 HAVING count(creation_date) > 0
"""

POINTS_DISTRIBUTION = """
SELECT num_charging_points, count(num_charging_points) AS station_count
FROM stations GROUP BY ALL HAVING station_count > 0
"""

COUNTY_DENSITY = f"""
SELECT county, count(*) AS station_count,
    ({round_quotient("1000 * count(*)", "sum(count(*)) OVER ()", 0)})::BIGINT AS stations_per_1000_km2
FROM stations GROUP BY county
"""

COUNTY_MARKET_SHARE = """
WITH shares AS (
    SELECT county, operator, count(*) AS size,
        100 * size / sum(size) OVER (PARTITION BY county) AS share,
        row_number() OVER (PARTITION BY county ORDER BY size DESC, operator) AS place
    FROM stations WHERE is_operational AND county IS NOT NULL AND operator IS NOT NULL
    GROUP BY county, operator
)
SELECT county, sum(size)::BIGINT AS station_count, count(*) AS operator_count,
    arg_min(operator, place) AS leading_operator, max(share) AS leader_share_pct,
    sum(share) FILTER (place <= 3) AS top_three_share_pct, sum(share * share) AS concentration_index
FROM shares GROUP BY county
"""
