"""DuckDB reference queries for ``cleaning``, excluding the plans that parse Python literals."""

from chargelens.plans.common_sql import VALID_POSITION, WHITE_SPACE, great_circle_km


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def _first_non_empty(*fields: str) -> str:
    candidates = ", ".join(f"nullif(address.{field}, '')" for field in fields)
    return f"nullif({_trim(f'coalesce({candidates})')}, '')"


def _county() -> str:
    name = _first_non_empty("county", "state", "state_district", "iso3166_2_lvl6")
    for suffix in (" megye", " vármegye", " County", " Province"):
        name = _trim(f"regexp_replace({name}, '{suffix}$', '')")
    return name


def _contains_any(*keywords: str) -> str:
    return (
        "("
        + " OR ".join(
            f"contains(lower(usage_cost), '{keyword}')" for keyword in keywords
        )
        + ")"
    )


def _extract_amount(pattern: str) -> str:
    pattern = pattern.replace("NUM", "([0-9]+(?:[,.][0-9]+)?)").replace(
        "CUR", "(?:ft|huf)"
    )
    amount_expr = (
        f"regexp_extract(lower(usage_cost), '{pattern.replace(' ', WHITE_SPACE)}', 1)"
    )
    return f"try_cast(replace({amount_expr}, ',', '.') AS DOUBLE)"


def parse_leading_date(expr: str) -> str:
    """Return SQL that parses a string's leading ISO date, or yields NULL if it is invalid."""
    date_prefix = f"regexp_extract({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')"
    return f"CASE WHEN NOT starts_with({expr}, '0000') THEN try_cast({date_prefix} AS DATE) END"


_HAS_FREE_KEYWORD = _contains_any("free", "ingyenes")
_HAS_ZERO_PRICE = _contains_any("0.- ft/kwh", "0 ft")
_HAS_RESTRICTED_KEYWORD = _contains_any(
    "not publicly accessible", "tagoknak", "klinika", "hotel", "guests"
)
_HAS_PAID_KEYWORD = _contains_any("paid")
_IS_FREE = f"({_HAS_FREE_KEYWORD} OR {_HAS_ZERO_PRICE})"


def _parse_prices(is_free: str) -> str:
    is_priced = f"NOT ({is_free} OR {_HAS_RESTRICTED_KEYWORD} OR {_HAS_PAID_KEYWORD})"
    ac, dc = (_extract_amount(f"{label}[^:]*: *NUM *CUR/kwh") for label in ("ac", "dc"))
    return f"""
    CASE WHEN {is_priced} THEN CASE WHEN coalesce({ac}, 0) = 0 AND coalesce({dc}, 0) = 0
        THEN coalesce({_extract_amount("NUM *[,-]* *CUR/kwh")}, {ac}) ELSE {ac} END
    END AS ac_price_huf_kwh,
    CASE WHEN {is_priced} THEN {dc} END AS dc_price_huf_kwh,
    CASE WHEN {is_priced} THEN {_extract_amount("NUM *CUR/(?:min|perc)")} END AS time_based_price_huf_min"""


PRICES = _parse_prices(_IS_FREE)

TARIFF_FLAGS = f"""
    nullif(usage_cost, '') AS original_text,
    coalesce({_IS_FREE}, false) AS is_free,
    coalesce({_HAS_PAID_KEYWORD} AND NOT ({_IS_FREE} OR {_HAS_RESTRICTED_KEYWORD}), false) AS is_paid_unspecified,
    coalesce({_HAS_RESTRICTED_KEYWORD} AND NOT {_IS_FREE}, false) AS is_inaccessible"""

_TARIFF_NOTES = f"""
    CASE WHEN NOT ({_IS_FREE} OR {_HAS_RESTRICTED_KEYWORD} OR {_HAS_PAID_KEYWORD}) AND {_contains_any("díj", "fee", "+", "after")}
        THEN 'Has additional fees or conditions' END AS additional_fees,
    CASE WHEN nullif(usage_cost, '') IS NULL THEN 'Missing data'
        WHEN {_IS_FREE} THEN 'Free charging'
        WHEN {_HAS_RESTRICTED_KEYWORD} THEN 'Restricted access or special conditions'
        WHEN {_HAS_PAID_KEYWORD} THEN 'Paid service - price not specified'
        WHEN {_contains_any("|", "day:", "night:")} THEN 'Time-of-use-pricing'
        WHEN {_contains_any("after")} THEN 'Time-based additional charges apply'
        WHEN {_contains_any("kw:")} THEN 'Power-level specific pricing' END AS notes"""

OPERATOR = """
    replace(replace(replace(replace(replace(
        CASE coalesce(operator_title, '')
            WHEN '' THEN 'Unknown'
            WHEN 'Tesla (including non-tesla)' THEN 'Tesla'
            WHEN 'Tesla (Tesla-only charging)' THEN 'Tesla'
            WHEN '(Unknown Operator)' THEN 'Unknown'
            WHEN '(Business Owner at Location)' THEN 'Business Owner'
            WHEN '(Private Residence/Individual)' THEN 'Private Individual'
            ELSE operator_title END,
        ' (HU)', ''), ' (UK)', ''), ' (Hungary)', ''), ' (RWE eMobility)', ''), '.', '')
    AS operator"""

_TESLA_TYPE = """
    CASE operator_title WHEN 'Tesla (including non-tesla)' THEN 'Multi-brand'
        WHEN 'Tesla (Tesla-only charging)' THEN 'Tesla-only' END AS tesla_type"""

_CHARGING_POINTS = """
    CASE WHEN number_of_points = floor(number_of_points)
        THEN try_cast(number_of_points AS INT) END AS num_charging_points"""


def _parse_postcode(expr: str) -> str:
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?0*|\.0+) *')
        THEN try_cast(try_cast({expr} AS DOUBLE) AS INT) END AS postal_code"""


EXTRACT_ADDRESS = f"""
SELECT place_id, {_county()} AS county,
    {_first_non_empty("city", "town", "village", "municipality", "hamlet")} AS city,
    {_first_non_empty("postcode")} AS postal_code
FROM gazetteer
"""


def build_nearest_place_query(relation: str, key: str, max_km: float) -> str:
    """Return SQL for each row's nearest place within ``max_km``, with its address and ``map_county``."""
    return f"""
    SELECT nearest.*, addresses.* EXCLUDE (place_id),
        CASE WHEN alias_name IS NULL THEN addresses.county ELSE aliases.county END AS map_county
    FROM (
        SELECT r.{key}, place_id, {great_circle_km("r", "g")} AS distance_km
        FROM (FROM {relation} WHERE {VALID_POSITION}) r
        JOIN (FROM gazetteer WHERE {VALID_POSITION}) g
            ON g.latitude BETWEEN r.latitude - {max_km} / 111 AND r.latitude + {max_km} / 111
        WHERE distance_km <= {max_km}
        QUALIFY row_number() OVER (PARTITION BY r.{key} ORDER BY distance_km, place_id) = 1
    ) nearest
    JOIN ({EXTRACT_ADDRESS}) addresses USING (place_id)
    LEFT JOIN county_aliases aliases ON alias_name = addresses.county"""


def build_cleaning_ctes(raw_relation: str) -> str:
    """Build the CTEs that transform a relation with the ``poi_raw`` schema into ``cleaned``."""
    return f"""
standardized AS (
    SELECT r.*, coalesce(nullif(state_or_province, ''), 'Unknown') AS state, alias_name,
        county AS own_county, nullif(town, '') AS own_city, nullif(postcode, '') AS own_postcode
    FROM {raw_relation} r
    LEFT JOIN county_aliases ON alias_name = coalesce(nullif(state_or_province, ''), 'Unknown')
), incomplete AS (
    FROM standardized WHERE own_county IS NULL OR own_city IS NULL OR own_postcode IS NULL
), geocoded AS MATERIALIZED ({build_nearest_place_query("incomplete", "row_no", 5)}
), resolved AS (
    SELECT s.*, coalesce(own_county, map_county) AS county, coalesce(own_city, g.city) AS city,
        coalesce(own_postcode, g.postal_code) AS postal_text
    FROM standardized s LEFT JOIN geocoded g USING (row_no)
    WHERE coalesce(own_county, map_county) IS NOT NULL
), cleaned AS (
    SELECT row_no, id AS station_id, if(isnan(latitude), NULL, latitude) AS latitude,
        if(isnan(longitude), NULL, longitude) AS longitude, city, {_parse_postcode("postal_text")},
        nullif(country_title, '') AS country, nullif(access_comments, '') AS access_comments,
        {_CHARGING_POINTS}, is_operational, {parse_leading_date("date_last_verified")} AS last_verified_date,
        {parse_leading_date("date_created")} AS creation_date, nullif(usage_cost, '') AS usage_cost,
        is_pay_at_location, is_membership_required, {OPERATOR}, county,
        {TARIFF_FLAGS}, {PRICES}, {_TARIFF_NOTES}, {_TESLA_TYPE}
    FROM resolved
)"""


_CLEANING_CTES = f"WITH {build_cleaning_ctes('poi_raw')}"

CLEAN_STATIONS = f"{_CLEANING_CTES} SELECT * FROM cleaned"

CLEAN_GEOGRAPHY = f"""{_CLEANING_CTES}
SELECT row_no, id AS station_id, county, city, postal_text AS postal_code,
    CASE WHEN own_county IS NULL THEN 'geocoded' ELSE 'alias' END AS county_source
FROM resolved
"""

SUGGEST_COUNTY_ALIASES = f"""{_CLEANING_CTES}, votes AS (
    SELECT state, county, count(*) AS votes, sum(votes) OVER (PARTITION BY state) AS all_votes
    FROM resolved GROUP BY state, county
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY votes DESC, county) = 1
)
SELECT state, row_count, coalesce(all_votes, 0) AS vote_count, county AS leading_county,
    coalesce(votes, 0) AS leading_votes,
    coalesce(county IN (SELECT county FROM counties) AND votes >= 3
        AND 10 * votes >= 9 * all_votes, false) AS is_proposed
FROM (
    SELECT state, count(*) AS row_count FROM standardized
    WHERE alias_name IS NULL AND state_or_province <> '' GROUP BY state
) LEFT JOIN votes USING (state)
"""

STANDARDIZE_COUNTY = f"""{_CLEANING_CTES}
SELECT row_no, id AS station_id, state, own_county AS county,
    CASE WHEN own_county IS NOT NULL THEN 'mapped' WHEN alias_name IS NOT NULL THEN 'vague'
        ELSE 'unlisted' END AS outcome
FROM standardized
"""

GEOCODE_BACKLOG = f"""{_CLEANING_CTES}
SELECT count(*) AS total_rows, count(*) - count(own_county) AS missing_county,
    count(*) - count(own_city) AS missing_city, count(*) - count(own_postcode) AS missing_postcode,
    (SELECT count(*) FROM incomplete) AS missing_any
FROM standardized
"""

REVERSE_GEOCODE = f"""{_CLEANING_CTES}
SELECT row_no, id AS station_id, place_id, distance_km, county, city, postal_code
FROM incomplete LEFT JOIN geocoded USING (row_no)
"""

CONVERT_TYPES = f"""
SELECT row_no, id AS station_id, {_parse_postcode("postcode")}, {_CHARGING_POINTS},
    {parse_leading_date("date_created")} AS creation_date,
    {parse_leading_date("date_last_verified")} AS last_verified_date
FROM poi_raw
"""

CLASSIFY_TARIFFS = f"""
SELECT row_no, original_text, is_free, is_inaccessible, is_paid_unspecified, additional_fees, notes
FROM (SELECT row_no, {TARIFF_FLAGS}, {_TARIFF_NOTES} FROM poi_raw)
"""

PARSE_TARIFFS = f"SELECT row_no, id AS station_id, {PRICES} FROM poi_raw"

FALSE_FREE_TARIFFS = rf"""
SELECT row_no, id AS station_id, usage_cost, {_parse_prices(_HAS_FREE_KEYWORD)}
FROM poi_raw
WHERE NOT {_HAS_FREE_KEYWORD} AND list_bool_and(list_transform(
    regexp_extract_all(lower(usage_cost), '([0-9.,]*0)(?: ft|\.- ft/kwh)', 1),
    lambda number: regexp_matches(number, '[1-9]')))
"""

NORMALIZE_OPERATORS = (
    f"SELECT row_no, id AS station_id, {OPERATOR}, {_TESLA_TYPE} FROM poi_raw"
)

# DuckDB's built-in edit distance counts bytes, so check insertion, deletion and substitution explicitly.
OPERATOR_NAME_VARIANTS = f"""
WITH names AS (
    SELECT operator, count(*) AS row_count, lower(trim(operator, ' ')) AS text,
        list_transform(range(length(text)), lambda i: text[:i] || text[i + 2:]) AS shortened
    FROM ({NORMALIZE_OPERATORS}) GROUP BY operator
)
SELECT rare.operator, rare.row_count, common.operator AS suggested_operator,
    common.row_count AS suggested_row_count, (rare.text <> common.text)::INT AS edit_distance
FROM names rare JOIN names common ON common.row_count > rare.row_count
WHERE rare.text = common.text
    OR list_contains(rare.shortened, common.text) OR list_contains(common.shortened, rare.text)
    OR list_bool_or(list_transform(rare.shortened, lambda cut, i: cut = common.shortened[i]))
QUALIFY row_number() OVER (
    PARTITION BY rare.operator ORDER BY common.row_count DESC, common.operator) = 1
"""
