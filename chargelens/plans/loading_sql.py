"""DuckDB reference queries for the ``loading`` jobs."""

from chargelens.plans.cleaning_sql import parse_leading_date
from chargelens.plans.common_sql import NULL_MARKERS

# Storage type of each column in the station table.
_COLUMN_TYPES = {
    "station_id": "BIGINT",
    **dict.fromkeys(("latitude", "longitude"), "DECIMAL(12, 8)"),
    **dict.fromkeys(("city", "county", "postal_code", "country", "operator"), "TEXT"),
    "is_operational": "BOOLEAN",
    "num_charging_points": "INT",
    **dict.fromkeys(("is_free", "is_paid_unspecified", "is_inaccessible"), "BOOLEAN"),
    **dict.fromkeys(("is_pay_at_location", "is_membership_required"), "BOOLEAN"),
    **dict.fromkeys(("ac_price_huf_kwh", "dc_price_huf_kwh"), "DECIMAL(6, 2)"),
    "time_based_price_huf_min": "DECIMAL(6, 2)",
    **dict.fromkeys(("additional_fees", "usage_cost", "tesla_type"), "TEXT"),
    **dict.fromkeys(("last_verified_date", "creation_date"), "DATE"),
    **dict.fromkeys(("access_comments", "notes", "original_text"), "TEXT"),
}
_DECIMAL_TYPES = {
    name: dtype for name, dtype in _COLUMN_TYPES.items() if dtype.startswith("DECIMAL")
}
_MAX_TEXT_LENGTHS = {
    "city": 100,
    "county": 100,
    "operator": 100,
    "country": 50,
    "postal_code": 20,
}

UPDATE_COLUMNS = (
    "latitude longitude city county postal_code country operator is_operational"
    " num_charging_points last_verified_date"
).split()

_POINT_COLUMNS = "longitude::DOUBLE AS point_lon, latitude::DOUBLE AS point_lat"


def _parse_column(name: str) -> str:
    dtype = _COLUMN_TYPES[name]
    raw_col = "id" if name == "station_id" else name
    is_number = rf"""regexp_full_match({raw_col}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({raw_col} AS DOUBLE))"""
    as_decimal = f"try_cast({raw_col} AS DECIMAL(38, 19))"
    is_integer = f"{as_decimal} % 1 = 0 AND ({as_decimal} <> 0 OR NOT regexp_matches({raw_col}, '^[^eE]*[1-9]'))"
    parse_exprs = {
        "TEXT": f"CASE WHEN {raw_col} NOT IN {NULL_MARKERS} THEN {raw_col} END",
        "BOOLEAN": f"coalesce(lower({raw_col}) = 'true', false)",
        "DATE": parse_leading_date(raw_col),
        **dict.fromkeys(
            ("INT", "BIGINT"),
            f"CASE WHEN {is_number} AND {is_integer} THEN try_cast({as_decimal} AS {dtype}) END",
        ),
    }
    as_double = f"CASE WHEN {is_number} THEN try_cast({raw_col} AS DOUBLE) END"
    return f"{parse_exprs.get(dtype, as_double)} AS {name}"


def _cast_to_storage_type(name: str) -> str:
    """Build SQL that rounds the raw string to the column's decimal type, or null on overflow."""
    value = f"try_cast(written.{name} AS {_DECIMAL_TYPES[name]})"
    return f"CASE WHEN typed.{name} IS NOT NULL AND abs({value}) < 10000 THEN {value} END AS {name}"


def build_loading_ctes(source_table: str) -> str:
    """Build the CTEs that derive ``stored``, ``violations`` and ``sound`` from export lines."""
    rules = [
        *(
            (name, "missing", f"typed.{name} IS NULL")
            for name in list(_COLUMN_TYPES)[:3]
        ),
        ("station_id", "duplicate", "namesakes > 1"),
        *(
            (name, "too_long", f"length(typed.{name}) > {max_length}")
            for name, max_length in _MAX_TEXT_LENGTHS.items()
        ),
        *(
            (name, "overflow", f"typed.{name} IS NOT NULL AND stored.{name} IS NULL")
            for name in _DECIMAL_TYPES
        ),
    ]
    violations = " UNION ALL ".join(
        f"""SELECT line_no, '{name}' AS column_name, typed.export_no, typed.station_id,
            '{violation}' AS violation
        FROM typed JOIN stored USING (line_no) JOIN repeats USING (line_no) WHERE {condition}"""
        for name, violation, condition in rules
    )
    return f"""
typed AS MATERIALIZED (SELECT line_no, export_no, {", ".join(map(_parse_column, _COLUMN_TYPES))} FROM {source_table}
), stored AS MATERIALIZED (
    SELECT *, {_POINT_COLUMNS}, TIMESTAMP '2025-04-01' AS created_at
    FROM (
        SELECT typed.* REPLACE ({", ".join(map(_cast_to_storage_type, _DECIMAL_TYPES))})
        FROM typed JOIN {source_table} written USING (line_no)
    )
), repeats AS (
    SELECT line_no, count(station_id) OVER (PARTITION BY export_no, station_id) AS namesakes
    FROM typed
), violations AS ({violations}
), sound AS (FROM stored ANTI JOIN violations USING (line_no))"""


def build_export_cte(export_no: str) -> str:
    """Build the ``lines`` CTE, which casts the rows of ``cleaned`` to export strings."""
    return f"""lines AS (
    SELECT row_no AS line_no, {export_no} AS export_no, station_id::VARCHAR AS id,
        COLUMNS(* EXCLUDE (row_no, station_id))::VARCHAR
    FROM cleaned)"""


_LOADING_CTES = f"WITH RECURSIVE {build_loading_ctes('station_exports')}"

PREPARE_LOAD = f"""{_LOADING_CTES}
SELECT * FROM typed WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
"""

CONSTRAINT_VIOLATIONS = f"{_LOADING_CTES} SELECT * FROM violations"

VERIFY_LOAD = """
SELECT count(*) AS row_count, count(*) - count(latitude + longitude) AS missing_coordinates
FROM stations
"""

LOAD_STATIONS = f"""{_LOADING_CTES}
SELECT * EXCLUDE (line_no, export_no) FROM sound
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY export_no) = 1
"""

# Treat existing station rows as an export that precedes all others.
_VERSIONS_CTE = """versions AS (
    SELECT *, export_no AS turn FROM sound
    UNION ALL BY NAME SELECT *, -2147483649 AS turn FROM stations)"""

_MERGED_COLUMNS = ", ".join(
    f"{'last' if name in UPDATE_COLUMNS else 'first'}({name} ORDER BY turn) AS {name}"
    for name in [*list(_COLUMN_TYPES)[1:], "created_at"]
)

UPSERT_STATIONS = f"""{_LOADING_CTES}, {_VERSIONS_CTE}
SELECT * EXCLUDE (created_at), {_POINT_COLUMNS}, created_at
FROM (SELECT station_id, {_MERGED_COLUMNS} FROM versions GROUP BY station_id)
"""

APPEND_STATIONS = f"""{_LOADING_CTES}, exports AS (
    SELECT e.export_no, row_number() OVER (ORDER BY e.export_no) AS turn, count(*) AS line_count,
        coalesce(list(station_id) FILTER (station_id IS NOT NULL), []) AS ids
    FROM station_exports e LEFT JOIN sound USING (line_no) GROUP BY e.export_no
), offers(turn, conflicts, known) AS (
    SELECT 0::BIGINT, 0::BIGINT, coalesce(list(station_id), []) FROM stations
    UNION ALL
    SELECT exports.turn, len(list_intersect(ids, known)),
        CASE WHEN list_has_any(ids, known) THEN known ELSE known || ids END
    FROM offers JOIN exports ON exports.turn = offers.turn + 1
)
SELECT export_no, line_count, len(ids) AS sound_count, conflicts AS conflict_count,
    CASE WHEN conflicts > 0 THEN 'refused' ELSE 'appended' END AS outcome, len(known) AS table_rows
FROM exports JOIN offers USING (turn)
"""

RESUME_EXPORT_LOADS = f"""{_LOADING_CTES}, {_VERSIONS_CTE}, exports AS (
    SELECT export_no, count(*) AS lines FROM station_exports GROUP BY export_no
), states AS (
    SELECT exports.export_no, station_id, min(turn) AS first_turn, max(turn) AS last_turn,
        last(is_operational ORDER BY turn) AS works
    FROM exports JOIN versions ON turn <= exports.export_no GROUP BY ALL
)
SELECT export_no, lines - count(*) FILTER (last_turn = export_no) AS rejected_count,
    count(*) FILTER (first_turn = export_no) AS inserted_count,
    count(*) FILTER (last_turn = export_no AND first_turn < export_no) AS updated_count,
    count(station_id) AS table_rows, count(*) FILTER (works) AS operational_rows
FROM exports LEFT JOIN states USING (export_no) GROUP BY export_no, lines
"""
