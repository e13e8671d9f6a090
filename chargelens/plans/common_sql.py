"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Those modules define reference queries that favour simplicity over performance. They import nothing
from the Spark implementation, so its bugs cannot carry over into the expected results.
"""

VALID_POSITION = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
    '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"

POWER_BANDS = """(VALUES
    (1, 'Slow (≤7kW)', 0, 7), (2, 'Medium (7-22kW)', 7, 22), (3, 'Fast (22-50kW)', 22, 50),
    (4, 'Rapid (50-150kW)', 50, 150), (5, 'Ultra-rapid (>150kW)', 150, 1000)
) bands(band_no, power_category, above, up_to)"""


def great_circle_km(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between two relations' coordinates."""
    return f"""2 * 6371 * asin(least(1, sqrt(greatest(0,
        pow(sin(radians({right}.latitude::DOUBLE - {left}.latitude::DOUBLE) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude::DOUBLE - {left}.longitude::DOUBLE) / 2), 2)))))"""


def round_quotient(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that divides two integers, rounding half away from zero in integer arithmetic."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scale = 10**digits
    return f"sign({dividend}) * ((2 * abs({dividend}) * {scale} + {divisor}) // (2 * {divisor})) / {scale}"
