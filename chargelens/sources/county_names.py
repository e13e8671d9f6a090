"""Read the county alias table and build seed aliases for Hungary's counties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargelens.errors import MissingInputError
from chargelens.schemas import TEXT, build_schema
from chargelens.sources.tables import read_table, create_local_dataframe

MAX_BROADCAST_ALIASES = 50_000

# The capital and the nineteen counties by ISO 3166-2 code.
COUNTIES = {
    "HU-BA": "Baranya",
    "HU-BE": "Békés",
    "HU-BK": "Bács-Kiskun",
    "HU-BU": "Budapest",
    "HU-BZ": "Borsod-Abaúj-Zemplén",
    "HU-CS": "Csongrád-Csanád",
    "HU-FE": "Fejér",
    "HU-GS": "Győr-Moson-Sopron",
    "HU-HB": "Hajdú-Bihar",
    "HU-HE": "Heves",
    "HU-JN": "Jász-Nagykun-Szolnok",
    "HU-KE": "Komárom-Esztergom",
    "HU-NO": "Nógrád",
    "HU-PE": "Pest",
    "HU-SO": "Somogy",
    "HU-SZ": "Szabolcs-Szatmár-Bereg",
    "HU-TO": "Tolna",
    "HU-VA": "Vas",
    "HU-VE": "Veszprém",
    "HU-ZA": "Zala",
}

# Irregular spellings found in the registry. Leading and trailing spaces are intentional.
IRREGULAR_SPELLINGS = {
    "Borsod-Abaúj-Zemplén": ("Borsod",),
    "Csongrád-Csanád": ("Csongrád megye",),
    "Fejér": ("Fejér Megye",),
    "Heves": ("Heves ", "Heves vármegye", "Heves-megye"),
    "Jász-Nagykun-Szolnok": ("Jász-Nagykun Szolnok megye",),
    "Pest": ("Pest megye ",),
    "Szabolcs-Szatmár-Bereg": (" Szabolcs-Szatmár-Bereg",),
    "Zala": ("Zala-megye", "Komitat Zala"),
}

# Names too ambiguous to map to a county.
AMBIGUOUS_NAMES = (
    "Magyarország",
    "Hungary",
    "Közép-Magyarország",
    "Transdanubia",
    "Great Plain and North",
    "Unknown",
    "Sormas",
)


def build_hungarian_aliases(spark: SparkSession) -> DataFrame:
    """Build an alias table of county names, codes, ``... megye`` forms and irregular spellings."""
    aliases: dict[str, str | None] = dict.fromkeys(AMBIGUOUS_NAMES)
    for code, county in COUNTIES.items():
        spellings = [county, code, *IRREGULAR_SPELLINGS.get(county, ())]
        if county != "Budapest":
            spellings.append(f"{county} megye")
        aliases.update(dict.fromkeys(spellings, county))
    rows = [{"alias_name": name, "county": county} for name, county in aliases.items()]
    return create_local_dataframe(
        spark, rows, build_schema(alias_name=TEXT, county=TEXT)
    )


def read_county_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``county_aliases`` table from ``data_dir``.

    Raises if the table is missing, because falling back to other aliases would drop rows.
    """
    try:
        aliases = read_table(spark, data_dir, "county_aliases")
    except MissingInputError as error:
        raise MissingInputError(
            f"{error}; add_county_aliases publishes Hungary's there."
        ) from None
    # Broadcast if small: a few aliases match most rows, so a shuffle join would be heavily skewed.
    can_broadcast = (
        len(aliases.take(MAX_BROADCAST_ALIASES + 1)) <= MAX_BROADCAST_ALIASES
    )
    return F.broadcast(aliases) if can_broadcast else aliases
