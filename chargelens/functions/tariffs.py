"""Rules for parsing free-text tariffs in English and Hungarian.

All functions expect lowercase input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelens.functions.text import contains_any

# Keywords, matched as substrings.
FREE_KEYWORDS = ("free", "ingyenes")
ZERO_PRICES = ("0.- ft/kwh", "0 ft")
RESTRICTED_KEYWORDS = (
    "not publicly accessible",
    "tagoknak",
    "klinika",
    "hotel",
    "guests",
)
UNSPECIFIED_KEYWORDS = ("paid",)
FEE_KEYWORDS = ("díj", "fee", "+", "after")

# Notes written to the station table.
MISSING_NOTE = "Missing data"
FREE_NOTE = "Free charging"
RESTRICTED_NOTE = "Restricted access or special conditions"
UNSPECIFIED_NOTE = "Paid service - price not specified"
FEE_NOTE = "Has additional fees or conditions"
SCHEME_NOTES = {
    "Time-of-use-pricing": ("|", "day:", "night:"),
    "Time-based additional charges apply": ("after",),
    "Power-level specific pricing": ("kw:",),
}

# Price patterns. Lookbehinds and possessive quantifiers prevent rescanning and backtracking,
# so matching time is linear in the length of the tariff.
_AMOUNT = r"(?<![0-9])([0-9]++(?:[,.][0-9]++)?+)"
_OPTIONAL_WHITESPACE = r"\p{IsWhite_Space}*+"
_CURRENCY = r"(?:ft|huf)"
_PER_MINUTE = rf"{_AMOUNT}{_OPTIONAL_WHITESPACE}{_CURRENCY}/(?:min|perc)"
_PER_KWH = (
    rf"{_AMOUNT}{_OPTIONAL_WHITESPACE}[,-]*+{_OPTIONAL_WHITESPACE}{_CURRENCY}/kwh"
)
_STRICT_ZERO_PRICE = r"(?<![0-9.,])[0.,]*0(?:\.- ft/kwh| ft)"


def classify_tariff(text: Column, strict: bool = False) -> Column:
    """Return the note for a tariff with no stated price (missing, free, restricted or just "paid").

    Other tariffs yield null, and only those are parsed for prices. By default any price ending in
    zero, such as ``120 ft/kwh``, counts as free; ``strict`` requires the whole amount to be zero.
    """
    zero_price = (
        text.rlike(_STRICT_ZERO_PRICE) if strict else contains_any(text, ZERO_PRICES)
    )
    return (
        F.when(text.isNull(), MISSING_NOTE)
        .when(contains_any(text, FREE_KEYWORDS) | zero_price, FREE_NOTE)
        .when(contains_any(text, RESTRICTED_KEYWORDS), RESTRICTED_NOTE)
        .when(contains_any(text, UNSPECIFIED_KEYWORDS), UNSPECIFIED_NOTE)
    )


def is_misclassified_as_free(text: Column) -> Column:
    """Check whether a tariff is classified as free only because a price ends in zero."""
    is_truly_free = contains_any(text, FREE_KEYWORDS) | text.rlike(_STRICT_ZERO_PRICE)
    return contains_any(text, ZERO_PRICES) & ~is_truly_free


def extract_labelled_price(text: Column, label: str) -> Column:
    """Extract the per-kWh price after the first colon following ``label`` (``ac`` or ``dc``)."""
    prefix = rf"(?<![^:])(?>[^:]*?{label})[^:]*+:"
    pattern = (
        rf"{prefix}{_OPTIONAL_WHITESPACE}{_AMOUNT}{_OPTIONAL_WHITESPACE}{_CURRENCY}/kwh"
    )
    return F.when(text.contains(label), _extract_first_amount(text, pattern))


def extract_minute_price(text: Column) -> Column:
    """Extract the first per-minute price."""
    return _extract_first_amount(text, _PER_MINUTE)


def ac_price_or_fallback(text: Column, ac_price: Column, dc_price: Column) -> Column:
    """Return the AC price, falling back to the first per-kWh price if AC and DC are null or 0."""
    needs_fallback = (F.coalesce(ac_price, F.lit(0)) == 0) & (
        F.coalesce(dc_price, F.lit(0)) == 0
    )
    return F.coalesce(
        F.when(needs_fallback, _extract_first_amount(text, _PER_KWH)), ac_price
    )


def fee_note(text: Column) -> Column:
    """Return a note if the tariff mentions extra fees."""
    return F.when(contains_any(text, FEE_KEYWORDS), FEE_NOTE)


def scheme_note(text: Column) -> Column:
    """Return the note for the first matching special pricing scheme."""
    return F.coalesce(
        *(
            F.when(contains_any(text, keywords), note)
            for note, keywords in SCHEME_NOTES.items()
        )
    )


def _extract_first_amount(text: Column, pattern: str) -> Column:
    amount = F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)
    return F.replace(amount, F.lit(","), F.lit(".")).cast("double")
