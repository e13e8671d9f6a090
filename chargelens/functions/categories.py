"""Station and connector categories used in reports and dashboards.

Each rule returns its first matching case, and a null flag is neither true nor false.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargelens.functions.arithmetic import to_hundredths
from chargelens.functions.text import contains_any

MAJOR_CITIES = ("Budapest", "Debrecen", "Szeged", "Miskolc", "Pécs")

# Keywords that indicate 24/7 availability in access comments.
ALWAYS_OPEN_KEYWORDS = ("24/7", "éjjel-nappal", "0-24", "0 - 24h")
ALWAYS_OPEN = "24/7 Available"

# Charging-speed bands, keyed by inclusive upper bound in kW.
POWER_BANDS = {
    7: "Slow (≤7kW)",
    22: "Medium (7-22kW)",
    50: "Fast (22-50kW)",
    150: "Rapid (50-150kW)",
    1000: "Ultra-rapid (>150kW)",
}

PRICE_BIN_WIDTH = 28.3


def pricing_model(ac_price: Column, minute_price: Column, is_free: Column) -> Column:
    """Classify a station's pricing model. DC prices are ignored, and zero counts as a price."""
    return (
        F.when(ac_price.isNotNull() & minute_price.isNotNull(), "Hybrid Pricing")
        .when(ac_price.isNotNull(), "Per kWh Only")
        .when(minute_price.isNotNull(), "Per Minute Only")
        .when(is_free, "Free")
        .otherwise("Unknown/Other")
    )


def location_type(city: Column) -> Column:
    """Classify a location. Towns must start with an ASCII capital, so ``Érd`` is rural."""
    return (
        F.when(city.isin(*MAJOR_CITIES), "Major City")
        .when(city.rlike("^[A-Z]"), "Town/City")
        .otherwise("Rural/Other")
    )


def payment_method(
    is_pay_at_location: Column, is_membership_required: Column
) -> Column:
    """Return the most convenient known payment method."""
    return (
        F.when(is_pay_at_location, "Pay at Location")
        .when(is_membership_required, "Membership Required")
        .otherwise("Unknown")
    )


def accessibility_score(
    is_free: Column, is_membership_required: Column, is_pay_at_location: Column
) -> Column:
    """Score a station's ease of use from 2 to 5. A null membership flag does not qualify for 4."""
    return (
        F.when(is_free, 5)
        .when(~is_membership_required, 4)
        .when(is_pay_at_location, 3)
        .otherwise(2)
    )


def availability_class(access_comments: Column) -> Column:
    """Classify opening hours from comments. Matching is by substring, so ``10-24`` is 24/7."""
    return (
        F.when(
            contains_any(F.lower(access_comments), ALWAYS_OPEN_KEYWORDS), ALWAYS_OPEN
        )
        .when(access_comments != "", "Time Restricted")
        .otherwise("Unknown")
    )


def has_pricing(price: Column) -> Column:
    """Return ``Yes`` if the price is non-null, otherwise ``No``."""
    return F.when(price.isNotNull(), "Yes").otherwise("No")


def price_category(is_free: Column, is_paid_unspecified: Column) -> Column:
    """Classify a tariff as free or paid using only its flags."""
    return (
        F.when(is_free, "Free")
        .when(is_paid_unspecified, "Paid (Unspecified)")
        .otherwise("Paid (Specified)")
    )


def price_bin(
    price: Column, width: float = PRICE_BIN_WIDTH, origin: float = 0
) -> Column:
    """Return the price's bin index. Lower bounds are exact and inclusive."""
    return F.floor(
        (to_hundredths(price) - round(origin * 100)) / round(width * 100)
    ).cast("int")


def valid_power_or_null(power_kw: Column) -> Column:
    """Return the power if it falls in a band; null if it is zero, negative, NaN or too high."""
    return F.when((power_kw > 0) & (power_kw <= max(POWER_BANDS)), power_kw)


def power_band_no(power_kw: Column) -> Column:
    """Return the speed band number, starting at 1 for the slowest."""
    bands = (
        F.when(power_kw <= limit, number)
        for number, limit in enumerate(POWER_BANDS, start=1)
    )
    return F.when(power_kw > 0, F.coalesce(*bands))


def power_band_label(band_no: Column) -> Column:
    """Return the label for a speed band number."""
    return F.try_element_at(F.lit(list(POWER_BANDS.values())), band_no)


def power_category(power_kw: Column) -> Column:
    """Return the speed band label, or null if the power is out of range."""
    return power_band_label(power_band_no(power_kw))
