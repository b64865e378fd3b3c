"""Business rules shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    lit,
    lower,
    split,
    substring,
    upper,
    when,
)

from yardlight.functions.branching import first_match
from yardlight.functions.text import blank_to_null, equals_ignore_case, strip
from yardlight.functions.times import SECONDS_PER_HOUR, second_boundaries

# Appointment statuses that mark a trailer as active (still expected or on site) or as inbound.
ACTIVE_STATUSES = ("ARRIVED", "CHECKED_IN", "SCHEDULED", "NEW")
INBOUND_STATUSES = ("ARRIVED", "CHECKED_IN", "CLOSED", "DEFECT", "SCHEDULED", "NEW")

# Load lifecycle stages.
IN_TRANSIT = "IN_TRANSIT"
AT_DESTINATION = "AT_DESTINATION"

# Minimum dwell hours for each risk tier.
RISK_TIERS = {"Critical": 120, "High": 72, "Watch": 24}
NO_RISK = "Normal"

# Hours for which a trailer may be held before detention begins.
FREE_HOURS = 48.0

# The network's region and countries, and the time zone used to report yard times.
HOME_REGION = 1
HOME_COUNTRIES = ("US", "CA")
YARD_TIME_ZONE = "US/Pacific"

FACILITY_CODE_LENGTH = 4


def risk_tier(hours: Column) -> Column:
    """Map dwell hours to a risk tier. Null maps to ``NO_RISK``."""
    return first_match(
        ((hours >= min_hours, tier) for tier, min_hours in RISK_TIERS.items()), NO_RISK
    )


def dwell_hours(start: Column, end: Column) -> Column:
    """Return the hours between two timestamps truncated to seconds, rounded to two decimals (half away from zero)."""
    return F.round(second_boundaries(start, end) / (SECONDS_PER_HOUR // 100)) / 100


def clamp_non_negative(hours: Column) -> Column:
    """Clamp negative hours to zero. Unlike ``greatest``, this preserves nulls."""
    return when(hours < 0, 0.0).otherwise(hours)


def facility_code(text: Column) -> Column:
    """Normalize a carrier value such as ``' phx2-DOCK'`` to a facility code, or null if it is blank."""
    return blank_to_null(upper(substring(strip(text), 1, FACILITY_CODE_LENGTH)))


def yard_codes(building_codes: Column) -> Column:
    """Split a shared yard name ``A/B`` into its first two codes, deduplicated. A missing second code becomes ``''``."""
    return array_distinct(F.slice(split(concat(building_codes, lit("/")), "/"), 1, 2))


def equipment_owner(owner: Column, operator: Column) -> Column:
    """Return the owner, falling back to the operator if the owner is an empty string. A null owner stays null."""
    return when(owner == "", operator).otherwise(owner)


def is_trailer(asset_type: Column) -> Column:
    """Check whether the asset type contains "trailer", ignoring case. A null type counts as a trailer."""
    return asset_type.isNull() | lower(asset_type).contains("trailer")


def inbound_flag(status: Column, visit_reason: Column, is_empty: Column) -> Column:
    """Return 1 if a trailer has an inbound appointment and is neither outbound nor empty, otherwise 0."""
    is_inbound = (
        status.isin(*INBOUND_STATUSES)
        & ~equals_ignore_case(visit_reason, "outbound")
        & ~equals_ignore_case(is_empty, "true")
    )
    return when(is_inbound, 1).otherwise(0)
