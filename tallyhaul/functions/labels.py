"""Business rules that map metrics to report labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, when

# Alert statuses, as printed in the reports.
SIGNIFICANTLY_MORE = "Significantly More"
SIGNIFICANTLY_LESS = "Significantly Less"
NO_SIGNIFICANT_DIFFERENCE = "No Significant Difference"
NO_P_VALUE = "No p-value"
NOT_ENOUGH_DATA = "Not Enough Data"

SIGNIFICANCE_LEVEL = 0.01

# Maps the tenure month in which an account enters a new tier to the flag set for that month.
TIER_ENTRY_FLAGS = {13: "New Tier 2 Status", 25: "New Tier 3 Status"}
NO_STATUS_CHANGE = "No Status Change"
NO_TIER = "No Tier Assigned"

UNASSIGNED = "Unassigned"


def alert_status(
    t: Column,
    p_value: Column,
    fallback_status: Column,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> Column:
    """Label a test of previous minus recent, using `fallback_status` if the p-value is null."""
    return (
        when(p_value.isNull(), fallback_status)
        .when(p_value >= alpha, NO_SIGNIFICANT_DIFFERENCE)
        .when(t < 0, SIGNIFICANTLY_MORE)
        .otherwise(SIGNIFICANTLY_LESS)
    )


def tenure_tier(active_months: Column) -> Column:
    """Map tenure to a tier. Null, NaN and fractional values between tiers map to `NO_TIER`."""
    return (
        when(active_months <= 12, "Tier 1")
        .when(active_months.between(13, 24), "Tier 2")
        .when((active_months >= 25) & ~isnan(active_months), "Tier 3")
        .otherwise(NO_TIER)
    )


def is_tier_entry(active_months: Column) -> Column:
    """Return true only for the first month of tier 2 or tier 3."""
    return active_months.isin(*TIER_ENTRY_FLAGS)


def tier_change_flag(active_months: Column) -> Column:
    """Return the flag for an account's first month in a new tier, otherwise `NO_STATUS_CHANGE`."""
    flags = [
        when(active_months == months, flag) for months, flag in TIER_ENTRY_FLAGS.items()
    ]
    return coalesce(*flags, lit(NO_STATUS_CHANGE))


def volume_class(
    count: Column, lower_threshold: Column, upper_threshold: Column
) -> Column:
    """Bucket shippers from 1 (largest) to 3 (smallest). Equal counts always share a class."""
    return (
        when(count >= upper_threshold, 1).when(count >= lower_threshold, 2).otherwise(3)
    )
