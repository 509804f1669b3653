"""Progress metrics for a run, measured against its target event count."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit, when

# Used for runs that don't specify a target.
DEFAULT_TARGET_EVENTS = 3_000_000


def percent_done(inserted: Column, target: Column) -> Column:
    """Return the percentage of the target reached, which may exceed 100, or null if the target isn't positive."""
    expected = _or_default(target)
    return when(expected > 0, 100.0 * inserted / expected)


def eta_seconds(inserted: Column, target: Column, events_per_second: Column) -> Column:
    """Return the estimated seconds to reach the target at the given rate, or null if the rate isn't positive."""
    remaining = greatest(_or_default(target).cast("double") - inserted, lit(0.0))
    return when(events_per_second > 0, remaining / events_per_second)


def _or_default(target: Column) -> Column:
    return coalesce(target, lit(DEFAULT_TARGET_EVENTS))
