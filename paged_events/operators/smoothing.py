"""Exponential moving averages (EMA), computed as weighted sums to avoid row-by-row iteration.

The average is initialized to the value at step 1. Each later step moves it toward that step's value
by ``SMOOTHING_FACTOR`` times the difference. In closed form, each value is multiplied by its weight
and by ``DECAY`` raised to its age in steps.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from paged_events.functions.expressions import floor_div

SMOOTHING_FACTOR = 0.2
DECAY = 1 - SMOOTHING_FACTOR

_EPSILON = 1e-9
# A value decays by a factor of 1e250 over this many steps, so the rescaling factor still fits in a double.
_STEPS_PER_BLOCK = int(-250 / math.log10(DECAY))


def with_moving_average(
    df: DataFrame, keys: Sequence[str], step_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the EMA at each row as ``output_col``. Steps are 1-based per key, and missing steps have the value 0.

    Each series is split into blocks of steps to bound the window partition size. Each block is
    seeded with the final average of the previous block.
    """
    offset = col(step_col) % _STEPS_PER_BLOCK
    block_key = [*keys, "_stretch"]
    terms = df.withColumns(
        {
            "_stretch": floor_div(col(step_col), _STEPS_PER_BLOCK),
            "_term": apply_decay(_weighted(col(value_col), col(step_col)), -offset),
        }
    )
    initial_averages = terms.groupBy(
        *keys, (col("_stretch") + 1).alias("_stretch")
    ).agg(apply_decay(F.sum("_term"), lit(_STEPS_PER_BLOCK)).alias("_opening"))
    window = (
        Window.partitionBy(*block_key)
        .orderBy(step_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    average = apply_decay(
        coalesce("_opening", lit(0.0)) + F.sum("_term").over(window), offset
    )
    return terms.join(initial_averages, block_key, "left").select(
        *df.columns, average.alias(output_col)
    )


def final_average(value: Column, step: Column, last_step: Column) -> Column:
    """Aggregate the group's values into their contribution to the EMA at ``last_step``."""
    return F.sum(apply_decay(_weighted(value, step), last_step - step))


def apply_decay(average: Column, steps: Column) -> Column:
    """Decay an average by the given number of steps."""
    return average * F.pow(lit(DECAY), steps)


def zero_if_negligible(average: Column) -> Column:
    """Replace an average within ``_EPSILON`` of zero with 0."""
    return when(F.abs(average) <= _EPSILON, 0.0).otherwise(average)


def _weighted(value: Column, step: Column) -> Column:
    return value * when(step == 1, 1.0).otherwise(SMOOTHING_FACTOR)
