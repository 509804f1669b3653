import random

import pytest
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from paged_events.operators import ordered
from paged_events.operators.ranges import (
    join_as_of,
    sum_within_ranges,
    flatten_overlapping_ranges,
)
from paged_events.operators.smoothing import with_moving_average
from paged_events.session import GROUP_ROWS_SETTING
from tests.helpers import at, make_df, session_settings, collect_tuples

RANGES_SCHEMA = "key int, range_id int, start_ms bigint, end_ms bigint"
POINTS_SCHEMA = "key int, timestamp_ms bigint"


@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_python_reference(spark, any_size, descending):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", str(row_id)]),
            at(rng.randrange(3) / 1e6),
            rng.choice("aZ"),
            row_id,
            value,
        )
        for row_id, value in enumerate(
            rng.choices([None, *range(-9, 9)], [90, *[1] * 18], k=600)
        )
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group = sorted((row for row in rows if row[0] == key), reverse=descending)
        group_values = [row[-1] for row in group if row[-1] is not None]
        for index, (*_, row_id, current_value) in enumerate(group):
            preceding_values = [row[-1] for row in group[:index] if row[-1] is not None]
            running_values = preceding_values + [current_value] * (
                current_value is not None
            )
            sums = [
                sum(values) if values else None
                for values in (running_values, group_values)
            ]
            last_values = [
                values[-1] if values else None
                for values in (running_values, preceding_values)
            ]
            expected.append(
                (
                    row_id,
                    index + 1,
                    *sums,
                    *last_values,
                    min(running_values, default=None),
                    max(preceding_values, default=None),
                )
            )

    value = col("value")
    aggregates = {
        "place": ordered.row_no(),
        "sum": ordered.running_sum(value),
        "total": ordered.group_sum(value),
        "latest": ordered.forward_fill(value),
        "previous": ordered.previous_non_null(value),
        "least": ordered.running_min(value),
        "greatest": ordered.max_before(value),
    }
    input_df = make_df(
        spark, "key string, time timestamp, name string, no int, value int", rows
    )
    result_df = ordered.with_running_aggregates(
        input_df, ["key"], ["time", "name", "no"], descending=descending, **aggregates
    )
    assert collect_tuples(result_df, "no", *aggregates) == sorted(expected)


def test_skewed_group_with_tied_sort_keys_is_split_across_partitions(spark):
    input_df = spark.range(60_000).select(
        greatest("id", lit(50_000)).alias("key"), (col("id") * 0).alias("tie")
    )
    with session_settings(
        spark,
        {
            GROUP_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        result_df = ordered.with_running_aggregates(
            input_df, ["key"], ["tie"], no=ordered.row_no()
        )
        result_rows = collect_tuples(
            result_df.select("key", "no", spark_partition_id().alias("task"))
        )
    hot_key_rows = [
        (row_number, partition_id)
        for key, row_number, partition_id in result_rows
        if key == 50_000
    ]
    assert [row_number for row_number, _ in hot_key_rows] == list(range(1, 50_002))
    assert len({partition_id for _, partition_id in hot_key_rows}) >= 5


def test_running_aggregates_handle_thousands_of_partition_boundaries(spark):
    input_df = spark.range(40_000).withColumn("key", col("id") % 2)
    with session_settings(
        spark, {GROUP_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "5000"}
    ):
        result_df = ordered.with_running_aggregates(
            input_df, ["key"], ["id"], no=ordered.row_no()
        )
        assert result_df.where("no = id div 2 + 1").count() == 40_000


@pytest.mark.parametrize(
    "steps",
    [range(1, 9000), [3, 4, 90, 2570, 2579, 2580, 2590, 9000]],
    ids=["dense", "gaps"],
)
def test_moving_average_matches_ewma_recurrence(spark, steps):
    rng = random.Random(4)
    values = {step: rng.uniform(-1e6, 1e7) for step in steps}
    expected, average = {}, values.get(1, 0.0)
    for step in range(1, max(steps) + 1):
        average += 0.2 * (values.get(step, 0.0) - average)
        expected[step] = average
    series_df = make_df(
        spark,
        "key int, step bigint, value double",
        [(1, *entry) for entry in values.items()],
    )
    actual = dict(
        collect_tuples(
            with_moving_average(series_df, ["key"], "step", "value", "average"),
            "step",
            "average",
        )
    )
    assert actual == pytest.approx({step: expected[step] for step in steps}, rel=1e-10)


def test_as_of_join_includes_exact_matches_in_both_directions(spark, any_size):
    points_df = make_df(
        spark, POINTS_SCHEMA, [(1, 4), (1, 5), (1, 6), (1, 6), (1, 9), (2, 6)]
    )
    lookup_df = make_df(
        spark, f"{POINTS_SCHEMA}, name string", [(1, 5, "five"), (1, 8, "eight")]
    )
    for forward, expected in [
        (False, [None, "five", "five", "five", "eight", None]),
        (True, ["five", "five", "eight", "eight", None, None]),
    ]:
        joined_df = join_as_of(
            points_df, lookup_df, ["key"], "timestamp_ms", forward=forward
        )
        assert [name for *_, name in collect_tuples(joined_df)] == expected


def test_overlapping_range_operators_match_brute_force(spark, any_size):
    rng = random.Random(5)
    starts = rng.choices(range(300), k=70)
    ranges = [
        (rng.choice([1, 1, 2]), range_id, start, start + rng.choice([1, 3, 40]))
        for range_id, start in enumerate(starts)
    ]
    points = [(key, ms) for key in (1, 2, 3) for ms in range(-1, 345)]
    range_ids_by_point = {
        point: [
            range_id
            for key, range_id, start, end in ranges
            if key == point[0] and start <= point[1] < end
        ]
        for point in points
    }

    boundaries_df = flatten_overlapping_ranges(
        make_df(spark, RANGES_SCHEMA, ranges), ["key"], col("range_id")
    )
    joined_df = join_as_of(
        make_df(spark, POINTS_SCHEMA, points), boundaries_df, ["key"], "timestamp_ms"
    )
    assert collect_tuples(joined_df) == [
        (*point, max(range_ids_by_point[point], default=None)) for point in points
    ]

    ranges += [(1, 100, 50, 50), (1, 101, 60, 20)]
    counts_df = sum_within_ranges(
        make_df(spark, RANGES_SCHEMA, ranges),
        make_df(spark, POINTS_SCHEMA, points * 2),
        ["key"],
        held=lit(1),
    )
    assert collect_tuples(counts_df, "range_id", "held") == [
        (range_id, 2 * max(0, end - start)) for _, range_id, start, end in ranges
    ]
