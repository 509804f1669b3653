import math
import random
from bisect import bisect_left, bisect_right
from itertools import groupby, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from paged_events.plans import balancing, checkpoints
from paged_events.plans.chunks import assign_to_chunks, plan_chunks
from paged_events.plans.settings import resolve_settings
from paged_events.queries.planning import approx_balanced_chunks
from paged_events.schemas import CHECKPOINTS, EVENTS, RUNS, WRITE_TASKS
from tests.helpers import (
    T0,
    checkpoint,
    make_df,
    make_run,
    read_table_rows,
    make_task,
    collect_tuples,
)

TIMESTAMPS_SCHEMA = "feed_id bigint, timestamp_ms bigint"


def make_run_with_range(run_id, min_ms, max_ms, partition_count):
    return make_run(
        run_id,
        feed_id=run_id,
        min_timestamp_ms=min_ms,
        max_timestamp_ms=max_ms,
        partition_count=partition_count,
    )


def test_resolve_settings_applies_defaults_limits_and_validation(spark):
    runs = [
        make_run(1, partition_count=None, min_timestamp_ms=None, max_timestamp_ms=None),
        make_run(2, run_mode="", partition_count=-2, batch_size=0),
        make_run(3, run_mode="Ingest", batch_size=9000, max_timestamp_ms=T0),
        make_run(4, run_mode="explore", batch_size=20, max_timestamp_ms=T0),
    ]
    resolved = resolve_settings(make_df(spark, RUNS, runs))
    assert collect_tuples(
        resolved,
        "run_id",
        "run_mode",
        "partition_count",
        "batch_size",
        "max_timestamp_ms",
        "error",
    ) == [
        (1, "ingest", 8, 5000, 1769900000000, None),
        (2, "ingest", 1, 1, T0 + 999, None),
        (3, "Ingest", 1, 5000, T0, "bad_mode"),
        (4, "explore", 1, 20, T0, "bad_range"),
    ]


def test_last_chunk_includes_max_timestamp(spark):
    chunks = plan_chunks(
        make_df(
            spark,
            RUNS,
            [make_run_with_range(1, 0, 3000, 3), make_run_with_range(2, 100, 200, 1)],
        )
    )
    expected = [(1, 0, 1000), (1, 1000, 2000), (1, 2000, 3001), (2, 100, 201)]
    assert collect_tuples(chunks, "run_id", "start_ms", "end_ms") == expected


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.integers(-(2**62), 2**61), st.integers(1, 2**62), st.integers(1, 50)
        ),
        min_size=20,
    )
)
def test_chunks_partition_range_and_are_assigned_their_boundary_timestamps(
    spark, ranges
):
    run_rows = [
        make_run_with_range(run_id, min_ms, min_ms + span, count)
        for run_id, (min_ms, span, count) in enumerate(ranges)
    ]
    runs = make_df(spark, RUNS, run_rows)
    chunks = collect_tuples(
        plan_chunks(runs), "run_id", "chunk_no", "start_ms", "end_ms"
    )
    for (min_ms, span, count), (_, rows) in zip(
        ranges, groupby(chunks, lambda row: row[0]), strict=True
    ):
        bounds = [row[2:] for row in rows]
        assert (len(bounds), bounds[0][0], bounds[-1][1]) == (
            count,
            min_ms,
            min_ms + span + 1,
        )
        assert all(
            start <= end == next_start
            for (start, end), (next_start, _) in pairwise(bounds)
        )

    expected = {
        (run_id, ms, chunk_no)
        for run_id, chunk_no, start, end in chunks
        if start < end
        for ms in (start, end - 1)
    }
    assigned = assign_to_chunks(
        make_df(spark, TIMESTAMPS_SCHEMA, [assignment[:2] for assignment in expected]),
        runs,
    )
    assert collect_tuples(assigned, "run_id", "timestamp_ms", "chunk_no") == sorted(
        expected
    )


def test_partition_count_change_resets_run_but_bounds_change_does_not(spark):
    runs = make_df(
        spark,
        RUNS,
        [
            make_run(1, partition_count=2),
            make_run(2, min_timestamp_ms=T0 + 5),
            make_run(3),
        ],
    )
    saved = make_df(
        spark,
        CHECKPOINTS,
        [checkpoint(run_id=run_id, fetched_count=9) for run_id in (1, 2, 99)],
    )
    assert collect_tuples(
        checkpoints.diff_checkpoints_against_plan(saved, runs),
        "run_id",
        "verdict",
        "will_reset",
    ) == [
        (1, "count_changed", True),
        (2, "bounds_changed", False),
        (3, "fresh", False),
    ]
    assert collect_tuples(
        checkpoints.reconcile_checkpoints(saved, runs),
        "run_id",
        "start_ms",
        "fetched_count",
        "origin",
    ) == [
        (1, T0, 0, "reset"),
        (1, T0 + 499, 0, "reset"),
        (2, T0, 9, "kept"),
        (3, T0, 0, "created"),
        (99, T0, 9, "kept"),
    ]


def test_checkpoint_update_writes_nulls_and_does_not_insert(spark):
    saved = make_df(
        spark,
        CHECKPOINTS,
        [checkpoint(next_cursor="saved", last_ts=T0, status="completed")],
    )
    updates = make_df(
        spark,
        WRITE_TASKS,
        [make_task(2, next_cursor=None), make_task(1), make_task(3, chunk_no=5)],
    )
    updated = checkpoints.get_updated_checkpoints(saved, updates)
    assert collect_tuples(
        updated, "chunk_no", "next_cursor", "last_ts", "status", "task_id"
    ) == [(0, None, None, "running", 2)]


def test_bisection_matches_recursive_reference_on_skewed_timestamps(spark, any_size):
    rng = random.Random(2)
    feeds = [
        sorted(
            rng.choice([0, 77, 2**40])
            + int(rng.random() ** 12 * 2 ** rng.randrange(45))
            for _ in range(size)
        )
        for size in [*range(1, 40), 500]
    ]

    def bisect_chunk(timestamps, start, end, depth):
        in_chunk = timestamps[
            bisect_left(timestamps, start) : bisect_left(timestamps, end)
        ]
        if (
            len(in_chunk) <= math.ceil(len(timestamps) / 8)
            or in_chunk[0] == in_chunk[-1]
        ):
            return [(start, end, depth, len(in_chunk))]
        midpoint = start + (end - start) // 2
        return bisect_chunk(timestamps, start, midpoint, depth + 1) + bisect_chunk(
            timestamps, midpoint, end, depth + 1
        )

    expected = []
    for feed_id, timestamps in enumerate(feeds):
        bounds = sorted(
            {
                math.floor(timestamps[0] + (timestamps[-1] - timestamps[0]) / 8 * i)
                for i in range(8)
            }
            | {timestamps[-1] + 1}
        )
        expected += [
            (feed_id, *chunk)
            for start, end in pairwise(bounds)
            for chunk in bisect_chunk(timestamps, start, end, 0)
        ]
    events = make_df(
        spark,
        TIMESTAMPS_SCHEMA,
        [
            (feed_id, ms)
            for feed_id, timestamps in enumerate(feeds)
            for ms in timestamps
        ],
    )
    assert collect_tuples(balancing.bisect_oversized_chunks(events)) == expected
    assert max(depth for *_, depth, _ in expected) > 35


def test_approx_chunk_boundaries_are_within_rank_error_tolerance(spark, folder):
    timestamps = sorted(row["timestamp_ms"] for row in read_table_rows(folder, EVENTS))
    boundaries = collect_tuples(approx_balanced_chunks(spark, folder))
    assert [(i, count) for i, _, count in boundaries] == [
        (i, len(timestamps)) for i in range(1, 64)
    ]
    for i, ms, count in boundaries:
        low_rank = bisect_left(timestamps, ms)
        high_rank = bisect_right(timestamps, ms)
        tolerance = count / 1000 + 1
        assert (
            low_rank < high_rank
            and low_rank - tolerance <= count * i / 64 <= high_rank + tolerance
        )
