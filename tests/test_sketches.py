from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql.functions import col

from paged_events.jobs.event_table import save_id_filter, with_maybe_stored
from paged_events.queries.deliveries import (
    approx_distinct_events,
    approx_stored_id_filter,
)
from paged_events.queries.requests import approx_latency_percentiles
from paged_events.schemas import EVENTS, REQUESTS
from paged_events.storage.store import Store
from tests.helpers import (
    make_event,
    make_df,
    run_sql_definition,
    read_table_rows,
    collect_tuples,
)


def test_distinct_estimates_are_within_five_percent(spark, folder):
    ids_by_feed = defaultdict(list)
    for event in run_sql_definition(folder, "page_events"):
        ids_by_feed[event["feed_id"]].append(event["event_id"])
    estimates = collect_tuples(approx_distinct_events(spark, folder))
    assert [row[:2] for row in estimates] == sorted(
        (feed_id, len(event_ids)) for feed_id, event_ids in ids_by_feed.items()
    )
    for feed_id, _, estimate in estimates:
        exact = len(set(ids_by_feed[feed_id]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, folder):
    stored_ids = {row["event_id"] for row in read_table_rows(folder, EVENTS)}
    delivered_ids = {
        event["event_id"] for event in run_sql_definition(folder, "page_events")
    }
    actual = collect_tuples(approx_stored_id_filter(spark, folder))
    positive_ids = {event_id for event_id, maybe_stored in actual if maybe_stored}
    assert [event_id for event_id, _ in actual] == sorted(delivered_ids)
    assert positive_ids >= delivered_ids & stored_ids
    assert len(positive_ids - stored_ids) <= 0.02 * len(delivered_ids - stored_ids) + 5


def test_large_bloom_filter_uses_at_most_four_bytes_per_id(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        transaction.append(
            EVENTS, make_df(spark, EVENTS, [make_event(str(i)) for i in range(50_000)])
        )
    save_id_filter(store)
    flagged = with_maybe_stored(
        store, spark.range(150_000).select(col("id").cast("string").alias("event_id"))
    )
    assert 50_000 <= flagged.where("maybe_stored").count() <= 50_000 + 1500
    assert (
        sum(path.stat().st_size for path in (tmp_path / "id_filter").rglob("*.parquet"))
        <= 4 * 50_000
    )


def test_latency_percentiles_are_within_rank_error_tolerance(spark, folder):
    latencies = defaultdict(list)
    for row in {
        row["request_id"]: row for row in read_table_rows(folder, REQUESTS)
    }.values():
        if 200 <= row["http_status"] <= 299 and row["latency_ms"] is not None:
            latencies[row["feed_id"], row["endpoint"]].append(row["latency_ms"])
    actual = collect_tuples(approx_latency_percentiles(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*group, len(values)) for group, values in latencies.items()
    )
    for feed_id, endpoint, count, *percentiles in actual:
        values, tolerance = sorted(latencies[feed_id, endpoint]), 0.005 * count + 1
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            low_rank = bisect_left(values, value)
            high_rank = bisect_right(values, value)
            assert (
                low_rank < high_rank
                and low_rank - tolerance <= quantile * count <= high_rank + tolerance
            )
