"""Physical plan properties that don't affect results but matter for performance on large inputs."""

import gzip
import re
import shutil

import pytest
from pyspark.sql.functions import greatest, lit

from paged_events.jobs.event_table import insert_events, save_id_filter
from paged_events.jobs.ingest import resume_runs
from paged_events.operators.dedup import find_new_events
from paged_events.operators.keyed import join_summary
from paged_events.queries import catalog, pages
from paged_events.reports.payloads import count_paths, profile_schema
from paged_events.schemas import CHECKPOINTS, EVENTS, RUNS
from paged_events.session import BROADCAST_BYTES_SETTING
from paged_events.sources.landed_events import read_events
from paged_events.sources.page_files import read_page_files
from paged_events.sources.tables import Tables
from tests.helpers import (
    T0,
    checkpoint,
    make_event,
    make_df,
    make_page,
    make_run,
    session_settings,
    collect_tuples,
    write_table,
)

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def moved_columns(spark, monkeypatch, capsys) -> list[set[str]]:
    """Record the columns of each shuffle in every DataFrame written or checkpointed during the test."""
    shuffled_columns = []
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    original_checkpoint = df_class.checkpoint

    def record_shuffles(df):
        df.explain("formatted")
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        shuffled_columns.extend(
            set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs
        )
        return df

    monkeypatch.setattr(
        df_class, "write", property(lambda df: original_write(record_shuffles(df)))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: original_checkpoint(record_shuffles(df))
    )
    return shuffled_columns


@pytest.mark.parametrize(
    "query",
    [
        pages.normalize_pages,
        pages.normalize_timestamps,
        pages.page_events,
        pages.page_stats,
    ],
)
def test_page_is_parsed_once_in_jvm(spark, sample_folder, plan_of, query):
    plan = plan_of(query(spark, sample_folder))
    assert sorted(re.findall(r"parseJson\(concat\(\[, (\w+)", plan)) == [
        "_tamed",
        "body",
    ]
    # A CASE guards the Python UDF's input: it receives the body only if the condition holds, otherwise null.
    assert plan.count("ArrowEvalPython") == 1
    assert set(re.findall(r"beyond_the_parser\((\w+)", plan)) == {"CASE"}


def test_typical_payloads_are_profiled_without_python_udfs(
    spark, sample_folder, plan_of
):
    events = Tables(spark, sample_folder).events
    assert not re.search(
        "Python|Arrow", plan_of(count_paths(events)) + plan_of(profile_schema(events))
    )


def test_unused_item_fields_are_pruned(spark, sample_folder, plan_of):
    texts_marker = "ArrayType(StringType,true)"
    timestamps_marker = "StructField(timestamp"
    actual = [
        (timestamps_marker in plan, texts_marker in plan)
        for query in (pages.normalize_pages, pages.page_stats, pages.page_events)
        for plan in [plan_of(query(spark, sample_folder))]
    ]
    assert actual == [(False, False), (True, False), (True, True)]


def test_time_range_read_and_resume_prune_run_partitions(spark, store, tmp_path):
    for run_id, content in [
        (1, gzip.compress(make_page(0, {"a": 5})["body"].encode())),
        (2, b"made up: no gzip file"),
    ]:
        chunk_dir = tmp_path / f"files/feed_id=7/run_id={run_id}/chunk_no=0"
        chunk_dir.mkdir(parents=True)
        (chunk_dir / "0.json.gz").write_bytes(content)
    files = read_page_files(spark, f"{tmp_path}/files")
    runs = make_df(
        spark, RUNS, [make_run(1), make_run(2, min_timestamp_ms=0, max_timestamp_ms=9)]
    )
    assert collect_tuples(read_events(files, runs, since=T0), "event_id") == [("a",)]
    with store.transaction() as transaction:
        transaction.append(
            CHECKPOINTS,
            make_df(spark, CHECKPOINTS, [checkpoint(run_id=2, status="completed")]),
        )
    assert collect_tuples(resume_runs(store, files, runs), "event_id") == [("a",)]


@pytest.mark.parametrize(
    "name",
    ["ingest_incremental", "ingest_resume", "first_arrival_dedup", "read_time_range"],
)
def test_shuffles_payloads_once_and_never_bodies(
    spark, sample_folder, as_if_huge, moved_columns, name
):
    catalog()[name](spark, sample_folder).write.format("noop").mode("append").save()
    assert not any("body" in columns for columns in moved_columns)
    assert (
        sum(bool(columns & {"payload", "item_texts"}) for columns in moved_columns) == 1
    )


def test_insert_shuffles_batch_but_not_id_index(
    spark, store, as_if_huge, moved_columns
):
    with store.transaction() as transaction:
        transaction.append(
            EVENTS,
            make_df(spark, EVENTS, [make_event(str(i)) for i in range(0, 2000, 2)]),
        )
    save_id_filter(store)
    # Delete the event table's files to prove that the insert doesn't read them.
    shutil.rmtree(transaction.commit.folders_of(EVENTS)[0].removeprefix("file:"))
    moved_columns.clear()
    with store.transaction() as transaction:
        inserted = insert_events(
            transaction,
            make_df(spark, EVENTS, [make_event(str(i)) for i in range(10, 70)]),
            ["feed_id"],
        )
    assert collect_tuples(inserted, "event_id") == [(str(i),) for i in range(11, 70, 2)]
    assert moved_columns and not any(
        columns & {"ids", "bits"} for columns in moved_columns
    )


@pytest.mark.parametrize(
    ("limit", "broadcasts", "shuffles"),
    [("10000", 2, 1), ("1000", 1, 3), ("10", 0, 2)],
    ids=["ids", "filter", "none"],
)
def test_broadcast_strategy_depends_on_batch_size(
    spark, tmp_path, plan_of, limit, broadcasts, shuffles
):
    write_table(tmp_path, EVENTS, [make_event(str(i)) for i in range(0, 2000, 2)])
    batch = make_df(spark, EVENTS, [make_event(str(i)) for i in range(10, 70)])
    with session_settings(
        spark, {**NO_AUTOMATIC_BROADCAST, BROADCAST_BYTES_SETTING: limit}
    ):
        new_events = find_new_events(
            batch, Tables(spark, tmp_path).events, ["ingested_at"]
        )
        plan = plan_of(new_events)
        assert collect_tuples(new_events, "event_id") == [
            (str(i),) for i in range(11, 70, 2)
        ]
    assert (
        plan.count("BroadcastExchange"),
        plan.count("Exchange hashpartitioning"),
    ) == (broadcasts, shuffles)
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<event_id:string>"]


def test_join_summary_splits_skewed_partition(spark, plan_of):
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(100_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(99_000))
    )
    with session_settings(spark, {**NO_AUTOMATIC_BROADCAST, **skew_settings}):
        joined = join_summary(df, df.groupBy("key").count(), ["key"])
        assert joined.toArrow().num_rows == 100_000
        assert "skew=true" in plan_of(joined)
