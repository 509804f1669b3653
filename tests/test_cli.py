import json
from pathlib import Path

import pyarrow.parquet as pq

from paged_events.cli import main
from paged_events.queries import catalog
from paged_events.schemas import EVENTS, PAGES, RUNS, WRITE_TASKS
from paged_events.sources.fetching import Reply
from paged_events.sources.tables import Tables
from paged_events.storage.editions import current_version_path
from tests.helpers import (
    make_arrow_table,
    make_page,
    make_run,
    make_task,
    collect_tuples,
    write_table,
)


def test_sequential_commands_share_store_state(spark, tmp_path, capsys):
    write_table(tmp_path, RUNS, [make_run(), make_run(2, run_mode="typo")])
    write_table(tmp_path, PAGES, [make_page(0, {"a": 5, "": 4})])
    write_table(tmp_path, WRITE_TASKS, [make_task(1, ["a", "b"])])
    table_args = ["--tables", str(tmp_path)]
    output_args = ["--output", f"{tmp_path}/out"]

    assert main(["run", *table_args, *output_args]) == 1
    for command in (["load"], ["drain"], ["compact"], ["export-ids", *output_args]):
        assert main([*command, *table_args]) == 0
    assert capsys.readouterr().out.splitlines() == [
        "outcome complete: 1",
        "outcome rejected: 1",
        "events added: 0",
        "rejects quarantined: 1",
        "committed True: 1",
        "events added: 1",
        "events rewritten: 2",
        "ids exported: 2",
    ]
    assert collect_tuples(
        catalog()["reconcile_checkpoints"](spark, str(tmp_path)), "next_cursor"
    ) == [("after-1",)]


def test_fetch_appends_after_existing_pages(spark, tmp_path, monkeypatch):
    write_table(tmp_path, RUNS, [make_run()])
    write_table(tmp_path, PAGES, [make_page(0, {"a": 5}, "more")])
    last_page = Reply(200, make_page(1, {"b": 4})["body"])
    monkeypatch.setattr(
        "paged_events.cli.HttpGetter", lambda *_, **__: lambda _: last_page
    )
    assert (
        main(
            [
                "fetch",
                "--tables",
                str(tmp_path),
                "--url",
                "https://feeds.example/events",
            ]
        )
        == 0
    )
    assert collect_tuples(
        catalog()["page_events"](spark, str(tmp_path)), "page_seq", "event_id"
    ) == [(0, "a"), (1, "b")]


def test_add_run_then_fetch_produces_events_and_progress_snapshot(
    spark, tmp_path, monkeypatch
):
    table_args = ["--tables", str(tmp_path)]
    only_page = Reply(200, make_page(0, {"a": 5, "b": 4, "": 3})["body"])
    monkeypatch.setattr(
        "paged_events.cli.HttpGetter", lambda *_, **__: lambda _: only_page
    )
    assert (
        main(
            [
                "add-run",
                *table_args,
                "--run-id",
                "1",
                "--feed-id",
                "7",
                "--partition-count",
                "1",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "fetch",
                *table_args,
                "--url",
                "https://feeds.example/events",
                "--max-attempts",
                "2",
            ]
        )
        == 0
    )
    assert collect_tuples(Tables(spark, tmp_path).events, "event_id") == [
        ("a",),
        ("b",),
    ]
    snapshot_df = catalog()["progress_snapshot"](spark, str(tmp_path))
    assert collect_tuples(
        snapshot_df, "total_fetched", "total_inserted", "active_workers"
    ) == [(3, 2, 0)]


def test_load_page_files_then_reset_run_and_export_day(spark, tmp_path, capsys):
    write_table(tmp_path, RUNS, [make_run()])
    chunk_dir = tmp_path / "files/feed_id=7/run_id=1/chunk_no=0"
    table_args = ["--tables", str(tmp_path)]
    chunk_dir.mkdir(parents=True)
    (chunk_dir / "0.json").write_text(make_page(0, {"a": 5})["body"])
    assert main(["load", *table_args, "--page-files", f"{tmp_path}/files"]) == 0
    assert collect_tuples(Tables(spark, tmp_path).checkpoints, "status") == [
        ("completed",)
    ]
    assert main(["reset", *table_args, "--run-id", "1"]) == 0
    assert collect_tuples(Tables(spark, tmp_path).checkpoints, "status") == [
        ("running",)
    ]
    assert (
        main(["export-day", "2026-01-12", *table_args, "--output", f"{tmp_path}/day"])
        == 0
    )
    assert capsys.readouterr().out.splitlines()[-1] == "events exported: 1"


def test_add_run_rejects_duplicate_and_invalid_runs(spark, tmp_path):
    command = ["add-run", "--tables", str(tmp_path), "--feed-id", "7", "--run-id"]
    attempts = [["1", "--batch-size", "50"], ["1"], ["2", "--max-timestamp-ms", "5"]]
    assert [main([*command, *args]) for args in attempts] == [0, 1, 1]
    assert collect_tuples(
        Tables(spark, tmp_path).runs, "run_id", "batch_size", "partition_count"
    ) == [(1, 50, None)]


def test_stream_command_exits_after_processing_backlog(store, tmp_path):
    write_table(tmp_path, RUNS, [make_run()])
    (tmp_path / "raw_pages.parquet").mkdir()
    pq.write_table(
        make_arrow_table(PAGES, [make_page(0, {"a": 5})]),
        tmp_path / "raw_pages.parquet" / "0.parquet",
    )
    assert (
        main(["stream", "pages", "--tables", str(tmp_path), "--store", store.root.uri])
        == 0
    )
    assert collect_tuples(store.read(EVENTS), "event_id") == [("a",)]


def test_query_command_publishes_results(spark, tmp_path):
    write_table(tmp_path, RUNS, [make_run(run_mode="typo")])
    main(
        [
            "query",
            "validate_run_settings",
            "--tables",
            str(tmp_path),
            "--output",
            f"{tmp_path}/o",
            "--format",
            "json",
        ]
    )
    [part_file] = Path(current_version_path(spark, f"{tmp_path}/o")).glob("part-*")
    assert json.loads(part_file.read_text())["error"] == "bad_mode"


def test_list_command_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == catalog().keys() and "None" not in descriptions.values()
    )
