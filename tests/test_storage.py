import shutil
from types import SimpleNamespace

import pytest

from paged_events.schemas import CHECKPOINTS, EVENTS
from paged_events.sources.tables import Tables
from paged_events.storage.editions import current_version_path, next_version_path
from paged_events.storage.files import Location
from paged_events.storage.scratch import (
    IterationMaterializer,
    scratch_table,
    get_shared_folder,
)
from paged_events.storage.store import Store
from tests.helpers import checkpoint, make_event, make_df, collect_tuples, write_table


def test_multi_table_transaction_is_atomic(spark, store):
    def write_tables(transaction):
        transaction.append(EVENTS, make_df(spark, EVENTS, [make_event("a")]))
        transaction.replace(CHECKPOINTS, make_df(spark, CHECKPOINTS, [checkpoint()]))

    with pytest.raises(InterruptedError), store.transaction() as aborted:
        write_tables(aborted)
        assert (aborted.read(EVENTS).count(), store.read(EVENTS).count()) == (1, 0)
        raise InterruptedError
    assert store.read(EVENTS).isEmpty() and store.read(CHECKPOINTS).isEmpty()

    with store.transaction() as committed:
        write_tables(committed)
    assert (store.read(EVENTS).count(), store.read(CHECKPOINTS).count()) == (1, 1)
    assert store.unused_folders(EVENTS) == aborted.commit.folders[EVENTS.name]


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    with store.transaction() as transaction:
        transaction.append(EVENTS, make_df(spark, EVENTS, [make_event("a")]))
    copied_events = Store(
        spark, str(shutil.copytree(tmp_path / "store", tmp_path / "copy of it"))
    ).read(EVENTS)
    assert collect_tuples(copied_events, "event_id") == [("a",)]
    assert all("/copy%20of%20it/" in file for file in copied_events.inputFiles())


def test_concurrent_writer_that_commits_second_fails(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as slower:
        slower.append(EVENTS, make_df(spark, EVENTS, [make_event("slower")]))
        with store.transaction() as faster:
            faster.append(EVENTS, make_df(spark, EVENTS, [make_event("faster")]))
    assert collect_tuples(store.read(EVENTS), "event_id") == [("faster",)]


def test_last_commit_avoids_directory_listing_and_ignores_unrelated_files(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "_children")
    for commit_number in range(1, 12):
        with store.transaction():
            pass
        (tmp_path / "store/commits" / f"stray-{commit_number}").touch()
        assert Store(spark, store.root.uri).last_commit().number == commit_number


def test_materializer_deletes_previous_iteration_on_write(spark):
    materializer = IterationMaterializer()
    first_iteration = materializer.write(spark.range(3))
    file = Location(spark, first_iteration.inputFiles()[0])
    assert (
        materializer.write(first_iteration.where("id > 0")).count() == 2
        and not file.exists()
    )


def test_upserts_override_source_rows_without_modifying_source_files(spark, tmp_path):
    write_table(
        tmp_path,
        CHECKPOINTS,
        [checkpoint(chunk_no=chunk_no, next_cursor="given") for chunk_no in (0, 1)],
    )
    tables = Tables(spark, tmp_path)
    for cursor in ("first", None):
        store = tables.open_store(str(tmp_path / "store"), EVENTS, CHECKPOINTS)
        with store.transaction() as transaction:
            transaction.upsert(
                CHECKPOINTS,
                make_df(spark, CHECKPOINTS, [checkpoint(next_cursor=cursor)]),
            )
    assert collect_tuples(store.read(CHECKPOINTS), "chunk_no", "next_cursor") == [
        (0, None),
        (1, "given"),
    ]
    assert collect_tuples(tables.checkpoints, "next_cursor") == [("given",), ("given",)]


def test_repeated_upserts_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("paged_events.storage.store.MOST_REVISIONS", 3)
    for i in range(6):
        with store.transaction() as transaction:
            transaction.upsert(
                CHECKPOINTS,
                make_df(
                    spark, CHECKPOINTS, [checkpoint(chunk_no=i % 4, fetched_count=i)]
                ),
            )
        assert len(store.last_commit().folders_of(CHECKPOINTS)) <= 3
    assert collect_tuples(store.read(CHECKPOINTS), "chunk_no", "fetched_count") == [
        (0, 4),
        (1, 5),
        (2, 2),
        (3, 3),
    ]


def test_append_rejects_missing_column(spark, store):
    with pytest.raises(ValueError, match="payload"), store.transaction() as transaction:
        transaction.append(
            EVENTS, make_df(spark, EVENTS, [make_event("a")]).drop("payload")
        )


def test_incomplete_version_is_neither_current_nor_reused(spark, tmp_path):
    folder = str(tmp_path)
    assert current_version_path(spark, folder) is None
    spark.range(1).write.parquet(next_version_path(spark, folder))
    (tmp_path / "edition-000002").mkdir()
    assert current_version_path(spark, folder) == f"{folder}/edition-000001"
    assert next_version_path(spark, folder) == f"{folder}/edition-000003"


def test_scratch_table_uses_shared_folder_and_is_deleted_on_exit(spark):
    with scratch_table(spark.range(3)) as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.exists() and file.uri.startswith(
            Location(spark, get_shared_folder(spark)).uri
        )
    assert not file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
