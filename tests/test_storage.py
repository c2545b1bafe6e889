from types import SimpleNamespace

import pytest

from tallywright.operators.versions import get_latest_by_cursor
from tallywright.session import (
    settings,
    get_shared_dir,
    create_small_df,
    resolve_store_dir,
)
from tallywright.sources import files
from tallywright.sources.folder import TableFolder
from tallywright.sources.journal import KEYS_PER_RANGE, JournalStore
from tests.running import rows


def test_uncommitted_writes_are_not_visible_to_other_readers(spark, store):
    journal = JournalStore(spark, store, "j")
    journal.append("a", spark.range(1))
    journal.commit(step=1)
    journal.append("a", spark.range(1, 2))
    journal.replace("b", spark.range(5))
    journal.flush()
    assert rows(journal.read("a")) == [(0,), (1,)]

    reopened = JournalStore(spark, store, "j")
    assert rows(reopened.read("a")) == [(0,)]
    assert not reopened.holds("b")
    assert reopened.progress == {"step": 1}


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    journal = JournalStore(spark, store, "j")
    journal.replace("a", spark.range(3))
    journal.commit()
    journal.replace("a", journal.read("a").where("id > 1"))
    journal.commit()
    assert rows(spark.read.parquet(*JournalStore(spark, store, "j").folders("a"))) == [
        (2,)
    ]


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("tallywright.sources.journal.MAX_APPENDED_FOLDERS", 4)
    journal = JournalStore(spark, store, "j")
    for n in range(9):
        journal.append("a", spark.range(n, n + 1))
        journal.commit()
    assert len(journal.folders("a")) <= 4
    assert rows(journal.read("a")) == [(n,) for n in range(9)]


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    first_writer = JournalStore(spark, store, "j")
    second_writer = JournalStore(spark, store, "j")
    first_writer.commit(writer=1)
    with pytest.raises(FileExistsError):
        second_writer.commit(writer=2)
    assert JournalStore(spark, store, "j").progress == {"writer": 1}


@pytest.mark.parametrize(
    ("key_type", "quiet", "busy"),
    [("long", 1, KEYS_PER_RANGE + 1), ("string", "a", "b")],
)
def test_upsert_rewrites_only_affected_key_ranges(spark, store, key_type, quiet, busy):
    journal = JournalStore(spark, store, "j")

    def upsert(*changes) -> set[str]:
        updates_df = create_small_df(spark, changes, f"key {key_type}, version int")
        journal.upsert(
            "t",
            updates_df,
            "key",
            lambda merged_df: get_latest_by_cursor(merged_df, "key", "version"),
        )
        journal.commit()
        return set(journal.folders("t"))

    folders_before = upsert((quiet, 1), (busy, 1))
    folders_after = upsert((busy, 2))
    assert (
        len(folders_before) == len(folders_after) == 2
        and len(folders_before & folders_after) == 1
    )
    assert rows(journal.read("t")) == [(quiet, 1), (busy, 2)]


def test_sequential_ids_compress_to_under_one_byte_each(spark, store):
    ids_df = spark.range(100_000, numPartitions=1)
    journal = JournalStore(spark, store, "j")
    folder = TableFolder(spark, store, "layer")
    journal.upsert("ranged", ids_df, "id", lambda merged_df: merged_df)
    journal.append("appended", ids_df)
    journal.commit()
    for stored_df in (
        journal.read("ranged"),
        journal.read("appended"),
        folder.replace("t", ids_df),
    ):
        assert rows(stored_df, "count(*)", "sum(id)") == [
            (100_000, sum(range(100_000)))
        ]
    assert files.size(spark, store) < 100_000


def test_table_overwrite_is_independent_of_session_config(spark, store):
    folder = TableFolder(spark, store, "layer")
    conf_overrides = {
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    }
    with settings(spark, conf_overrides):
        folder.replace(
            "t", spark.range(3).selectExpr("id", "id AS part"), partition_by="part"
        )
        replaced_df = folder.replace(
            "t", spark.range(1).selectExpr("id", "id AS part"), partition_by="part"
        )
    assert folder.holds("t") and rows(replaced_df) == [(0, 0)]


def test_append_does_not_commit_temporary_files_from_failed_write(spark, store):
    folder = TableFolder(spark, store, "layer")
    schema = folder.replace("t", spark.range(1)).schema
    spark.range(100, 101).write.parquet(
        f"{folder.path('t')}/_temporary/0/task_202601010000_0001_m_000000"
    )
    folder.append("t", spark.range(1, 2))
    assert rows(folder.read("t", schema)) == [(0,), (1,)]


def test_default_store_dir_is_unique_and_in_shared_storage(spark):
    first_dir = resolve_store_dir(spark)
    second_dir = resolve_store_dir(spark)
    assert first_dir != second_dir
    assert first_dir.startswith(get_shared_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
