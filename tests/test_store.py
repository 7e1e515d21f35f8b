import shutil
from types import SimpleNamespace

import pytest

from chainframe import Store
from chainframe.scratch import materialize, scratch_scope, get_shared_folder
from chainframe.sources import filesystem
from chainframe.sources import store as store_module
from chainframe.sources.ledger_store import attach_ledger, create_ledger
from chainframe.sources.merged_table import MergedTable
from chainframe.sources.store import ConcurrentCommitError
from chainframe.sources.tables import read_ledger
from chainframe.sources.text_files import read_csv, write_csv
from tests.comparison import collect_sorted_rows


def read_ids(snapshot, table="numbers"):
    return [row_id for (row_id,) in collect_sorted_rows(snapshot.table(table))]


def test_writes_are_isolated_until_committed_atomically(spark, store):
    pending = store.begin()
    pending.append_all({"numbers": spark.range(2), "others": spark.range(1)})
    assert read_ids(pending) == [0, 1]
    with pytest.raises(LookupError):
        store.latest().table("numbers")
    pending.commit()
    assert (read_ids(store.latest()), read_ids(store.latest(), "others")) == (
        [0, 1],
        [0],
    )


def test_overwrite_keeps_old_snapshot_readable_and_lists_its_folder_as_unused(
    spark, store
):
    old_snapshot = store.write("numbers", spark.range(2))
    store.write("numbers", old_snapshot.table("numbers").selectExpr("id + 5 AS id"))
    assert (read_ids(old_snapshot), read_ids(store.latest())) == ([0, 1], [5, 6])
    assert store.unused_folders() == old_snapshot.locations("numbers")


def test_conflicting_commit_fails_without_changing_table(spark, store):
    stale_commit = store.begin()
    stale_commit.append("numbers", spark.range(9))
    store.write("numbers", spark.range(1))
    with pytest.raises(ConcurrentCommitError):
        stale_commit.commit()
    assert read_ids(store.latest()) == [0]


def test_latest_version_is_resolved_after_each_commit(store):
    for version in range(19):
        assert store.latest().version == version
        store.begin().commit()


def test_small_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_SMALL_PARTS", 3)
    for row_id in range(7):
        pending = store.begin()
        pending.append("numbers", spark.range(row_id, row_id + 1))
        assert len(pending.commit().locations("numbers")) <= 3
    assert read_ids(store.latest()) == list(range(7))


def test_removing_matching_file_preserves_other_files(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a store"))
    original_files = (
        store.write("numbers", spark.range(9, numPartitions=3))
        .table("numbers")
        .inputFiles()
    )
    pending = store.begin()
    assert pending.take_out_files("numbers", lambda df: df.filter("id > 99")) is None
    removed_df = pending.take_out_files("numbers", lambda df: df.filter("id = 4"))
    pending.append("numbers", removed_df.filter("id <> 4"))
    pending.commit()
    assert read_ids(store.latest()) == [0, 1, 2, 3, 5, 6, 7, 8]
    assert (
        len(set(original_files) & set(store.latest().table("numbers").inputFiles()))
        == 2
    )
    assert store.unused_folders() == []


def test_copied_store_reads_its_own_files(spark, store, tmp_path):
    store.write("numbers", spark.range(2))
    copied_snapshot = Store(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "a copy")
    ).latest()
    assert read_ids(copied_snapshot) == [0, 1]
    assert all(
        "/a copy/" in location for location in copied_snapshot.locations("numbers")
    )


def test_recreating_ledger_drops_tables_and_progress_but_preserves_attached_data(
    spark, store, messy_dir
):
    attach_ledger(store, messy_dir)
    pending = store.begin()
    pending.append("quarantine", spark.range(1))
    pending.progress["next_height"] = 9
    pending.commit()
    assert read_ledger(spark, store.location).blocks.count() > 0

    snapshot = create_ledger(store)
    assert sorted(snapshot.tables) == ["blocks", "inputs", "outputs", "transactions"]
    assert "next_height" not in snapshot.progress
    assert read_ledger(spark, store.location).blocks.count() == 0
    assert read_ledger(spark, messy_dir).blocks.count() > 0


def test_merged_table_is_compacted_only_after_change_threshold(spark, store):
    table = MergedTable.of_aggregates("sums", "id", total="sum")
    folder_counts = []
    for num_keys in (20_000, 1, 2, 20_000, 1):
        pending = store.begin()
        table.merge(pending, spark.range(num_keys).selectExpr("id", "1L AS total"))
        snapshot = pending.commit()
        folder_counts.append(len(snapshot.locations("sums")))
        assert collect_sorted_rows(table.read(snapshot).filter("id = 0")) == [
            (0, len(folder_counts))
        ]
    assert folder_counts == [1, 2, 3, 4, 1]


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic edge-case strings that commonly break CSV parsers.
    tokens = [
        "",
        " ",
        '"',
        ",",
        "\n",
        "\r",
        "\\",
        "\\N",
        "#",
        "\t",
        "\0",
        "😀",
        "null",
        "\N{BOM}",
    ]
    values = [
        None,
        *(a + b + c for a in tokens for b in tokens for c in tokens),
        "x" * 2_000_000,
    ]
    rows = [(row_id, value, value) for row_id, value in enumerate(values)]
    schema = "id bigint, middle string, last string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "csv"))
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "csv"), schema)) == rows
    for file in (tmp_path / "csv").glob("*.csv"):
        assert file.read_bytes().startswith(b"id,middle,last\n")


def test_scratch_scope_deletes_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        inner_files = materialize(spark.range(1)).inputFiles()
    assert not any(filesystem.exists(spark, file) for file in inner_files)
    assert outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
