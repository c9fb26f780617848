"""Tests for CSV tables, file restoration, versioned tables and the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from foldwise.sources import filesystem
from foldwise.sources.csv_tables import drop_table, read_table, register_csv
from foldwise.sources.line_archive import restore_files
from foldwise.sources.quarantine import load_clean
from foldwise.sources.tables import VersionedTable, replace_table
from foldwise.sources.versions import VersionLog
from foldwise.workspace import (
    materialized_for_block,
    new_folder,
    shared_folder,
    stored_for_block,
)
from tests.support import assert_rows

SCHEMA = "a DOUBLE, b STRING, c DOUBLE"
LINES_SCHEMA = "file_id BIGINT, line_no BIGINT, line_text STRING"

# Synthetic test data with intentionally malformed and missing fields.
DIRTY_CSV = '1, a, 10\n2, ?, 20\n3, b, x\n4, c\n\n5,"x, y",6,surplus\n7,,8\n'


@pytest.fixture
def csv_folder(tmp_path):
    (tmp_path / "people.csv").write_text(DIRTY_CSV)
    return str(tmp_path)


def test_csv_is_read_without_cleaning(spark, csv_folder):
    register_csv(spark, "dirty", csv_folder, SCHEMA, header=True)
    assert_rows(
        read_table(spark, "dirty"),
        [(2.0, " ?", 20.0), (3.0, " b", None), (4.0, " c", None), (5.0, "x, y", 6.0)]
        + [(7.0, None, 8.0)],
    )


def test_csv_cleaning_is_opt_in(spark, csv_folder):
    register_csv(
        spark, "dirty", csv_folder, SCHEMA, header=False, trim=True, null_value="?"
    )
    values = [row.b for row in read_table(spark, "dirty").orderBy("a").collect()]
    assert values == ["a", None, "b", "c", "x, y", None]


def test_table_reads_new_files_after_refresh_or_reregistration(spark, csv_folder):
    register_csv(spark, "growing", csv_folder, SCHEMA, header=False)
    assert read_table(spark, "growing").count() == 6
    Path(csv_folder, "more.csv").write_text("8,d,8\n")
    assert read_table(spark, "growing", refresh=True).count() == 7
    Path(csv_folder, "most.csv").write_text("9,e,9\n")
    register_csv(spark, "growing", csv_folder, SCHEMA, header=False)
    assert read_table(spark, "growing").count() == 8


def test_drop_table_preserves_data_files(spark, csv_folder):
    register_csv(spark, "dropped", csv_folder, SCHEMA, header=True)
    drop_table(spark, "dropped")
    drop_table(spark, "dropped")
    assert not spark.catalog.tableExists("dropped")
    assert Path(csv_folder, "people.csv").read_text() == DIRTY_CSV


def test_register_csv_does_not_replace_managed_table(spark, csv_folder):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        register_csv(spark, "managed", csv_folder, SCHEMA, header=True)
    assert spark.table("managed").count() == 3


def test_restore_files_orders_by_line_number(frame, tmp_path):
    lines_df = frame(
        [(1, 30, 'z,"q"'), (1, -2, "head"), (1, 7, ""), (2, 1, "other")], LINES_SCHEMA
    )
    restore_files(lines_df, str(tmp_path / "csv"))
    restored_files = {
        path.name: path.read_text() for path in tmp_path.glob("csv/[!.]*")
    }
    assert restored_files == {"1.csv": 'head\n\nz,"q"\n', "2.csv": "other\n"}


def test_restore_files_does_not_split_large_file(spark, tmp_path, many_slices):
    lines_df = spark.range(50_000).selectExpr(
        "7L AS file_id", "id line_no", "string(id) line_text"
    )
    restore_files(lines_df, str(tmp_path))
    (restored_path,) = tmp_path.glob("[!.]*")
    assert restored_path.read_text().split() == list(map(str, range(50_000)))


def test_reads_very_wide_csv_row(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("1,a,2" + ",x" * 21_000)
    register_csv(spark, "wide", str(tmp_path), SCHEMA, header=False)
    assert_rows(read_table(spark, "wide"), [(1.0, "a", 2.0)])


def test_load_clean_quarantines_malformed_lines_and_overwrites_previous_load(
    frame, tmp_path
):
    load_clean(frame([(9, 1, "9,old,9")], LINES_SCHEMA), SCHEMA, str(tmp_path))
    lines_df = frame(
        [(1, 1, "1, ? ,2"), (1, 2, "a,b,c"), (1, 3, "1,x"), (1, 4, "1,x,NaN")],
        LINES_SCHEMA,
    )
    assert_rows(
        load_clean(lines_df, SCHEMA, str(tmp_path)).drop("file_id"),
        [
            (1, None, None, 1.0, None, 2.0, "accepted"),
            (3, "1,x", "field_count", None, None, None, "quarantined"),
            (4, "1,x,NaN", "bad_number", None, None, None, "quarantined"),
        ],
    )


@pytest.fixture(params=[(), ("v",)], ids=["plain", "hot keys"])
def table(spark, tmp_path, request):
    path = str(tmp_path / "a table")
    return VersionedTable(
        spark, path, "k INT, v STRING", key=["k"], spread_by=request.param
    )


def test_new_table_is_empty(table):
    assert table.read().columns == ["k", "v"] and table.read().isEmpty()


def test_upsert_replaces_all_rows_for_matching_keys(frame, table):
    table.replace(frame([(1, "a"), (1, "b"), (2, "c"), (3, "d")], table.schema))
    table.upsert(frame([(1, "e"), (2, "f"), (2, "g")], table.schema))
    assert_rows(table.read(), [(1, "e"), (2, "f"), (2, "g"), (3, "d")])
    version = table.upsert(frame([(2, "h"), (4, None)], table.schema))
    assert_rows(table.read(), [(1, "e"), (2, "h"), (3, "d"), (4, None)])
    assert_rows(
        table.read_groups(table.read_version(version).select("k")),
        [(2, "h"), (4, None)],
    )


def test_read_snapshot_is_isolated_from_replace(frame, table):
    table.replace(frame([(1, "old")], table.schema))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("k", col("k") + 1))
    assert_rows(snapshot_df, [(1, "old")])
    assert_rows(table.read(), [(2, "old")])


def test_failed_and_uncommitted_versions_are_ignored(frame, table):
    table.replace(frame([(1, "kept")], table.schema))
    with pytest.raises(Exception, match="broken"):
        table.upsert(table.read().withColumn("v", raise_error("broken").cast("string")))
    frame([(1, "half")], table.schema).write.parquet(
        f"{table.path}/version=0000000001-full-0"
    )
    assert_rows(table.read(), [(1, "kept")])
    assert len(table.log.live()) == 1


def test_compaction_limits_versions_read_and_deletes_only_own_versions(
    spark, frame, tmp_path
):
    other_writer_df = replace_table(frame([(0, -1)], "k INT, v INT"), str(tmp_path))
    table = VersionedTable(
        spark, str(tmp_path), "k INT, v INT", ["k"], max_versions=2, retention_seconds=0
    )
    for step in range(7):
        table.upsert(frame([(step % 4, step)], table.schema))
    assert_rows(table.read(), [(0, 4), (1, 5), (2, 6), (3, 3)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert len(list(tmp_path.glob("version=*"))) <= 6
    assert_rows(other_writer_df, [(0, -1)])


def test_small_upserts_do_not_rewrite_large_version(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "k BIGINT", ["k"], max_versions=2)
    large_version = table.replace(spark.range(50_000).toDF("k"))
    for key in range(-3, 2):
        table.upsert(frame([(key,)], table.schema))
    assert table.log.live()[0] == large_version.folder and len(table.log.live()) <= 3
    assert table.read().count() == 50_003


@pytest.mark.parametrize("rival", ["upsert", "replace"])
def test_compaction_preserves_concurrent_write(spark, frame, table, monkeypatch, rival):
    def stage_after_concurrent_write(rows):
        concurrent_writer = VersionedTable(spark, table.path, table.schema, table.key)
        getattr(concurrent_writer, rival)(frame([(1, "late"), (2, "b")], table.schema))
        return VersionedTable.stage(table, rows)

    for row in [(1, "a"), (2, "b")]:
        table.upsert(frame([row], table.schema))
    monkeypatch.setattr(table, "stage", stage_after_concurrent_write)
    table.compact()
    assert_rows(table.read(), [(1, "late"), (2, "b")])


def test_latest_commit_lookup_uses_few_filesystem_calls(spark, tmp_path, monkeypatch):
    for commit_number in range(1, 5_001):
        (commit_dir := tmp_path / "_commits" / f"{commit_number:010d}").mkdir(
            parents=True
        )
        (commit_dir / "versions").write_text(f"version={commit_number}")
    calls, exists = [], filesystem.exists
    monkeypatch.setattr(
        filesystem, "exists", lambda *args: calls.append(args) or exists(*args)
    )
    monkeypatch.delattr(filesystem, "list_names")
    assert VersionLog(spark, str(tmp_path)).live() == [f"{tmp_path}/version=5000"]
    assert len(calls) < 30


def test_only_first_writer_acquires_commit_number(spark, tmp_path):
    created = [
        filesystem.try_create_folder(spark, f"{tmp_path}/1", "file", text)
        for text in ("one", "two")
    ]
    assert created == [True, False] and (tmp_path / "1" / "file").read_text() == "one"
    assert not list(tmp_path.rglob("draft*"))


@pytest.mark.parametrize("for_block", [materialized_for_block, stored_for_block])
def test_intermediate_files_are_deleted_on_context_exit(spark, for_block):
    shared_dir = Path(shared_folder(spark))
    files_before = set(shared_dir.rglob("part-*"))
    with for_block(spark.range(10)) as df:
        assert df.count() == 10 and set(shared_dir.rglob("part-*")) - files_before
    assert set(shared_dir.rglob("part-*")) <= files_before


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    assert new_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert new_folder(spark, "x") != new_folder(spark, "x")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
