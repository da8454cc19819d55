"""Test the sinks for versioned tables, semicolon-delimited CSV, named files and workbooks."""

from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from lotledger.operators.dedupe import last_per_key
from lotledger.sinks.buckets import BucketedTable
from lotledger.sinks.csv import write_csv
from lotledger.sinks.files import (
    UnreachableFolderError,
    require_reachable,
    write_named_files,
)
from lotledger.sinks.versions import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    VersionedFolder,
)
from lotledger.sinks.workbooks import column_letters, write_workbooks
from tests.helpers import (
    Stop,
    to_multiset,
    read_csv_parts,
    evaluate,
    make_df,
    settings,
    collect_tuples,
    read_workbook_sheets,
)

KEY_VALUE_SCHEMA = "key string, value int"
CHUNKS_SCHEMA = "path string, position int, content string"
SHEETS_SCHEMA = "path string, sheet_no int, header array<string>"
SHEET_ROWS_SCHEMA = "path string, sheet_no int, position int, cells array<string>"


def test_failed_write_keeps_previous_version_current(spark, tmp_path):
    table = SnapshotTable(
        spark,
        tmp_path,
        KEY_VALUE_SCHEMA,
        initial=make_df(spark, KEY_VALUE_SCHEMA, [("a", 0)]),
    )
    table.commit(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), "first")
    failing_df = table.read().withColumn("value", raise_error("disk full").cast("int"))
    with pytest.raises(Exception, match="disk full"):
        table.commit(failing_df, "next")
    assert collect_tuples(table.read()) == [("a", 1)]
    for _ in range(2):
        table.update("next", lambda df: df.withColumn("value", df.value + 1))
    assert [
        collect_tuples(table.read(before=label))
        for label in ("first", "next", "unused")
    ] == [
        [("a", 0)],
        [("a", 1)],
        [("a", 2)],
    ]
    assert table.commit(table.empty(), "cleared").count() == table.read().count() == 0


def test_partially_written_version_is_ignored(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    with pytest.raises(Stop), folder.new_version("run") as path:
        spark.range(1).write.parquet(f"{path}/part")
        raise Stop
    assert folder.current() is None
    with pytest.raises(ValueError, match="label"), folder.new_version("../elsewhere"):
        pass


def test_append_table_commit_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(
        spark,
        tmp_path,
        KEY_VALUE_SCHEMA,
        initial=make_df(spark, KEY_VALUE_SCHEMA, [("old", 0)]),
    )
    for label in ("a", "a", "b"):
        table.commit(make_df(spark, KEY_VALUE_SCHEMA, [("new", 1)]), label)
    reopened_table = AppendTable(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert to_multiset(reopened_table.read()) == to_multiset(
        [("old", 0), ("new", 1), ("new", 1)]
    )


def test_upsert_table_stores_deltas_and_compacts_periodically(spark, tmp_path):
    keep_max_per_key = partial(last_per_key, keys=["key"], order_by=["value"])
    table = UpsertTable(
        spark, tmp_path, KEY_VALUE_SCHEMA, keep_max_per_key, fold_every=2
    )
    expected = {}
    for value, key in enumerate("abacab"):
        table.commit(make_df(spark, KEY_VALUE_SCHEMA, [(key, value)]), f"batch-{value}")
        expected[key] = value
        assert to_multiset(table.read()) == to_multiset(expected.items())
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 2


def test_bucket_count_matches_shuffle_partitions(spark, tmp_path):
    rows = [(str(number), number) for number in range(50)]
    folder = tmp_path / "it's 100%"
    BucketedTable(spark, folder, KEY_VALUE_SCHEMA, "key").commit(
        make_df(spark, KEY_VALUE_SCHEMA, rows), "a"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        table = BucketedTable(spark, folder, KEY_VALUE_SCHEMA, "key")
        updated_df = table.update("b", lambda df: df)
    assert (
        to_multiset(updated_df) == to_multiset(rows)
        and len(updated_df.inputFiles()) == 3
    )
    assert spark.catalog.listTables() == []


def test_rejects_folder_accessible_only_to_spark(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mount.link./in", tmp_path.as_uri()
    )
    with pytest.raises(UnreachableFolderError, match="viewfs://mount/in/out"):
        require_reachable(spark, "viewfs://mount/in/out")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    cells = [
        " padded ",
        'say "a;b"',
        "two\nlines",
        "back\\slash",
        "007",
        "é工",
        "",
        None,
    ]
    write_csv(
        make_df(spark, "n int, `C.x` string", enumerate(cells)), str(tmp_path / "out")
    )
    header, rows = read_csv_parts(tmp_path / "out")
    assert header == ["n", "C.x"]
    assert [row["C.x"] for row in rows] == [cell or "" for cell in cells]


def test_named_files_handle_multiple_arrow_batches_and_retries(spark, tmp_path):
    paths = ["a b/100%.csv", "x.gz", "é"]
    chunks = [(path, n, f"{n}é,") for n in reversed(range(40)) for path in paths]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        chunks_df = make_df(spark, CHUNKS_SCHEMA, [*chunks, ("empty", 0, "")])
        write_named_files(chunks_df, str(tmp_path))
        manifest_df = write_named_files(chunks_df, str(tmp_path))
    content = "".join(f"{n}é," for n in range(40)).encode()
    assert [(tmp_path / path).read_bytes() for path in paths] == [content] * 3
    assert dict(collect_tuples(manifest_df)) == {
        **dict.fromkeys(paths, len(content)),
        "empty": 0,
    }
    assert sum(path.is_file() for path in tmp_path.rglob("*")) == 4


def test_named_files_reject_path_traversal(spark, tmp_path):
    chunks_df = make_df(spark, CHUNKS_SCHEMA, [("../out", 0, "x")])
    with pytest.raises(PySparkException, match="leads out"):
        write_named_files(chunks_df, str(tmp_path / "inside"))


def test_workbook_round_trip_preserves_values(spark, tmp_path):
    cells = [
        "<a> & b",
        " 007 ",
        "a\r\nb\tc",
        "bell\x07\x00",
        "_x0041_",
        "=1+1",
        None,
        "😀",
    ]
    header = [f"h{number}" for number in range(len(cells))]
    sheets_df = make_df(spark, SHEETS_SCHEMA, [("a.xlsx", 1, header)])
    rows_df = make_df(spark, SHEET_ROWS_SCHEMA, [("a.xlsx", 1, 1, cells)])
    write_workbooks(sheets_df, rows_df, ["R&D"], str(tmp_path))
    assert read_workbook_sheets(tmp_path / "a.xlsx") == {
        "R&D": {"rows": [header, [cell or "" for cell in cells]], "drop_downs": {}}
    }


def test_column_letters(spark):
    letters = {
        1: "A",
        26: "Z",
        27: "AA",
        52: "AZ",
        53: "BA",
        702: "ZZ",
        703: "AAA",
        16_384: "XFD",
    }
    assert evaluate(spark, column_letters, "number int", list(letters)) == list(
        letters.values()
    )
