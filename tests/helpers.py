"""Test helpers for building inputs and reading outputs."""

import csv
import os
import re
import zipfile
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotledger.named_queries import named_queries
from lotledger.plans.equivalent_sql import build_equivalent_sql

# Simulate large-input query plans by disabling auto-broadcast joins and partition coalescing.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stop(Exception):
    """Simulates a job being killed."""


def utc_timestamp(day: int, hours: float = 0) -> datetime:
    """Return a UTC timestamp `hours` after the start of the given day in January 2024."""
    return datetime(2024, 1, day, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_df(spark, schema: str, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df) -> list[tuple]:
    return [tuple(row.values()) for row in collect_dicts(df)]


def to_multiset(rows) -> Counter:
    """Convert a DataFrame, tuples or dicts to a multiset for order-insensitive comparison."""
    rows = collect_dicts(rows) if hasattr(rows, "toArrow") else rows
    values = (row.values() if isinstance(row, dict) else row for row in rows)
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in values
    )


def evaluate(spark, column_fn, schema: str, inputs) -> list:
    """Evaluate a column function on each input, given as a value or a tuple of arguments."""
    df = make_df(
        spark, schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    return [
        value
        for (value,) in df.select(column_fn(*(df[c] for c in df.columns))).collect()
    ]


def read_parquet_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, name: str) -> pa.Table:
    """Run a named query's equivalent SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(build_equivalent_sql(name)).to_arrow_table()


def run_queries(spark, data_dir: str, names) -> dict[str, Future]:
    """Run named queries concurrently, which is much faster than sequentially on small tables."""

    def run_query(name: str) -> pa.Table:
        return named_queries()[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def to_local_path(folder: str) -> Path:
    return Path(str(folder).removeprefix("file:"))


def write_landing_file(path: Path, content: bytes, modified_at: datetime) -> None:
    """Write a file with the given modification time, creating parent folders as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified_at.timestamp(),) * 2)


def csv_records(path) -> list[list[str]]:
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file, delimiter=";"))


def read_csv_parts(folder) -> tuple[list[str], list[dict]]:
    """Return the header and rows from a folder of CSV part files, in part order."""
    parts = [csv_records(path) for path in sorted(to_local_path(folder).glob("*.csv"))]
    header = parts[0][0]
    assert all(part[0] == header for part in parts)
    return header, [dict(zip(header, record)) for part in parts for record in part[1:]]


@contextmanager
def settings(spark, values: dict):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(table, after_write: bool = False):
    """Patch `table.commit` to raise `Stop`, either before or after the write."""
    original_commit = table.commit

    def failing_commit(df, label):
        if after_write:
            original_commit(df, label)
        raise Stop

    table.commit = failing_commit
    try:
        yield
    finally:
        del table.commit


def read_workbook_sheets(path) -> dict[str, dict]:
    """Map each .xlsx sheet name to its `rows` (padded to the header width) and `drop_downs`."""

    def parse_column_index(cell_ref: str) -> int:
        letters = reversed(cell_ref.rstrip("0123456789"))
        return (
            sum((ord(letter) - 64) * 26**power for power, letter in enumerate(letters))
            - 1
        )

    def get_text(element) -> str:
        escaped = "".join(element.itertext())
        return re.sub(
            "_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), escaped
        )

    with zipfile.ZipFile(path) as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    sheets = {}
    for sheet in parts["xl/workbook.xml"].iterfind(".//{*}sheet"):
        part = parts[f"xl/worksheets/sheet{sheet.get('sheetId')}.xml"]
        rows = part.findall(".//{*}row")
        assert [int(row.get("r")) for row in rows] == list(range(1, len(rows) + 1))
        cells = [
            {parse_column_index(cell.get("r")): get_text(cell) for cell in row}
            for row in rows
        ]
        width = max(cells[0], default=-1) + 1
        sheets[sheet.get("name")] = {
            "rows": [[row.get(index, "") for index in range(width)] for row in cells],
            "drop_downs": {
                v.get("sqref"): get_text(v)
                for v in part.iterfind(".//{*}dataValidation")
            },
        }
    return sheets
