"""Writer for semicolon-delimited UTF-8 CSV files with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lotledger.functions.delimited import SEPARATOR

# Spark's defaults would trim cells, escape quotes with a backslash and write '' as two quotes.
_WRITE_OPTIONS = {
    "sep": SEPARATOR,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write one CSV file per partition to a new folder, preserving quotes, spaces and newlines."""
    rows.write.options(**_WRITE_OPTIONS).csv(folder)
