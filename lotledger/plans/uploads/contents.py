"""Validation, cell extraction and column profiling for uploaded files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    inline,
    isnotnull,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lotledger.functions.columns import first_match, recode
from lotledger.functions.links import ARROW
from lotledger.rules import uploads as rules
from lotledger.sinks.versions import AppendTable, generate_label
from lotledger.sources.records import explode_records
from lotledger.sources.uploads import (
    get_accepted_uploads,
    inspect_uploads,
    get_rejected_uploads,
)
from lotledger.workspace import materialize

REJECTS_SCHEMA = (
    "upload_id bigint, file_name string, report_kind string, uploaded_at timestamp, "
    "reason string, content binary"
)


def screen_uploads(uploads: DataFrame, rejects_folder: str) -> DataFrame:
    """Return each upload's validation result, appending rejects and their reasons to a table."""
    inspected = materialize(inspect_uploads(uploads).drop("header", "records"))
    rejects_table = AppendTable(uploads.sparkSession, rejects_folder, REJECTS_SCHEMA)
    rejects_table.commit(get_rejected_uploads(inspected), generate_label())
    return inspected.select("upload_id", "file_name", "verdict", "record_count")


def explode_cells(uploads: DataFrame) -> DataFrame:
    """Return one row per non-null data cell of the accepted uploads, with its position and header."""
    records = explode_records(
        get_accepted_uploads(inspect_uploads(uploads)), ["upload_id", "header"]
    )
    return (
        records.select("*", posexplode("cells").alias("place", "cell"))
        .filter(isnotnull("cell"))
        .withColumns(
            {"column_no": col("place") + 1, "column_name": get("header", "place")}
        )
        .select("upload_id", "record_no", "column_no", "column_name", "cell")
    )


def classify_column_role(header: Column) -> Column:
    """Classify a column as 'message', 'helper', 'component', 'relationship' or 'record'."""
    roles = [
        (header == rules.MESSAGE_HEADER, "message"),
        (header.isin(*rules.HELPER_HEADERS), "helper"),
        (header.startswith(rules.COMPONENT_PREFIX), "component"),
        (header.contains(ARROW), "relationship"),
    ]
    return first_match(roles, "record")


def triage_name(header: Column) -> Column:
    """Return a populated column's name in the triage report, or null if the report excludes it."""
    is_excluded = header.isin(rules.MESSAGE_HEADER, *rules.HELPER_HEADERS)
    return when(~is_excluded, recode(header, rules.PARENT_HEADERS, header))


def profile_columns(uploads: DataFrame) -> DataFrame:
    """Profile each column of each accepted upload. The counts are computed without a shuffle."""

    def build_profile(header: Column, index: Column) -> Column:
        non_null_count = size(
            F.filter("records", lambda cells: get(cells, index).isNotNull())
        )
        return struct(index + 1, header, non_null_count.cast("bigint"))

    profiles = inline(transform("header", build_profile))
    column_name = col("column_name")
    filled_cells = col("filled_cells")
    return (
        get_accepted_uploads(inspect_uploads(uploads))
        .select("upload_id", profiles.alias("column_no", "column_name", "filled_cells"))
        .select(
            "upload_id",
            "column_no",
            column_name,
            classify_column_role(column_name).alias("family"),
            filled_cells,
            when(filled_cells > 0, triage_name(column_name)).alias("triage_name"),
        )
    )
