"""Export requests per supplier and category as semicolon-delimited CSV files or workbooks.

Regardless of size, each request is a folder `suppliers/<supplier>/<category>_<digest>/` of numbered
part files, written by separate tasks. The digest is computed from the exact supplier name, so
suppliers that map to the same folder never share a request. Each run publishes a complete new
version of the output folder, replacing the previous export.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lotledger.functions.columns import let, string_array_literal
from lotledger.functions.delimited import render_record
from lotledger.functions.file_names import name_digest, part_name, path_segment
from lotledger.plans.suppliers.requests import (
    MAPPED_COLUMNS,
    REQUEST,
    in_parts,
    request_rows,
    requested_products,
)
from lotledger.plans.suppliers.templates import (
    get_effective_value_lists,
    flatten_value_lists,
    get_template_headers,
)
from lotledger.rules.templates import GENERATED_HEADERS, MAPPED_HEADERS
from lotledger.sinks.csv import write_csv
from lotledger.sinks.files import require_reachable, write_named_files
from lotledger.sinks.versions import Report, VersionedFolder, generate_label
from lotledger.sinks.workbooks import column_letters, write_workbooks
from lotledger.workspace import materialize, run_concurrently

ROWS_PER_PART = 100_000
SHEET_NAMES = ("Request", "Lists")


def _build_requests(
    master: DataFrame, spec: DataFrame, extension: str, rows_per_part: int
) -> DataFrame:
    request_folder = concat_ws("_", "category", name_digest("nom_fournisseur"))
    segments = (
        path_segment("nom_fournisseur"),
        request_folder,
        part_name("part", extension),
    )
    with_parts = in_parts(requested_products(master, spec), rows_per_part)
    return request_rows(with_parts, concat_ws("/", lit("suppliers"), *segments))


def _apply_template_layout(requests: DataFrame, spec: DataFrame) -> DataFrame:
    """Return each request row's file position and its `cells` aligned to the template's `headers`.

    Cells are left empty for headers the export does not populate and for repeats of a header.
    """
    populated_headers = string_array_literal([*MAPPED_HEADERS, *GENERATED_HEADERS])
    columns = (*MAPPED_COLUMNS, *GENERATED_HEADERS.values())
    values = array(*(col(name).cast("string") for name in columns))

    def get_source_index(header: Column, index: Column) -> Column:
        is_first = array_position("headers", header) == index + 1
        return when(is_first, array_position(populated_headers, header).cast("int") - 1)

    templates = get_template_headers(spec).withColumn(
        "sources", transform("headers", get_source_index)
    )
    cells = let(values, lambda row: transform("sources", lambda index: get(row, index)))
    return requests.join(broadcast(templates), "category").select(
        *REQUEST, "part", "path", "position", "headers", cells.alias("cells")
    )


def run_request_export(
    master: DataFrame,
    spec: DataFrame,
    output_folder: str,
    label: str | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> Report:
    """Write the requests as semicolon-delimited files, plus the templates' `value_lists` folder."""
    spark = master.sparkSession
    _, requests = run_concurrently(
        spark,
        partial(require_reachable, spark, output_folder),
        partial(_build_requests, master, spec, ".csv", rows_per_part),
    )
    header = when(col("position") == 1, render_record(col("headers")))
    content = concat_ws("", header, render_record(col("cells")))
    lines = _apply_template_layout(requests, spec).withColumn("content", content)
    with VersionedFolder(spark, output_folder).new_version(
        label or generate_label()
    ) as folder:
        run_concurrently(
            spark,
            partial(write_named_files, lines, folder),
            partial(write_csv, flatten_value_lists(spec), f"{folder}/value_lists"),
        )
    return Report(folder, requests.drop("part", "path", "position"))


def _collect_lists_by_category(spec: DataFrame) -> DataFrame:
    """Return one row per template with `lists` of (column_no, field_name, allowed) in column order."""
    column_no = (
        array_position("headers", col("field_name")).cast("int").alias("column_no")
    )
    entry = when(isnotnull("field_name"), struct(column_no, "field_name", "allowed"))
    return (
        get_template_headers(spec)
        .join(get_effective_value_lists(spec), "category", "left")
        .groupBy("category")
        .agg(sort_array(collect_list(entry)).alias("lists"))
    )


def _build_dropdown(value_list: Column, index: Column) -> Column:
    """Build a dropdown that references a range on the second sheet, so values can contain commas."""
    range_format = f"{SHEET_NAMES[1]}!$%1$s$2:$%1$s$%2$d"
    source = format_string(
        range_format, column_letters(index + 1), size(value_list["allowed"]) + 1
    )
    return struct(value_list["column_no"].alias("column_no"), source.alias("source"))


def _build_sheets(files: DataFrame) -> DataFrame:
    """Define two sheets per file: the request with its dropdowns, and the lists they reference."""
    dropdowns = transform("lists", _build_dropdown)
    request_sheets = files.select("path", lit(1), "headers", dropdowns)
    list_sheets = files.select("path", lit(2), "lists.field_name", lit(None))
    return request_sheets.union(list_sheets).toDF(
        "path", "sheet_no", "header", "drop_downs"
    )


def _build_sheet_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Build the rows of both sheets. The second sheet has one column per value list."""
    positions = explode(sequence(lit(1), array_max(transform("lists.allowed", size))))
    values = transform(
        "lists.allowed", lambda allowed: get(allowed, col("position") - 1)
    )
    list_rows = files.withColumn("position", positions).select(
        "path", lit(2), "position", values
    )
    return rows.selectExpr("path", "1 AS sheet_no", "position", "cells").union(
        list_rows
    )


def run_workbook_export(
    master: DataFrame,
    spec: DataFrame,
    output_folder: str,
    rows_per_part: int = ROWS_PER_PART,
) -> Report:
    """Write the requests as workbooks with dropdowns. The report has one row per part file."""
    spark = master.sparkSession
    require_reachable(spark, output_folder)
    rows = _apply_template_layout(
        _build_requests(master, spec, ".xlsx", rows_per_part), spec
    )
    files = materialize(
        rows.groupBy(*REQUEST, "part", "path", "headers")
        .agg(count("*").alias("products"))
        .join(broadcast(_collect_lists_by_category(spec)), "category")
    )
    with VersionedFolder(spark, output_folder).new_version(generate_label()) as folder:
        written = write_workbooks(
            _build_sheets(files), _build_sheet_rows(files, rows), SHEET_NAMES, folder
        )
    manifest = files.select(
        *REQUEST, "part", "path", "products", size("lists").alias("drop_downs")
    )
    return Report(
        folder, manifest.join(written, "path").select(*manifest.columns, "size_bytes")
    )
