"""Upserts as pure functions of existing and incoming rows. Keys must not be null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    col,
    collect_list,
    expr,
    inline,
    lit,
    map_contains_key,
    map_entries,
    map_from_arrays,
    max_by,
    size,
    struct,
    transform,
    transform_values,
    when,
    zip_with,
)

from lotledger.functions.columns import let, quoted, string_array_literal
from lotledger.operators.dedupe import last_per_key

# A versioned row has a sortable VERSION. COLUMN_VERSIONS holds per-column overrides: the version
# a value came from if it differs from the row's, or null if the column has not been supplied yet.
# COLUMN_VERSIONS is optional for rows that supply every column.
VERSION = "_version"
COLUMN_VERSIONS = "_column_versions"


def mark_unsupplied_columns(rows: DataFrame, column_names: Column) -> DataFrame:
    """Mark the columns in the `column_names` array as unsupplied by giving them a null version."""
    null_version = lit(None).cast(rows.schema[VERSION].dataType)
    overrides = map_from_arrays(
        column_names, array_repeat(null_version, size(column_names))
    )
    return rows.withColumn(COLUMN_VERSIONS, overrides)


def ensure_column_versions(rows: DataFrame) -> DataFrame:
    """Add an empty `COLUMN_VERSIONS` map to versioned rows if the column is missing."""
    if COLUMN_VERSIONS in rows.columns:
        return rows
    return mark_unsupplied_columns(rows, string_array_literal([]))


def drop_version_columns(rows: DataFrame) -> DataFrame:
    """Drop the version metadata columns."""
    return rows.drop(VERSION, COLUMN_VERSIONS)


def _merge_row_versions(
    candidates: Column, latest_row: Column, columns: Sequence[str]
) -> Column:
    """Return `latest_row` with each overridden column set to its latest value in `candidates`."""
    column_names = string_array_literal(columns)

    def get_latest_cell(name: Column, _: Column) -> Column:
        def get_versioned_cell(candidate: Column) -> Column:
            overrides = candidate[COLUMN_VERSIONS]
            column_version = when(map_contains_key(overrides, name), overrides[name])
            value = candidate["values"][array_position(column_names, name) - 1]
            return struct(
                column_version.otherwise(candidate[VERSION]).alias("version"),
                value.alias("value"),
            )

        return array_max(transform(candidates, get_versioned_cell))

    def build_merged_row(resolved_cells: Column) -> Column:
        def resolve_value(name: Column, row_value: Column) -> Column:
            return when(resolved_cells[name].isNull(), row_value).otherwise(
                resolved_cells[name]["value"]
            )

        return struct(
            zip_with(column_names, latest_row["values"], resolve_value).alias("values"),
            latest_row[VERSION].alias(VERSION),
            transform_values(resolved_cells, lambda _, cell: cell["version"]).alias(
                COLUMN_VERSIONS
            ),
        )

    resolved_cells = transform_values(latest_row[COLUMN_VERSIONS], get_latest_cell)
    return when(size(candidates) == 1, latest_row).otherwise(
        let(resolved_cells, build_merged_row)
    )


def latest_cells(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Last-write-wins upsert: keep each string column's latest supplied value per key, even null.

    The result is also versioned and can be merged again with more rows. The merge is idempotent
    and order-independent, so a late or replayed row never overwrites a newer value.
    """
    if COLUMN_VERSIONS not in rows.columns:
        return ensure_column_versions(last_per_key(rows, keys, [VERSION]))
    value_cols = [
        name for name in rows.columns if name not in (*keys, VERSION, COLUMN_VERSIONS)
    ]
    values_sql = ", ".join(map(quoted, value_cols))
    row_sql = f"struct(array({values_sql}) AS values, {VERSION}, {COLUMN_VERSIONS})"
    # Among rows that supply the same columns, only the latest matters. Pre-aggregating leaves one
    # candidate per key and column set, regardless of how many rows the key has.
    candidates_df = rows.groupBy(*keys, map_entries(COLUMN_VERSIONS)).agg(
        max_by(expr(row_sql), VERSION).alias("layer")
    )
    merged_row = _merge_row_versions(col("layers"), col("newest"), value_cols)
    return (
        candidates_df.groupBy(*keys)
        .agg(
            collect_list("layer").alias("layers"),
            max_by("layer", f"layer.{VERSION}").alias("newest"),
        )
        .select(*keys, inline(array(merged_row)))
        .selectExpr(
            *keys,
            *(
                f"get(values, {index}) AS {quoted(name)}"
                for index, name in enumerate(value_cols)
            ),
            VERSION,
            COLUMN_VERSIONS,
        )
    )


def upsert_coalesce(
    target: DataFrame, changes: DataFrame, key: str, insert_only: Sequence[str] = ()
) -> DataFrame:
    """Upsert one row per key, overwriting existing values only with non-null ones.

    Columns in `insert_only` are set only for new keys. Columns absent from `changes` are unchanged.
    """

    def build_merge_sql(name: str) -> str:
        old = f"old.{quoted(name)}"
        new = f"new.{quoted(name)}"
        if name not in changes.columns:
            return old
        if name in insert_only:
            return f"if(old.{quoted(key)} IS NULL, {new}, {old})"
        return f"coalesce({new}, {old})"

    join_condition = expr(f"old.{quoted(key)} = new.{quoted(key)}")
    joined_df = target.alias("old").join(
        changes.alias("new"), join_condition, "full_outer"
    )
    return joined_df.selectExpr(
        *(f"{build_merge_sql(name)} AS {quoted(name)}" for name in target.columns)
    )
