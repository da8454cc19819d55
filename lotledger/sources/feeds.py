"""Route, decode and validate supplier and product files stored in a binary column."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    exists,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from lotledger.functions.columns import (
    evaluate_once,
    first_match,
    let,
    recode,
    string_array_literal,
)
from lotledger.functions.delimited import get_data_records, get_header, split_records
from lotledger.functions.encodings import DECODERS, has_mojibake, strip_bom
from lotledger.functions.file_names import feed_kind
from lotledger.functions.text import clean_header, column_name
from lotledger.rules.catalogue import FEED_KEY, FEEDS, FeedSpec
from lotledger.sources.records import ACCEPTED, extract_named_columns


def get_feed_setting(kind: Column, getter: Callable[[FeedSpec], object]) -> Column:
    """Look up a setting of the feed named by `kind`."""
    return recode(kind, {feed.name: getter(feed) for feed in FEEDS})


def get_known_columns(kind: Column) -> Column:
    """Return the array of data column names for the feed named by `kind`."""
    return get_feed_setting(kind, lambda feed: string_array_literal(feed.columns))


def _parse_with_encoding(content: Column, kind: Column, encoding: Column) -> Column:
    """Parse a file into (encoding, header, records), or null if unreadable in this encoding."""
    num_columns = get_feed_setting(kind, lambda feed: feed.columns_read)
    rejects_mojibake = get_feed_setting(kind, lambda feed: feed.rejects_garbled_text)

    def has_mojibake_cell(cells: Column) -> Column:
        return has_mojibake(array_join(F.slice(cells, 1, num_columns), ""))

    def validate_records(records: Column) -> Column:
        header = get_header(records)
        data = get_data_records(records)
        is_valid = (size(header) >= num_columns) & ~(
            rejects_mojibake & exists(data, has_mojibake_cell)
        )
        fields = (
            encoding.alias("encoding"),
            header.alias("header"),
            data.alias("records"),
        )
        return when(is_valid, struct(*fields))

    text = recode(
        encoding, {name: decode(content) for name, decode in DECODERS.items()}
    )
    return let(split_records(text), validate_records)


def _parse_with_encoding_fallback(content: Column, kind: Column) -> Column:
    """Try the feed's encodings in order, stopping at the first that parses successfully."""
    encodings = get_feed_setting(
        kind, lambda feed: string_array_literal(feed.encodings)
    )
    null_result = lit(None).cast(
        "struct<encoding: string, header: array<string>, records: array<array<string>>>"
    )
    return aggregate(
        encodings,
        null_result,
        lambda acc, encoding: coalesce(
            acc, _parse_with_encoding(content, kind, encoding)
        ),
    )


def inspect_feed_files(files: DataFrame) -> DataFrame:
    """Route, decode and validate each landing file independently, so a bad file blocks no others.

    Adds `kind`, `encoding`, `verdict` and the `clean_names` of all headers. Accepted files get the
    `columns` read from them, their data `records` and a `record_count`; only rejected files keep
    their `content`. If the input already has a `kind` column, routing by file name is skipped.
    """
    kind = col("kind")
    columns = col("columns")
    content = col("content")
    selected_headers = F.slice(
        "clean_names", 1, get_feed_setting(kind, lambda feed: feed.columns_read)
    )
    all_known_and_unique = size(
        array_intersect(columns, get_known_columns(kind))
    ) == size(columns)
    rejection_rules = [
        (kind.isNull(), "unknown_kind"),
        (isnull("_reading"), "unreadable"),
        (~all_known_and_unique | ~array_contains(columns, FEED_KEY), "bad_header"),
    ]
    is_accepted = col("verdict") == ACCEPTED
    parsed = _parse_with_encoding_fallback(strip_bom(content), kind)
    return (
        files.withColumn(
            "kind", kind if "kind" in files.columns else feed_kind(col("file_name"))
        )
        .withColumn("_reading", evaluate_once(parsed))
        .withColumn("clean_names", transform("_reading.header", clean_header))
        .withColumn("columns", evaluate_once(transform(selected_headers, column_name)))
        .withColumn("verdict", first_match(rejection_rules, ACCEPTED))
        .withColumns(
            {
                "encoding": col("_reading.encoding"),
                "records": when(is_accepted, col("_reading.records")),
                "record_count": when(is_accepted, size("_reading.records")).cast(
                    "bigint"
                ),
                "content": when(~is_accepted, content),
            }
        )
        .drop("_reading")
    )


def get_rejected_feed_files(inspected_files: DataFrame) -> DataFrame:
    """Return the files that failed validation, with their raw content and rejection `reason`."""
    rejected_files = inspected_files.filter(col("verdict") != ACCEPTED)
    return rejected_files.selectExpr(
        "file_name", "modified_at", "kind", "verdict AS reason", "content"
    )


def feed_rows(
    inspected_files: DataFrame, feed: FeedSpec, *passthrough_cols: str
) -> DataFrame:
    """Return the data records of one feed's accepted files, mapping cells to columns by header.

    Rows also have `source_file`, `record_no`, their file's `passthrough_cols`, and `unsupplied`,
    which lists the feed columns missing from the file. Those columns are null.
    """
    accepted_files = inspected_files.filter(
        (col("kind") == feed.name) & (col("verdict") == ACCEPTED)
    )
    return extract_named_columns(
        accepted_files,
        header="columns",
        wanted={name: name for name in feed.columns},
        kept=[
            col("file_name").alias("source_file"),
            array_except(string_array_literal(feed.columns), "columns").alias(
                "unsupplied"
            ),
            *passthrough_cols,
        ],
    ).drop("cells")
