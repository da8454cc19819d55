"""Parse and serialize semicolon-delimited text stored in a column.

Spark's CSV reader requires one schema for all files and tolerates unclosed quotes. Uploads and
feed files each have their own header and are validated individually, so they are parsed with
these expressions instead.

Lines end in LF or CRLF. A cell that starts with '"' is quoted and may contain ';', line breaks and
doubled quotes. Empty lines are skipped, and empty cells are parsed as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    exists,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from lotledger.functions.columns import let

SEPARATOR = ";"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))(?:[^;\r\n]++|\r(?!\n))*+'
_LINE_END = r"\r?\n"

# An unclosed quote consumes the rest of the text and leaves the capture group empty.
_NEXT_RECORD = (
    rf"\G(?:{_LINE_END})*+(?!\z)(?:({_CELL}(?:;{_CELL})*+)(?:{_LINE_END}|\z)|(?s:.++))"
)
_NEXT_CELL = rf"\G({_CELL});"


def _unquote(cell: Column) -> Column:
    quoted_pattern = rf'\A"({_QUOTED_CONTENT})"'
    unescaped = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_replace(cell, quoted_pattern, ""))
    return when(cell.startswith('"'), unquoted).otherwise(cell)


def _split_cells(record: Column) -> Column:
    raw_cells = regexp_extract_all(concat(record, lit(SEPARATOR)), lit(_NEXT_CELL))
    cells = when(record.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(record, SEPARATOR)
    )
    return when(record != "", transform(cells, lambda cell: when(cell != "", cell)))


def _null_if_malformed(records: Column) -> Column:
    num_columns = size(get(records, 0))
    is_malformed = exists(
        records, lambda cells: cells.isNull() | (size(cells) > num_columns)
    )
    return when(~is_malformed, records)


def split_records(text: Column) -> Column:
    """Parse a file's text into an array of records, header first, each an array of cells.

    Return null if the file has an unclosed quote or a record with more cells than the header.
    """
    records = transform(regexp_extract_all(text, lit(_NEXT_RECORD)), _split_cells)
    return let(records, _null_if_malformed)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return line.rlike(rf'\A(?:{_CELL};)*+"{_QUOTED_CONTENT}\z')


def get_header(records: Column) -> Column:
    """Return the header from the output of `split_records`, or null if there are no records."""
    return get(records, 0)


def get_data_records(records: Column) -> Column:
    """Return the output of `split_records` without the header."""
    return F.filter(records, lambda _, index: index > 0)


def _quote(cell: Column) -> Column:
    escaped = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(cell.rlike(r'[;"\r\n]'), escaped).otherwise(cell)


def render_record(cells: Column) -> Column:
    """Serialize an array of cells as an LF-terminated record that `split_records` can parse."""
    line = array_join(transform(cells, _quote), SEPARATOR, "")
    # Quote a single empty cell, otherwise the record would be skipped as an empty line.
    is_single_empty_cell = (size(cells) == 1) & (array_join(cells, "") == "")
    return concat(when(is_single_empty_cell, '""').otherwise(line), lit("\n"))
