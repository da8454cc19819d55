"""Write spreadsheets (.xlsx) with a frozen header row, text cells and drop-down lists.

A workbook is a ZIP archive of XML parts (ECMA-376). Spark renders the rows as XML and the tasks
compress them as a stream, so no workbook is ever held in memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    format_string,
    greatest,
    lit,
    map_from_arrays,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from lotledger.sinks.files import write_zip_files

# A sheet is limited to 1,048,576 rows, including the header.
MAX_SHEET_ROWS = 1_048_575

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMAS_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_SCHEMAS_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_SCHEMAS_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Style 1 is text, which preserves leading zeros in user input. Style 2 is bold text.
_TEXT_STYLE, _HEADER_STYLE = 1, 2
_STYLES_XML = (
    f'<styleSheet xmlns="{_MAIN_NAMESPACE}">'
    '<fonts count="2"><font><sz val="11"/></font><font><b/><sz val="11"/></font></fonts>'
    '<fills count="2"><fill><patternFill patternType="none"/></fill>'
    '<fill><patternFill patternType="gray125"/></fill></fills>'
    '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
    '<cellXfs count="3"><xf/><xf numFmtId="49" applyNumberFormat="1"/>'
    '<xf numFmtId="49" fontId="1" applyNumberFormat="1" applyFont="1"/></cellXfs></styleSheet>'
)
_SHEET_START_XML = (
    f'{_XML_DECLARATION}<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetViews><sheetView workbookViewId="0">'
    '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/>'
    "</sheetView></sheetViews>"
    f'<cols><col min="1" max="%d" width="24" style="{_TEXT_STYLE}" customWidth="1"/></cols>'
    "<sheetData>"
)
_DROPDOWN_XML_TEMPLATE = (
    '<dataValidation type="list" allowBlank="1" showErrorMessage="1"'
    f' sqref="%1$s2:%1$s{MAX_SHEET_ROWS + 1}"><formula1>%2$s</formula1></dataValidation>'
)

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]"
_NEEDS_ESCAPING_PATTERN = rf"[&<>\r_{_ILLEGAL_XML_CHARS}]"


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NAMESPACE}/{kind}" Target="{target}"/>'
        for number, (kind, target) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_SCHEMAS_BASE_URL}/package/2006/relationships">{entries}</Relationships>'


def _build_static_parts(sheet_names: Sequence[str]) -> dict[str, str]:
    """Build the XML parts shared by every workbook with these sheets, keyed by archive path."""
    numbered_sheets = list(enumerate(sheet_names, 1))
    parts = [
        ("worksheet", f"worksheets/sheet{number}.xml") for number, _ in numbered_sheets
    ]
    parts.append(("styles", "styles.xml"))
    overrides_xml = "".join(
        f'<Override PartName="/xl/{target}" ContentType="{_CONTENT_TYPE_PREFIX}.{kind}+xml"/>'
        for kind, target in [("sheet.main", "workbook.xml"), *parts]
    )
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
        for number, name in numbered_sheets
    )
    return {
        "[Content_Types].xml": (
            f'<Types xmlns="{_SCHEMAS_BASE_URL}/package/2006/content-types"><Default Extension="rels"'
            f' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides_xml}'
            "</Types>"
        ),
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
            f"<bookViews><workbookView/></bookViews><sheets>{sheets_xml}</sheets></workbook>"
        ),
    }


def column_letters(column_no: Column) -> Column:
    """Convert a 1-based column number to letters: 'A' to 'Z', then 'AA', up to three letters."""
    min_column_by_weight = {26 * 26: 703, 26: 27, 1: 1}
    letters = (
        when(
            column_no >= min_column,
            char(ord("A") + floor((column_no - min_column) / weight) % 26),
        )
        for weight, min_column in min_column_by_weight.items()
    )
    return concat_ws("", *letters)


def _escape_xml(text: Column) -> Column:
    """Escape XML markup, and encode characters that are illegal in XML as `_xHHHH_`."""

    def escape_illegal_char(acc: Column, character: Column) -> Column:
        return replace(acc, character, format_string("_x%04X_", F.ascii(character)))

    escaped = regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    escaped = aggregate(
        regexp_extract_all(text, lit(_ILLEGAL_XML_CHARS), 0),
        escaped,
        escape_illegal_char,
    )
    return when(text.rlike(_NEEDS_ESCAPING_PATTERN), escaped).otherwise(text)


def _build_row_xml(cells_col: str, row_no: Column, style: int) -> Column:
    row_ref = row_no.cast("string")

    def build_cell_xml(cell: Column, index: Column) -> Column:
        text_start = lit(f'" s="{style}" t="inlineStr"><is><t xml:space="preserve">')
        cell_start = concat(lit('<c r="'), column_letters(index + 1), row_ref)
        xml = concat(cell_start, text_start, _escape_xml(cell), lit("</t></is></c>"))
        return when(cell != "", xml)

    cells_xml = array_join(transform(cells_col, build_cell_xml), "")
    return concat(lit('<row r="'), row_ref, lit('">'), cells_xml, lit("</row>"))


def _build_sheet_end_xml(drop_downs: Column) -> Column:
    def build_validation_xml(drop_down: Column) -> Column:
        letters = column_letters(drop_down["column_no"])
        return format_string(
            _DROPDOWN_XML_TEMPLATE, letters, _escape_xml(drop_down["source"])
        )

    entries = array_join(transform(drop_downs, build_validation_xml), "")
    validations = concat(lit("<dataValidations>"), entries, lit("</dataValidations>"))
    optional_validations = when(size(drop_downs) > 0, validations)
    return concat_ws("", lit("</sheetData>"), optional_validations, lit("</worksheet>"))


def write_workbooks(
    sheets: DataFrame, rows: DataFrame, sheet_names: Sequence[str], folder: str
) -> DataFrame:
    """Write one workbook per `path` under `folder`, and return each `path` and its `size_bytes`.

    `sheets` has one row per `path` and 1-based `sheet_no`, with a `header` array. It may also have
    `drop_downs`, an array of (column_no, source) where the source is a cell range.
    `rows` has `path`, `sheet_no`, `position` (1 to `MAX_SHEET_ROWS`) and `cells`.
    """

    def build_sheet_chunks(
        df: DataFrame, position: Column, content: Column
    ) -> DataFrame:
        member = format_string("xl/worksheets/sheet%d.xml", "sheet_no")
        return df.select("path", position, member, content)

    parts = _build_static_parts(sheet_names)
    xml_by_part = map_from_arrays(
        lit([*parts]), lit([_XML_DECLARATION + xml for xml in parts.values()])
    )
    start_xml = concat(
        format_string(_SHEET_START_XML, greatest(size("header"), lit(1))),
        _build_row_xml("header", lit(1), _HEADER_STYLE),
    )
    null_drop_downs = lit(None).cast("array<struct<column_no: int, source: string>>")
    end_xml = _build_sheet_end_xml(
        col("drop_downs") if "drop_downs" in sheets.columns else null_drop_downs
    )
    row_limit_error = raise_error(
        f"a sheet holds at most {MAX_SHEET_ROWS} rows below its header"
    )
    position = when(col("position") > MAX_SHEET_ROWS, row_limit_error).otherwise(
        col("position")
    )
    chunks = (
        sheets.filter("sheet_no = 1")
        .select("path", lit(0), explode(xml_by_part))
        .toDF("path", "position", "member", "content")
        .union(build_sheet_chunks(sheets, lit(0), start_xml))
        .union(
            build_sheet_chunks(
                rows, position, _build_row_xml("cells", position + 1, _TEXT_STYLE)
            )
        )
        .union(build_sheet_chunks(sheets, lit(MAX_SHEET_ROWS + 1), end_xml))
    )
    return write_zip_files(chunks, folder)
