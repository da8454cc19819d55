"""Naive, row-by-row Python reference implementations of the jobs that parse raw files."""

import codecs
import re
import unicodedata
from collections import Counter
from datetime import date

from lotledger.rules import catalogue, errors, lineage, uploads


def split_records(text: str) -> list[list[str | None]] | None:
    """Parse semicolon-delimited text into records, or return None if it is malformed."""
    records, cells, cell, state = [], [], "", "start"
    for token in [*re.findall(r"\r\n|.", text, re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return None
            state, cell = ("closed", cell) if token == '"' else (state, cell + token)
        elif token == '"' and state != "plain":
            state, cell = "quoted", cell + '"' * (state == "closed")
        elif token in (";", "\n", "\r\n", None):
            if token == ";" or cells or state != "start":
                cells.append(cell or None)
            if token != ";" and cells:
                records.append(cells)
                cells = []
            state, cell = "start", ""
        else:
            state, cell = "plain", cell + token
    return None if any(len(cells) > len(records[0]) for cells in records) else records


def _decode(content: bytes, encoding: str) -> str | None:
    try:
        return content.removeprefix(codecs.BOM_UTF8).decode(encoding)
    except UnicodeDecodeError:
        return None


def _records_to_dicts(header: list[str], records: list[list]) -> list[dict]:
    return [dict(zip(header, cells + [None] * len(header))) for cells in records]


def read_upload(upload: dict) -> tuple[str, list[dict]]:
    """Validate an upload and return its verdict and, if accepted, its records."""
    text = _decode(upload["content"], "utf-8")
    if not upload["file_name"].lower().endswith(".csv"):
        return "extension", []
    if text is None:
        return "encoding", []
    if (records := split_records(text)) is None:
        return "malformed", []
    if len(records) < 2:
        return "empty", []
    header = records[0]
    required = {"_ErrorMessage", "traceId", "TraceType"}
    if upload["report_kind"] == "triage":
        required |= {"Manufacturer", "createdAt"}
    if len({name.lower() for name in header if name}) < len(header) or required - set(
        header
    ):
        return "header", []
    return "accepted", _records_to_dicts(header, records[1:])


def _parse_date(text: str | None) -> date | None:
    try:
        return date.fromisoformat(re.match(r"\d{4}-\d\d-\d\d", text)[0])
    except (TypeError, ValueError):
        return None


def _derive_error_type(message: str) -> str:
    normalized = message.replace("Duplicate with", "Perfect Duplicate with")
    return re.sub(
        "Duplicate value of field .*?TR_", "Logical Duplicate with TR_", normalized
    )


def _find_first_match(text: str, *patterns: str) -> str:
    return next(
        (match for pattern in patterns for match in re.findall(pattern, text)), ""
    )


def _describe_missing_link(
    link: str, report_kind: str, trace_type: str | None
) -> list[str]:
    relationship = link.partition(" ")[0]
    entity = _find_first_match(relationship, r"\b[A-Z]+(?:-[A-Z]+)*\b")
    if report_kind == "triage":
        name_patterns = [
            rf"\b[a-zA-Z]*{word}[a-zA-Z]*\b" for word in ("Number", "Code")
        ]
        value_patterns = [rf"{word}\w*\s*:\s*([^\s)]+)" for word in ("Number", "Code")]
        lots = (
            (
                _find_first_match(part, *name_patterns),
                _find_first_match(part, *value_patterns),
            )
            for part in link.split(",")
        )
        return [f"{name} {value} not found in {entity}" for name, value in lots if name]
    fields = _find_first_match(link, r"\(.*?\)")
    for guard, search, replacement in lineage.FIELD_REWRITES.get(trace_type, ()):
        fields = fields.replace(search, replacement) if guard in link else fields
    direction = "amont" if "trace->" in relationship else "aval"
    article = " un" if relationship in lineage.COMPONENT_RELATIONSHIPS else ""
    return [f"Absence {entity} {direction} dont{article} {fields or 'None'}"]


def _describe_relationships(record: dict, report_kind: str) -> dict[str, str]:
    descriptions = {}
    for link in re.findall(
        r"\b\w+(?:-\w+)?->\w+(?:-\w+)? \([^)]+\)", record["_ErrorMessage"]
    ):
        lines = descriptions.setdefault(link.partition(" ")[0], [])
        lines += _describe_missing_link(link, report_kind, record["TraceType"])
    return {
        relationship: ",\n".join(lines) for relationship, lines in descriptions.items()
    }


def _build_report_row(
    record: dict, non_empty_columns: list[str], report_kind: str
) -> dict:
    error_type = _derive_error_type(record["_ErrorMessage"] or "")
    row = {name: record[name] for name in non_empty_columns if name != "_ErrorMessage"}
    if report_kind == "lineage":
        return {**row, "ErrorType": error_type}
    id_fields = {}
    if {"TraceType", "TraceNumber"} <= row.keys():
        trace_type = row["TraceType"] and f"DATA-QUALITY-{row['TraceType']}"
        id_fields = {"TraceType": trace_type, "TraceNumber": row["TraceNumber"]}
    quality_classes = (
        name for text, name in errors.QUALITY_CLASSES.items() if text in error_type
    )
    created_date = _parse_date(record["createdAt"])
    output_columns = (name for name in row if name not in uploads.HELPER_HEADERS)
    return {
        **id_fields,
        **{
            uploads.PARENT_HEADERS.get(name, name): row[name] for name in output_columns
        },
        "ErrorType": error_type,
        "DataQualityType": next(quality_classes, "not defined"),
        "ErrorStatus": "on going",
        "TimeSinceError": created_date and f"{created_date:%Y / %m / %d}",
    }


def _build_kpi_file(records: list[dict]) -> list[list[str]]:
    counts = Counter()
    for record in records:
        key = (
            record["TraceType"],
            record["Manufacturer"],
            _parse_date(record["createdAt"]),
        )
        if all(key) and record["_ErrorMessage"]:
            is_missing = "Missing" in _derive_error_type(record["_ErrorMessage"])
            counts[(*key, "Missing Relationship" if is_missing else "Duplicate")] += 1
    numbered_keys = enumerate(sorted(counts), 1)
    rows = (
        ("KPI-MONITORING", number, *key, counts[key], "False")
        for number, key in numbered_keys
    )
    return [list(uploads.KPI_HEADERS), *([str(cell) for cell in row] for row in rows)]


def build_upload_reports(
    records: list[dict], report_kind: str
) -> dict[str, list[list[str]]]:
    """Return the rows of each report file for one accepted upload, header first."""
    non_empty_columns = [
        name for name in records[0] if any(record[name] for record in records)
    ]
    columns = list(_build_report_row(records[0], non_empty_columns, report_kind))
    files = {"KPI": _build_kpi_file(records)} if report_kind == "triage" else {}
    for section, prefix in errors.SECTION_PREFIXES.items():
        header, rows, seen_trace_ids = dict.fromkeys(columns), [], set()
        for record in records:
            if not _derive_error_type(record["_ErrorMessage"] or "").startswith(prefix):
                continue
            row = _build_report_row(record, non_empty_columns, report_kind)
            if section == "missing":
                if record["traceId"] in seen_trace_ids:
                    keep_pattern = r"TraceType$|TraceNumber$|ParentType$|C\.|.*->"
                    row = {
                        name: cell
                        for name, cell in row.items()
                        if re.match(keep_pattern, name)
                    }
                seen_trace_ids.add(record["traceId"])
                row |= _describe_relationships(record, report_kind)
                header |= row
            rows.append(row)
        names = [name for name in header if (section, name) != ("missing", "ErrorType")]
        lines = ([row.get(name) or "" for name in names] for row in rows)
        files[errors.SECTION_REPORTS[section]] = [names, *lines]
    return files


def clean_header(header: str | None) -> str:
    return "".join(
        c for c in "_".join((header or "").split()) if c.isalnum() or c == "_"
    )


def column_name(header: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", clean_header(header).lower())
    return "".join(c for c in decomposed if not unicodedata.combining(c))


def read_feed_file(file: dict) -> dict:
    """Parse a landing file, adding `feed`, `encoding`, `verdict`, raw `header` and accepted `rows`."""
    feed = next(
        (f for f in catalogue.FEEDS if f.file_marker in file["file_name"].upper()), None
    )
    result = {**file, "feed": feed, "encoding": None, "header": [], "rows": []}
    if feed is None:
        return {**result, "verdict": "unknown_kind"}
    for encoding in feed.encodings:
        header, *records = split_records(_decode(file["content"], encoding) or "") or [
            []
        ]
        cell_text = "".join(
            cell or "" for cells in records for cell in cells[: feed.columns_read]
        )
        has_mojibake = feed.name == "product" and (
            "Ã" in cell_text or "\ufffd" in cell_text
        )
        if len(header) < feed.columns_read or has_mojibake:
            continue
        names = [column_name(cell) for cell in header[: feed.columns_read]]
        result |= {"encoding": encoding, "header": header}
        if (
            len(set(names) & set(feed.columns)) < len(names)
            or "ref_produit" not in names
        ):
            return {**result, "verdict": "bad_header"}
        return {
            **result,
            "verdict": "accepted",
            "rows": _records_to_dicts(names, records),
        }
    return {**result, "verdict": "unreadable"}


class Catalogue:
    """In-memory model of the base, staging and master tables, updated one file at a time."""

    def __init__(self, master=()):
        self.master = {row["ref_produits"]: dict(row) for row in master}
        self.base = {feed: {} for feed in catalogue.FEEDS}
        self.staging = {}

    def load(self, files: list[dict]) -> "Catalogue":
        sorted_files = sorted(
            files, key=lambda file: (file["modified_at"], file["file_name"])
        )
        for file in map(read_feed_file, sorted_files):
            if file["verdict"] != "accepted":
                continue
            for table in (
                self.base[file["feed"]],
                self.staging.setdefault(file["feed"], {}),
            ):
                for row in file["rows"]:
                    if row["ref_produit"] is not None:
                        target_row = table.setdefault(row["ref_produit"], {})
                        target_row.update(row, source_file=file["file_name"])
            if len(self.staging) == 2:
                self._merge(*(self.staging.pop(feed) for feed in catalogue.FEEDS))
        return self

    def _merge(self, suppliers: dict, products: dict) -> None:
        for key in suppliers | products:
            supplier = suppliers.get(key, {})
            updates = {
                **supplier,
                "source_file_fournisseur": supplier.get("source_file"),
            }
            updates |= {
                "ref_produit": None,
                "source_file": None,
                **products.get(key, {}),
            }
            if key in self.master:
                updates["type_de_produit"] = None
            target_row = self.master.setdefault(key, {"ref_produits": key})
            target_row.update(
                (name, value) for name, value in updates.items() if value is not None
            )

    def master_rows(self) -> list[tuple]:
        return [
            tuple(map(row.get, catalogue.MASTER_COLUMNS))
            for row in self.master.values()
        ]

    def feed_rows(self, tables: dict, feed: catalogue.FeedSpec) -> list[tuple]:
        columns = (*feed.columns, "source_file")
        return [tuple(map(row.get, columns)) for row in tables.get(feed, {}).values()]
