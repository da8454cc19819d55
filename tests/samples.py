"""Builders for small test inputs. All names, addresses and corrupt test files are synthetic."""

import json

from lotledger import schemas
from lotledger.rules.catalogue import PRODUCT_FEED, SUPPLIER_FEED, FeedSpec
from tests.helpers import utc_timestamp, make_df

ERROR_LOG_SCHEMA = (
    f"{schemas.ERROR_LOG}, trace_number string, error_code string, business_name string, "
    "hours_since_error string, lot_number string, remark string, c_lot_number string"
)
TEMPLATE_SPEC_SCHEMA = (
    "category string, field_position int, field_name string, field_type string, "
    "allowed array<string>"
)
UPLOAD_FILES_SCHEMA = "upload_id bigint, file_name string, report_kind string, uploaded_at timestamp, content binary"


def error_log(spark, rows: list[dict]):
    """Build an error log DataFrame with sequential row IDs and defaults for omitted fields."""
    defaults = {
        "source_file": "errors_site_a_1.csv",
        "uploaded_at": utc_timestamp(10),
        "trace_id": "TR_1",
        "trace_type": "PRODUCTION",
        "trace_number": "007",
        "manufacturer": "Acme",
        "created_at": "2024-01-02T00:30:00+02:00",
    }
    numbered_rows = [
        {**defaults, "row_id": row_id, **row} for row_id, row in enumerate(rows, 1)
    ]
    return make_df(spark, ERROR_LOG_SCHEMA, numbered_rows)


def _make_feed_file(
    feed: FeedSpec, hour: float, rows, lacking: str, encoding: str, day: int
) -> dict:
    columns = [name for name in feed.columns if name != lacking]
    lines = [columns, *([row.get(name) or "" for name in columns] for row in rows)]
    return {
        "file_name": f"{feed.file_marker}_{day}_{hour}.csv",
        "modified_at": utc_timestamp(day, hour),
        "content": "".join(";".join(line) + "\r\n" for line in lines).encode(encoding),
    }


def make_supplier_file(
    hour: float, *rows: tuple, lacking: str = "usine", day: int = 31
) -> dict:
    """Build a supplier landing file from (product key, supplier, location) rows."""
    records = [
        dict(zip(("ref_produit", "nom_fournisseur", "localisation"), row))
        for row in rows
    ]
    return _make_feed_file(SUPPLIER_FEED, hour, records, lacking, "cp1252", day)


def make_product_file(
    hour: float,
    *rows: tuple,
    lacking: str = "column_tag",
    encoding: str = "cp1252",
    day: int = 31,
) -> dict:
    """Build a product landing file from (product key, name, type) rows."""
    records = [
        dict(zip(("ref_produit", "nom_du_produit", "type_de_produit"), row))
        for row in rows
    ]
    return _make_feed_file(PRODUCT_FEED, hour, records, lacking, encoding, day)


def landing_files(spark, files: list[dict]):
    return make_df(spark, schemas.LANDING_FILES, files)


def make_files_for_two_merges() -> list[dict]:
    """Build landing files that complete two merge rounds and leave one supplier file staged."""
    return [
        make_supplier_file(
            1, ("001", "Acme"), ("002", "Acme"), ("004", "Acme"), (None, "Keyless")
        ),
        make_product_file(
            2, ("001", "Old", "TLC"), ("001", "Shirt", "TLC"), ("003", "Lamp", "EEE")
        ),
        {
            "file_name": "notes.csv",
            "modified_at": utc_timestamp(31, 2),
            "content": b"a;b\n",
        },
        make_supplier_file(3, ("003", "Bolt")),
        make_product_file(4, ("001", None, "ASL"), ("002", "Doll", "Jouet")),
        make_supplier_file(5, ("005", "Late")),
    ]


def master(spark, rows: list[dict]):
    """Build a product master DataFrame; rows default to ABSENT TLC products from one supplier."""
    defaults = {"nom_fournisseur": "Acme", "type_de_produit": "TLC", "status": "ABSENT"}
    keyed_rows = (
        {"ref_produits": f"{row_number:03d}", **row}
        for row_number, row in enumerate(rows, 1)
    )
    master_rows = [
        {**defaults, "ref_produit": row["ref_produits"], **row} for row in keyed_rows
    ]
    return make_df(spark, schemas.PRODUCT_MASTER, master_rows)


def make_page_body(*references, announced=None) -> str:
    data = [{"ReferenceProduit": reference} for reference in references]
    return json.dumps({"numberOfElements": announced or len(data), "data": data})


def registry_pages(spark, pages: list[dict]):
    """Build a registry pages DataFrame; rows default to HTTP 200 from one fetch on 31 January."""
    defaults = {
        "fetch_id": 1,
        "snapshot_date": utc_timestamp(31).date(),
        "http_status": 200,
    }
    rows = [
        {**defaults, "page_id": n, "page_no": n, **page}
        for n, page in enumerate(pages, 1)
    ]
    return make_df(spark, schemas.REGISTRY_PAGES, rows)


def template_spec(spark, templates: dict[str, list]):
    """Build a template spec from each category's headers; (header, values) is an enum column."""
    rows = [
        (
            (category, position, field[0], "enum", field[1])
            if isinstance(field, tuple)
            else (category, position, field, "string", None)
        )
        for category, fields in templates.items()
        for position, field in enumerate(fields, 1)
    ]
    return make_df(spark, TEMPLATE_SPEC_SCHEMA, rows[::-1])
