"""Explicit schemas for streaming inputs and output tables."""

from __future__ import annotations

from collections.abc import Iterable

from lotledger.rules.catalogue import MASTER_COLUMNS, FeedSpec


def build_string_schema(column_names: Iterable[str]) -> str:
    """Return a DDL schema that declares each column as a string."""
    return ", ".join(f"{name} string" for name in column_names)


def build_feed_schema(feed: FeedSpec) -> str:
    """Return the DDL schema for a feed's decoded rows."""
    return f"row_id bigint, source_file string, modified_at timestamp, {build_string_schema(feed.columns)}"


# Error log columns read by the streaming jobs. Any extra columns are ignored.
ERROR_LOG = (
    "row_id bigint, source_file string, uploaded_at timestamp, trace_id string, "
    "trace_type string, manufacturer string, created_at string, error_message string"
)

LANDING_FILES = "file_name string, modified_at timestamp, content binary"

REGISTRY_PAGES = "page_id bigint, fetch_id bigint, snapshot_date date, page_no int, http_status int, body string"

PRODUCT_MASTER = build_string_schema(MASTER_COLUMNS)

SUPPLIER_REPORT = (
    "nom_fournisseur string, id bigint, nombre_total_produits bigint, "
    "nombre_produits_absent bigint, nombre_produits_prime bigint, "
    "nombre_produit_sollicite string, nombre_produit_a_sollicite bigint"
)

STATS_HISTORY = (
    "date_mise_a_jour date, total_products bigint, total_unique_fournisseurs bigint, "
    "total_present bigint, total_absent bigint, pourcentage_prime string, "
    "pourcentage_absent string, nombre_total_sollicite bigint"
)
