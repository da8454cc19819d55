"""Column headers for uploaded error logs and the report files generated from them."""

TRIAGE, LINEAGE = "triage", "lineage"

MESSAGE_HEADER = "_ErrorMessage"
COMPONENT_PREFIX = "C."

# Maps standard upload headers to log column names.
LOG_COLUMNS = {
    "traceId": "trace_id",
    "TraceType": "trace_type",
    "TraceNumber": "trace_number",
    "Manufacturer": "manufacturer",
    "createdAt": "created_at",
    "_ErrorMessage": "error_message",
}

# Maps columns of the stored manufacturing and brewery logs to the client's headers.
CLIENT_HEADERS = {
    **{column: header for header, column in LOG_COLUMNS.items()},
    "error_code": "_ErrorCode",
    "business_name": "businessName",
    "lot_number": "lotNumber",
    "c_lot_number": "C.lotNumber",
    "c_item_code": "C.itemCode",
    "c_quantity": "C.quantity",
    "site": "Site",
    "type_flux": "TypeFlux",
    "numero_flux": "NumeroFlux",
    "cellule_destination": "CelluleDestination",
    "numero_bl": "NumeroBL",
    "bon_livraison": "BonLivraison",
    "numero_lot_reception": "NumeroLotReception",
    "numero_lot_production": "NumeroLotProduction",
    "numero_lot_production_source": "NumeroLotProductionSource",
    "c_numero_lot_source": "C.NumeroLotSource",
    "c_predecesseur_type_flux": "C.PredecesseurTypeFlux",
    "c_predecesseur_numero_flux": "C.PredecesseurNumeroFlux",
    "c_predecesseur_cellule_origine": "C.PredecesseurCelluleOrigine",
}

# Headers required in every upload, and additional headers required for triage.
REQUIRED_HEADERS = ("_ErrorMessage", "traceId", "TraceType")
TRIAGE_REQUIRED_HEADERS = ("Manufacturer", "createdAt")

# Helper columns excluded from the triage report.
HELPER_HEADERS = (
    "hours_since_error",
    "businessName",
    "createdAt",
    "_ErrorCode",
    "formatted_supplier",
    "C.preceding_event_number_rnm01_first_part",
    "C.preceding_event_number_rnm01_second_part",
    "C.formatted_preceding_article_supplier",
)

# Headers renamed in the triage report.
PARENT_HEADERS = {
    "TraceType": "ParentType",
    "TraceNumber": "ParentNumber",
    "traceId": "ParentId",
}

# Headers for the columns added by the triage report.
REPORT_HEADERS = {
    "trace_type": "TraceType",
    "trace_number": "TraceNumber",
    "data_quality_type": "DataQualityType",
    "error_status": "ErrorStatus",
    "time_since_error": "TimeSinceError",
}

# Maps KPI file headers to KPI column names, in output order.
KPI_HEADERS = {
    "TraceType": "trace_type",
    "TraceNumber": "trace_number",
    "ParentType": "parent_type",
    "Manufacturer": "manufacturer",
    "Date": "error_date",
    "KPIType": "kpi_type",
    "Count": "error_count",
    "Deactivated": "deactivated",
}
