"""Constants for traceability error logs and the reports generated from them."""

from lotledger.rules.uploads import COMPONENT_PREFIX, HELPER_HEADERS

LOGICAL = "logical"
PERFECT = "perfect"
MISSING = "missing"
UNCLASSIFIED = "unclassified"

# Prefixes that route a normalised message to each report section.
SECTION_PREFIXES = {
    LOGICAL: "Logical Duplicate with",
    PERFECT: "Perfect Duplicate with",
    MISSING: "Missing relationship",
}

# Output names of the section reports and the supplementary reports.
SECTION_REPORTS = {
    LOGICAL: "Logic_duplicate",
    PERFECT: "Perfect_duplicate",
    MISSING: "Missing_relationship",
}
KPI_REPORT = "KPI"
UNCLASSIFIED_REPORT = "Unclassified"

# Name of the workbook that contains all three sections, and the sheet name for each section.
WORKBOOK_REPORT = "ALL_Errors_report"
SECTION_SHEETS = {
    LOGICAL: "Logical_Duplicate sheet",
    PERFECT: "Perfect_Duplicate sheet",
    MISSING: "Missing_relationship sheet",
}

# Maps message text to a data-quality class, highest priority first.
# The spaces before '->' are significant.
QUALITY_CLASSES = {
    "PAIRING->trace": "no_prod_in_pairing",
    "trace ->PRODUCTION": "no_prod_in_prod",
    "trace ->MATERIAL-RECEPTION": "mat-rec_not-found",
    "PRODUCTION->trace": "rec_no_prod",
    "Duplicate": "Duplicates",
}
DEFAULT_QUALITY_CLASS = "not defined"

# Constant field values for triage and KPI records.
OPEN_STATUS = "on going"
RESOLVED_STATUS = "resolved"
TRIAGE_TYPE_PREFIX = "DATA-QUALITY-"
KPI_TRACE_TYPE = "KPI-MONITORING"
KPI_DEACTIVATED = "False"

# Source metadata columns of a log table. All others are data columns.
LOG_ORIGIN_COLUMNS = ("row_id", "source_file", "uploaded_at")

# Component field prefixes for stored tables and file headers, respectively.
LOG_COMPONENT_PREFIXES = ("c_", COMPONENT_PREFIX)

# Helper columns excluded from the triage report, by both table column name and file header.
LOG_HELPER_COLUMNS = ("business_name", "created_at", "error_code", *HELPER_HEADERS)

# In a triage report the rejected record becomes the parent of a data-quality record.
LOG_PARENT_COLUMNS = {
    "trace_id": "parent_id",
    "trace_type": "parent_type",
    "trace_number": "parent_number",
}
