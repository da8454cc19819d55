"""Business rules as plain data: prefixes, patterns, rewrite rules, columns and categories."""

from datetime import date

# Default run date for the named queries.
REPORTING_DATE = date(2024, 1, 31)
