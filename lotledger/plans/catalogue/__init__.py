"""Product catalogue: feed file ingestion, merging, audits and the daily job."""
