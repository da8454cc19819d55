"""Manufacturing error logs: triage, KPIs, error lifecycle, missing lots and duplicates."""
