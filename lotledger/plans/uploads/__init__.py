"""Processing of error logs uploaded as raw files, from validation to report generation."""
