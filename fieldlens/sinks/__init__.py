"""Writing reports out: one nested JSON document for a dashboard, and CSV exports."""
