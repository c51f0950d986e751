"""Structured Streaming jobs that keep the visit table, the monthly trend, the
export-overlap report and the outlet-churn table current as export rows arrive."""
