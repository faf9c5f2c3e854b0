"""Cross-table data quality checks."""
