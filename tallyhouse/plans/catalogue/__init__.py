"""Stock item catalogue jobs: search, profiling, JSON fields, and XML import and export."""
