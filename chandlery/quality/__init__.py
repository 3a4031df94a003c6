"""Data quality: source profiling, constraint audits and reports on dropped records."""
