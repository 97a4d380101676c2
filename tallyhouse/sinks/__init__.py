"""Output sinks: stored tables, CSV exports, dashboard tables and individual files."""
