"""Sources and sinks: Parquet tables, workbooks, CSV exports and the sales table."""
