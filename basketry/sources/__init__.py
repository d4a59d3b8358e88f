"""Sources and sinks: Parquet tables, the segment CSV export and spreadsheet workbooks."""
