"""Sources and sinks: delimited files, Parquet tables, views, folders, records."""
