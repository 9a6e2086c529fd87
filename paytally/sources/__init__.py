"""Sources and sinks: Parquet tables, upload folders, xlsx workbooks and stored results."""
