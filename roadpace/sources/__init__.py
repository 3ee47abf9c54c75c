"""Sources and sinks: Parquet tables, the broker topic, text logs and job outputs."""
