"""Sources and sinks: CSV and Parquet tables, saved models and the run store."""
