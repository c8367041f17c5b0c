"""Sources and sinks: CSV drop files, the partitioned Parquet store, stored
summary tables and topic adapters."""
