"""Data sources and sinks: Parquet tables, the store, text files and the node client."""
