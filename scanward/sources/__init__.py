"""Data sources and sinks: Parquet tables, the archive, topics, flat files and connectors."""
