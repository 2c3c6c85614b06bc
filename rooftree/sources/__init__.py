"""Data sources and sinks: Parquet directories, relational databases, snapshots, map files and the audit trail."""
