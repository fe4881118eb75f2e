"""Reading and landing data: parquet tables, CSV exports, landed CSV bodies,
JDBC databases, and writers that store tables and reports."""
