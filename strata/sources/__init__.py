"""Readers: landing drops (CSV, delimited text, Parquet, workbooks), JSON APIs, JDBC snapshots and stored tables."""
