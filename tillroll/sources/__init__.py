"""Readers for Parquet tables, string-typed uploads, CSV exports and Excel workbooks."""
