"""I/O for Parquet tables, raw CSV, TSV and dBase deliveries, and landing directories."""
