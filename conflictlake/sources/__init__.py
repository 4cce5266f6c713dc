"""Readers: Parquet tables and lakes, stored API pages, raw CSV release files."""
