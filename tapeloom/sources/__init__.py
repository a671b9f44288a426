"""Readers for landed data, and the Parquet tables that jobs maintain."""
