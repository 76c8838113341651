"""Readers for the export and its auxiliary feeds, and the Parquet tables that the jobs maintain."""
