"""Schemas for the clinic system's source tables, and readers for Parquet and text dumps."""

from screenline.sources.tables import Input, SchemaError, Sources, open_sources

__all__ = ["Input", "SchemaError", "Sources", "open_sources"]
