"""Report tables, indicators and follow-up lists for a cervical screening programme, on Spark."""

__version__ = "0.1.0"
