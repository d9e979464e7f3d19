"""Data quality checks listing what the report silently drops or misreads, for clinics to fix."""
