"""Storage layer: Parquet tables with atomic commits, and scratch space for jobs."""

from screenline.storage.scratch import materialize, scratch_folder
from screenline.storage.table import CommitId, Layout, StoredTable

__all__ = ["CommitId", "Layout", "StoredTable", "materialize", "scratch_folder"]
