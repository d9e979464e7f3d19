"""Fault injection that simulates a node failure at a chosen commit."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from screenline.storage.files import Manifest


class SimulatedCrash(Exception):
    pass


@contextmanager
def crash_before_commit(number: int):
    """Raise :class:`SimulatedCrash` instead of the given commit (zero-based, across all tables)."""
    commit_counter = count()
    original_advance = Manifest.advance

    def advance_or_crash(manifest, content):
        if next(commit_counter) == number:
            raise SimulatedCrash("stopped on purpose")
        return original_advance(manifest, content)

    with patch.object(Manifest, "advance", advance_or_crash):
        yield
