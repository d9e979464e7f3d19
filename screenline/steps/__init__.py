"""Standalone jobs for each step of the report build, for debugging unexpected results.

These jobs add no logic. They run the same operators as the build over the full source tables and
expose the intermediate results.
"""
