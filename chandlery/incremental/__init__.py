"""Incremental loads that apply newly delivered files to the stored tables.

Loads are idempotent: files can be split across loads or reapplied, and an interrupted load can
safely be rerun.
"""
