"""Incremental and streaming versions of the loads and rollups."""
