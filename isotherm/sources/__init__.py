"""Readers and writers for raw files, stored tables, snapshots and scratch space."""
