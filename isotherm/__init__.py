"""Spark jobs that load, clean, audit and analyze temperatures and country indicators."""

__version__ = "0.1.0"
