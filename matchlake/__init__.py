"""Spark jobs that build a data lake, a warehouse and dashboard marts from auto-battler match summaries."""

__version__ = "0.1.0"
