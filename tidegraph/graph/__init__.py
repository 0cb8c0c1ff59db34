"""Graphs as a pair of DataFrames: vertices ``(id, value, ...)`` and edges
``(src, dst, value, ...)``, with transforms, frontier iterations and algorithms."""

from .core import Graph

__all__ = ["Graph"]
