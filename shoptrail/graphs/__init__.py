"""Iterative, join-based graph algorithms. Edges have ``source``, ``target`` and optional ``weight``.

Each algorithm checkpoints its state to the shared scratch directory. This truncates the lineage,
so plans stay small and losing an executor only recomputes the steps since the last checkpoint.
"""
