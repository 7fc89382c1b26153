"""Boosted symmetric (oblivious) trees, which use one split per depth level (Kohavi and Li, 1995).

Each tree is a lookup table: a few comparisons determine a row's leaf index.
"""

__all__ = []
