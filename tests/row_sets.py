"""Order-free comparison of DataFrames."""

from __future__ import annotations


def rows_of(df, order=None):
    """Rows as sorted tuples, for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
