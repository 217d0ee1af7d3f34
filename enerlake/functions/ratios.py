"""Per-contract ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def per_contract(amount: Column, contracts: Column) -> Column:
    """``amount / contracts`` where a zero divisor counts as 1; nulls stay null."""
    divisor = F.when(contracts == 0, F.lit(1)).otherwise(contracts)
    return (amount / divisor).cast("double")


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den``, null when either is null or the divisor is 0."""
    return F.when(den != 0, num / den).cast("double")
