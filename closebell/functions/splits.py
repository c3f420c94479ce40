"""Detect stock splits from jumps in unadjusted prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_split_ratio(
    price_before: Column, price_after: Column, tolerance: Column | float
) -> Column:
    """Return the split ratio (new shares per old share) that explains the move between two positive prices, or null.

    The ratio, or its inverse, is the first candidate within ``tolerance`` of the price move on a log scale. Candidates
    are tried in order: one significant digit, a multiple of five, an integer, and finally 3-for-2 or 5-for-2.
    """
    price_ratio = F.greatest(
        F.try_divide(price_before, price_after), F.try_divide(price_after, price_before)
    )
    rounding_steps = (
        F.pow(10, F.floor(F.log10(price_ratio))),
        5,
        1,
        F.when(price_ratio < 3, 0.5),
    )
    candidates = [F.rint(price_ratio / step) * step for step in rounding_steps]
    matches = [
        F.when(
            (ratio > 1) & (F.abs(F.log(price_ratio) - F.log(ratio)) <= tolerance), ratio
        )
        for ratio in candidates
    ]
    return F.pow(
        F.coalesce(*matches), F.when(price_before >= price_after, 1).otherwise(-1)
    )
