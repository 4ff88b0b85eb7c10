"""Aggregation and unit conversion for ether amounts.

Wei amounts are summed as 38-digit decimals and converted to ETH only at the end. This makes totals independent of
partitioning and avoids losing precision when a small netflow is the difference of two large sums.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_TYPE = "decimal(38,0)"
WEI_PER_ETH = 1e18
WEI_PER_GWEI = 1e9

_LIMB_BASE = 10**24


def sum_wei(wei: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum of ``wei`` over rows matching the optional ``condition``, or 0 if there are none."""
    wei = F.col(wei) if isinstance(wei, str) else wei
    return F.coalesce(
        F.sum(wei if condition is None else F.when(condition, wei)), F.lit(0)
    )


def to_eth(wei: Column | str) -> Column:
    """Convert wei to ETH, casting to double first because decimal division would keep only six decimal places."""
    wei = F.col(wei) if isinstance(wei, str) else wei
    return wei.cast("double") / WEI_PER_ETH


def sum_eth_unbounded(wei: Column) -> Column:
    """Return the total in ETH of wei amounts whose sum may overflow a 38-digit decimal.

    A failed call can have an arbitrary value, since it need not be backed by a balance. Each amount is split at 10^24
    into high and low limbs, which are summed separately and exactly.
    """
    limb_base = F.lit(str(_LIMB_BASE)).cast(WEI_TYPE)
    has_high_limb = F.abs(wei) >= limb_base
    high_sum = sum_wei(
        F.call_function("div", wei, limb_base).cast(WEI_TYPE), has_high_limb
    )
    low_sum = sum_wei(F.when(has_high_limb, wei % limb_base).otherwise(wei))
    return high_sum.cast("double") * (_LIMB_BASE / WEI_PER_ETH) + to_eth(low_sum)
