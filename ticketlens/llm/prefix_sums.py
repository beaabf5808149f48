"""Running totals over a whole table, from the totals of its partitions.

Only one row per partition is ever ordered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.tables import written

#: ``monotonically_increasing_id`` holds the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def with_places(ordered: DataFrame, purpose: str) -> DataFrame:
    """Write ``ordered`` as it lies and read it back with ``part`` and ``place``, the row's place in it from 0.

    The table is written once, so both stay the same however often it is read.
    """
    spot = F.col("_spot")
    table = written(ordered.withColumn("_spot", F.monotonically_increasing_id()), purpose)
    return table.select(
        *ordered.columns,
        F.shiftright(spot, PLACE_BITS).alias("part"),
        spot.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("place"),
    )


def before_parts(table: DataFrame, **sums: Column) -> DataFrame:
    """One row per ``part``: each sum over the parts before it (``x_before``) and over all parts (``x_total``)."""
    totals = table.groupBy("part").agg(*(column.alias(name) for name, column in sums.items()))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return totals.select(
        "part",
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in sums),
        *(F.sum(name).over(everything).alias(f"{name}_total") for name in sums),
    )
