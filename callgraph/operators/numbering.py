"""Row numbers over a whole table without a global window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callgraph.sources.workspace import saved


def with_position(rows: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number the rows 0, 1, ... by ``order`` without moving them into one task.

    Rows are dealt out by ranges and sorted inside each range; Spark's row ids
    then hold the range and the place in it. One count per range (a table as
    long as the number of partitions) turns places into positions.
    """
    ranged = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("__id", F.monotonically_increasing_id()), "positions")
    ranged = (ranged.withColumn("__range", F.shiftright("__id", 33))
              .withColumn("__place", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))))
    starts, total = [], 0
    for part, n in sorted(ranged.groupBy("__range").count().collect()):
        starts.append((part, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(starts, "__range long, __start long")
    return (ranged.join(F.broadcast(offsets), "__range")
            .withColumn(name, F.col("__start") + F.col("__place"))
            .drop("__id", "__range", "__place", "__start"))


def assign_surrogate_ids(df: DataFrame, key: str, after: int, name: str = "id") -> DataFrame:
    """Number rows 1, 2, ... by ascending unique ``key`` and add ``after``."""
    return with_position(df, [key], name).withColumn(name, F.col(name) + F.lit(after + 1))
