"""Multiset comparison of two tables on chosen columns.

Both sides are dealt out by their values and counted per distinct row in one
aggregation (NULLs equal), and only rows whose counts differ are expanded
back to ``|k - j|`` copies.  Copies are emitted in chunks that are spread
over tasks first, so a row repeated very many times is not expanded by a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.session import spread

CHUNK = 10_000


def multiset_diff(
    left: DataFrame,
    right: DataFrame,
    columns: list[str],
    left_label: str,
    right_label: str,
    side: str = "side",
) -> DataFrame:
    """Rows found more often on one side, each ``|k - j|`` times, with a side label."""
    tagged = left.select(*columns, F.lit(1).alias("_k"), F.lit(0).alias("_j")).unionByName(
        right.select(*columns, F.lit(0).alias("_k"), F.lit(1).alias("_j"))
    )
    counts = (
        spread(tagged, *columns)
        .groupBy(*columns)
        .agg(F.sum("_k").alias("_k"), F.sum("_j").alias("_j"))
        .filter(F.col("_k") != F.col("_j"))
        .withColumn("_excess", F.abs(F.col("_k") - F.col("_j")))
        .withColumn(
            side, F.when(F.col("_k") > F.col("_j"), F.lit(left_label)).otherwise(F.lit(right_label))
        )
    )
    chunks = counts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_excess") - 1) / CHUNK).cast("int")))
    ).repartition("_chunk", *columns)
    size = F.least(F.lit(CHUNK), F.col("_excess") - F.col("_chunk") * CHUNK).cast("int")
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).select(side, *columns)
