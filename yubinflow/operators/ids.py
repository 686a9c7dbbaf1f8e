"""Consecutive ids in a total order, without funnelling rows into one task.

A window with no partition would sort every row in a single task.  Instead
the rows are range-partitioned on the order columns, sorted inside each
partition and given their position there.  An id is then ``start + rows in
earlier partitions + position``.  The partitioned rows are checkpointed, so
the sampled range boundaries cannot change between the count and the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yubinflow.session import ensure_checkpoint_dir


def number_rows(
    rows: DataFrame, order: list[str], start: int, column: str = "id", partitions: int | None = None
) -> tuple[DataFrame, int]:
    """Give rows ids ``start+1, start+2, ...`` in ascending ``order``.

    String columns compare as binary strings, which is Spark's ordering.
    ``order`` should be unique over the rows (add a tie-breaker column if
    needed) so equal keys cannot pile up in one range partition.  Returns
    the numbered rows and the number of rows numbered.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        rows.repartitionByRange(n_parts, *[F.col(c).asc() for c in order])
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        # Position within the sorted partition: the low 33 bits of the
        # monotonically increasing id count rows inside one partition.
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # One row per partition, so the broadcast stays small however many rows there are.
    numbered = ranged.join(F.broadcast(before), "_part").withColumn(
        column, F.lit(start).cast("long") + F.col("_before") + F.col("_pos") + F.lit(1)
    )
    return numbered.drop("_part", "_pos", "_before"), ranged.count()


def assign_ids(rows: DataFrame, order: list[str], after: int, column: str = "id") -> tuple[DataFrame, int]:
    """Give every row an id, keeping those that are already there.

    Rows without an id are numbered in ascending ``order``, above ``after`` and
    above every id that is given, so none occurs twice.  Returns the rows and the
    highest id in use, which is the mark for the next call.
    """
    if column not in rows.columns:
        numbered, n = number_rows(rows, order, after, column)
        return numbered, after + n
    highest = rows.agg(F.max(column)).first()[0]
    start = max(after, int(highest)) if highest is not None else after
    numbered, n = number_rows(rows.where(F.col(column).isNull()).drop(column), order, start, column)
    return rows.where(F.col(column).isNotNull()).unionByName(numbered), start + n
