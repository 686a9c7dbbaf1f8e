"""Reports and lookups over a master table and a month's delta.

Group-bys use map-side combine, so a prefecture or key holding a large
share of rows is reduced inside each task before the shuffle.  Lookups
are plain filters and semi joins, which Spark pushes to the Parquet scan
or plans from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.operators.delta import landed_to_keys, landed_to_master, last_add_per_key
from yubinflow.schemas import KANA, KEY
from yubinflow.sources.feed import current_loadable, month_lines


def duplicate_keys(master: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Keys held by two or more rows, with the number of rows."""
    return (
        master.groupBy(*key)
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= 2)
    )


def prefecture_summary(master: DataFrame) -> DataFrame:
    """Rows, distinct codes, cities and keys per prefecture."""
    return master.groupBy("prefecture").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("postal_code").alias("n_codes"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("postal_code", "city", "town").alias("n_keys"),
    )


def distinct_codes_estimate(master: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct codes per prefecture."""
    return master.groupBy("prefecture").agg(
        F.count("*").alias("n_rows"),
        F.approx_count_distinct("postal_code", rsd).alias("codes_estimate"),
    )


def lookup_address(
    master: DataFrame,
    prefecture: str,
    city: str | None = None,
    town: str | None = None,
    postal_code: str | None = None,
) -> DataFrame:
    """Rows by prefecture and, when given, city, town and postal code."""
    cond = F.col("prefecture") == F.lit(prefecture)
    for column, value in (("city", city), ("town", town), ("postal_code", postal_code)):
        if value is not None:
            cond = cond & (F.col(column) == F.lit(value))
    return master.filter(cond)


def lookup_postal_codes(master: DataFrame, codes: DataFrame) -> DataFrame:
    """Every master row whose postal code is in ``codes`` (once each)."""
    return master.join(codes.select("postal_code"), "postal_code", "left_semi").select(
        *master.columns
    )


def rows_of_run(master: DataFrame, run_id: int) -> DataFrame:
    """Rows stamped by one run (NULL run ids never match)."""
    return master.filter(F.col("run_id") == F.lit(run_id))


def merge_conflicts(master: DataFrame, adds: DataFrame) -> DataFrame:
    """Master rows whose key two or more add lines would update.

    ``adds`` are landed add lines as master columns with ``line_no``.
    """
    per_key = (
        adds.groupBy(*KEY)
        .agg(
            F.count("*").alias("add_lines"),
            F.count_distinct(*KANA).alias("kana_variants"),
        )
        .filter(F.col("add_lines") >= 2)
    )
    return master.join(per_key, KEY).select("id", *KEY, "add_lines", "kana_variants")


def delta_counts(master: DataFrame, lines: DataFrame, months: list[str]) -> DataFrame:
    """What each month, applied alone to ``master``, would do.

    The master is reduced once to one row per key (row count and the
    smallest and largest kana tuple); all months are then classified
    together by joins of key-unique tables, so no month loops over data.
    """
    spark = master.sparkSession
    current = current_loadable(month_lines(lines)).filter(F.col("yymm").isin(*months))
    keep = ("yymm", "line_no")
    is_add = F.col("kind") == "add"
    line_counts = current.groupBy("yymm").agg(
        F.count_if(is_add).alias("add_lines"), F.count_if(~is_add).alias("del_lines")
    )
    adds = last_add_per_key(landed_to_master(current.filter(is_add), keep), group=["yymm"])
    by_key = master.groupBy(*KEY).agg(
        F.count("*").alias("_n"),
        F.min(F.struct(*KANA)).alias("_lo"),
        F.max(F.struct(*KANA)).alias("_hi"),
    )
    kana = F.struct(*KANA)
    classified = adds.join(by_key, KEY, "left").select(
        "yymm",
        F.col("_n").isNull().alias("_ins"),
        (F.col("_n").isNotNull() & ~((F.col("_lo") == kana) & (F.col("_hi") == kana))).alias(
            "_upd"
        ),
    )
    add_counts = classified.groupBy("yymm").agg(
        F.count_if("_ins").alias("inserted"),
        F.count_if("_upd").alias("updated"),
        F.count_if(~F.col("_ins") & ~F.col("_upd")).alias("unchanged"),
    )
    dels = landed_to_keys(current.filter(~is_add), keep).select("yymm", *KEY).distinct()
    after_adds = (
        dels.join(by_key.select(*KEY, "_n"), KEY, "left")
        .join(adds.select("yymm", *KEY, F.lit(1).alias("_added")), ["yymm", *KEY], "left")
        .withColumn(
            "_rows", F.coalesce(F.col("_n"), F.col("_added"), F.lit(0)).cast("long")
        )
    )
    del_counts = after_adds.groupBy("yymm").agg(
        F.sum("_rows").alias("deleted"), F.count_if(F.col("_rows") == 0).alias("not_found")
    )
    calendar = spark.createDataFrame([(m,) for m in months], "yymm string")
    counts = ["add_lines", "del_lines", "inserted", "updated", "unchanged", "deleted", "not_found"]
    return (
        calendar.join(line_counts, "yymm", "left")
        .join(add_counts, "yymm", "left")
        .join(del_counts, "yymm", "left")
        .select("yymm", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
    )
