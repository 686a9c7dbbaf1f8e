"""Reports over deliveries of the feed: errors, quality, calendar, flags.

Aggregations group by a delivery or a month with map-side combine, so a
delivery that holds most lines is reduced inside every task before the
shuffle.  The only per-group lists built are bounded: at most ``limit``
error items per delivery, cut by a window group limit that Spark applies
to each input partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yubinflow.functions.codes import reason_label, status_label
from yubinflow.operators.delta import landed_to_keys, landed_to_master, last_add_per_key
from yubinflow.operators.validate import typed_flags, warning_condition
from yubinflow.schemas import FULL_FILE, KANA, KEY
from yubinflow.session import spread
from yubinflow.sources.feed import (
    DELIVERY,
    LINE_ID,
    current_loadable,
    for_files,
    month_lines,
    parse_lines,
    reject_reason,
    unique_lines,
)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, arrived_at)``."""
    return lines.select(*DELIVERY).distinct()


def errors_json(lines: DataFrame, limit: int = 100) -> DataFrame:
    """One JSON error document per delivery: ``{}`` or count plus items.

    ``count`` is every rejected line; ``items`` are the first ``limit`` by
    line number, each ``{stage, file, line, offset, message}``.
    """
    rejects = (
        parse_lines(unique_lines(lines))
        .withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select(*DELIVERY, "line_no", "byte_offset", "reason")
    )
    counts = rejects.groupBy(*DELIVERY).agg(F.count("*").alias("n"))
    place = F.row_number().over(Window.partitionBy(*DELIVERY).orderBy("line_no"))
    ranked = rejects.withColumn("_place", place).filter(F.col("_place") <= limit)
    items = ranked.groupBy(*DELIVERY).agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("line_no").alias("_order"),
                    F.lit("land").alias("stage"),
                    F.col("file_name").alias("file"),
                    F.col("line_no").alias("line"),
                    F.col("byte_offset").alias("offset"),
                    F.col("reason").alias("message"),
                )
            )
        ).alias("_items")
    )
    doc = F.when(
        F.col("n").isNull(), F.lit("{}")
    ).otherwise(
        F.to_json(
            F.struct(
                F.col("n").alias("count"),
                F.transform("_items", lambda x: x.dropFields("_order")).alias("items"),
            )
        )
    )
    return (
        deliveries(lines)
        .join(counts, DELIVERY, "left")
        .join(items, DELIVERY, "left")
        .select(*DELIVERY, doc.alias("errors"))
    )


def file_quality_summary(lines: DataFrame) -> DataFrame:
    """Per delivery: rows, distinct lines, repeats, bytes, rejects, warnings."""
    per_line = lines.groupBy(*LINE_ID).agg(
        F.count("*").alias("_copies"), F.first("line").alias("line"),
        F.first("byte_offset").alias("byte_offset"),
    )
    parsed = parse_lines(per_line).withColumn("reason", reject_reason())
    rejected = F.col("reason").isNotNull()
    return parsed.groupBy(*DELIVERY).agg(
        F.sum("_copies").alias("n_rows"),
        F.count("*").alias("n_lines"),
        (F.sum("_copies") - F.count("*")).alias("repeated"),
        F.sum(F.octet_length("line") + 2).cast("long").alias("bytes"),
        F.count_if(rejected).alias("rejected"),
        F.min(F.when(rejected, F.col("line_no"))).alias("first_rejected"),
        F.count_if(~rejected & F.coalesce(warning_condition(), F.lit(False))).alias("warned"),
    )


def repeated_records(lines: DataFrame) -> DataFrame:
    """Line texts sent at two or more line numbers of one delivery."""
    return (
        unique_lines(lines)
        .groupBy(*DELIVERY, "line")
        .agg(F.count("*").alias("n"), F.min("line_no").alias("first_line_no"))
        .filter(F.col("n") >= 2)
    )


def monthly_change_summary(lines: DataFrame) -> DataFrame:
    """Loadable add and del lines per month, kind, status and reason."""
    current = current_loadable(month_lines(lines))
    counted = (
        current.groupBy("yymm", "kind", "update_status", "update_reason")
        .agg(F.count("*").alias("n"))
    )
    return counted.select(
        "yymm",
        "kind",
        "update_status",
        "update_reason",
        status_label(F.col("update_status")).alias("status_label"),
        reason_label(F.col("update_reason")).alias("reason_label"),
        "n",
    )


def add_del_overlap(lines: DataFrame) -> DataFrame:
    """Keys a month lists in both its add and its del file, with the add's kana."""
    current = current_loadable(month_lines(lines))
    is_add = F.col("kind") == "add"
    keep = ("yymm", "line_no")
    adds = last_add_per_key(landed_to_master(current.filter(is_add), keep), group=["yymm"])
    dels = landed_to_keys(current.filter(~is_add), keep).select("yymm", *KEY).distinct()
    return adds.join(dels, ["yymm", *KEY], "inner").select("yymm", *KEY, *KANA)


def late_files(lines: DataFrame) -> DataFrame:
    """Deliveries that arrived after a delivery of a later month."""
    month_deliveries = month_lines(lines).select(*DELIVERY, "yymm").distinct()
    per_month = month_deliveries.groupBy("yymm").agg(F.min("arrived_at").alias("_first"))
    # One row per month: the window runs over the month calendar, not lines.
    later = Window.orderBy(F.col("yymm").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix = per_month.withColumn("first_later_arrival", F.min("_first").over(later))
    return (
        month_deliveries.join(suffix.select("yymm", "first_later_arrival"), "yymm")
        .filter(F.col("first_later_arrival") < F.col("arrived_at"))
        .select("file_name", "arrived_at", "yymm", "first_later_arrival")
    )


def _month_index(yymm) -> F.Column:
    return F.substring(yymm, 1, 2).cast("int") * 12 + F.substring(yymm, 3, 2).cast("int")


def pending_months(lines: DataFrame, last_applied: str = "2412") -> DataFrame:
    """Arrival state of every month after ``last_applied`` that has a file."""
    month = month_lines(lines).select(*DELIVERY, "kind", "yymm").distinct()
    month = month.filter(F.col("yymm") > F.lit(last_applied))
    per_month = month.groupBy("yymm").agg(
        F.max(F.when(F.col("kind") == "add", F.col("arrived_at"))).alias("add_arrived_at"),
        F.max(F.when(F.col("kind") == "del", F.col("arrived_at"))).alias("del_arrived_at"),
        F.count("*").alias("deliveries"),
    )
    complete = F.col("add_arrived_at").isNotNull() & F.col("del_arrived_at").isNotNull()
    first = _month_index(F.lit(last_applied)) + 1
    # One row per month: the running count covers the month calendar only.
    upto = Window.orderBy("yymm").rowsBetween(Window.unboundedPreceding, 0)
    return (
        per_month.withColumn("complete", complete)
        .withColumn("_done", F.sum(F.col("complete").cast("int")).over(upto))
        .withColumn(
            "ready",
            F.col("complete") & (F.col("_done") == _month_index(F.col("yymm")) - first + 1),
        )
        .select("yymm", "add_arrived_at", "del_arrived_at", "deliveries", "complete", "ready")
    )


def _full_file(lines: DataFrame) -> DataFrame:
    return typed_flags(current_loadable(lines, FULL_FILE))


def _codes_and_towns(lines: DataFrame, full: DataFrame) -> DataFrame:
    """Code and town of every line of ``full``, dealt out so that each pair is in one task."""
    pair = ["zip_code7", "prefecture", "city", "town"]
    return spread(full.select(*pair), *pair, n_rows=for_files(lines, FULL_FILE).count())


def multi_town_flag_check(lines: DataFrame) -> DataFrame:
    """Full-file lines whose several-towns flag disagrees with the file.

    The distinct count is planned as a two-level aggregation (code and
    town first), so a code with very many towns is counted by many tasks.
    """
    full = _full_file(lines)
    towns = _codes_and_towns(lines, full).groupBy("zip_code7").agg(
        F.count_distinct("prefecture", "city", "town").alias("n_towns")
    )
    flag, n = F.col("is_multi_town"), F.col("n_towns")
    wrong = (flag & (n == 1)) | (~flag & (n >= 2))
    return (
        full.join(towns, "zip_code7")
        .filter(wrong)
        .select("line_no", F.col("zip_code7").alias("postal_code"), "is_multi_town", "n_towns")
    )


def multi_zip_flag_check(lines: DataFrame) -> DataFrame:
    """Full-file lines whose several-codes flag disagrees with the file."""
    full = _full_file(lines)
    place = ["prefecture", "city", "town"]
    codes = _codes_and_towns(lines, full).groupBy(*place).agg(F.count_distinct("zip_code7").alias("n_codes"))
    flag, n = F.col("is_multi_zip"), F.col("n_codes")
    wrong = (flag & (n == 1)) | (~flag & (n >= 2))
    return (
        full.join(codes, place)
        .filter(wrong)
        .select("line_no", *place, "is_multi_zip", "n_codes")
    )


def codes_in_file(lines: DataFrame, file_name: str) -> DataFrame:
    """Distinct zip_code7 of every 15-field line of a file (all deliveries)."""
    parsed = parse_lines(lines.filter(F.col("file_name") == file_name))
    return (
        parsed.filter(F.col("n_fields") == 15)
        .select(F.col("zip_code7").alias("postal_code"))
        .filter(F.col("postal_code").isNotNull())
        .distinct()
    )
