"""Sync requests: target month, mode and the archives a run expects.

"Today" is the date of ``requested_at``.  Whether a source's master is
empty is decided from the ledger: it is empty when the source has no
Succeeded run started before the request.  That needs only the first
successful start per source, so requests join a one-row-per-source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.functions.periods import (
    DEFAULT_BASE_URI,
    is_valid_yymm,
    previous_month_start,
    previous_yymm,
)


def target_period(requests: DataFrame) -> DataFrame:
    """Each request's month (named or the previous one) and version date."""
    given = F.col("yymm")
    valid = given.isNull() | is_valid_yymm(given)
    today = F.to_date("requested_at")
    month = F.when(given.isNull(), previous_yymm(today)).when(valid, given)
    return requests.select(
        "request_id",
        month.alias("yymm"),
        previous_month_start(today).alias("version_date"),
        valid.alias("valid"),
    )


def _first_success(runs: DataFrame) -> DataFrame:
    return (
        runs.filter((F.col("status") == "Succeeded") & F.col("started_at").isNotNull())
        .groupBy("source_system")
        .agg(F.min("started_at").alias("_first_ok"))
    )


def resolve_mode(requests: DataFrame, runs: DataFrame) -> DataFrame:
    """Mode and month per request: forced full, named month, empty master or last month.

    An invalid named month gives mode NULL (the request is an error).
    """
    joined = requests.join(_first_success(runs), "source_system", "left")
    given, today = F.col("yymm"), F.to_date("requested_at")
    empty = F.col("_first_ok").isNull() | (F.col("_first_ok") >= F.col("requested_at"))
    forced = F.coalesce(F.col("force_full"), F.lit(False))
    mode = (
        F.when(forced, F.lit("full"))
        .when(given.isNotNull(), F.when(is_valid_yymm(given), F.lit("diff")))
        .when(empty, F.lit("full"))
        .otherwise(F.lit("diff"))
    )
    month = (
        F.when(forced, F.lit(None).cast("string"))
        .when(given.isNotNull(), F.when(is_valid_yymm(given), given))
        .when(empty, F.lit(None).cast("string"))
        .otherwise(previous_yymm(today))
    )
    return joined.select(
        "request_id",
        mode.alias("mode"),
        month.alias("yymm"),
        previous_month_start(today).alias("version_date"),
        "source_system",
    )


def feed_names(
    requests: DataFrame, runs: DataFrame, base_uri: str = DEFAULT_BASE_URI
) -> DataFrame:
    """The archive names and download URIs each request's run expects."""
    resolved = resolve_mode(requests, runs).filter(F.col("mode").isNotNull())
    full = F.array(F.struct(F.lit("all").alias("kind"), F.lit("utf_ken_all.zip").alias("file_name")))
    diff = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"),
                F.concat(F.lit(f"utf_{kind}_"), F.col("yymm"), F.lit(".zip")).alias("file_name"),
            )
            for kind in ("add", "del")
        ]
    )
    names = F.when(F.col("mode") == "full", full).otherwise(diff)
    prefix, suffix = base_uri.split("{source_system}")
    return resolved.select("request_id", "source_system", F.explode(names).alias("_f")).select(
        "request_id",
        F.col("_f.kind").alias("kind"),
        F.col("_f.file_name").alias("file_name"),
        F.concat(F.lit(prefix), F.col("source_system"), F.lit(suffix), F.col("_f.file_name")).alias(
            "source_uri"
        ),
    )
