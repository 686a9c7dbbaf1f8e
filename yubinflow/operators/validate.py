"""Line-level checks of the feed: load rejects, format warnings, typing.

All functions take the raw feed lines (``file_name, line_no, byte_offset,
line, arrived_at``) and return DataFrames; nothing is collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yubinflow.functions.codes import reason_label, status_label
from yubinflow.schemas import FLAG_FIELDS, KANA_FIELDS, LANDED_FIELDS
from yubinflow.sources.feed import (
    current_lines,
    loadable,
    parse_lines,
    reject_reason,
    unique_lines,
)

# Documented formats the load does not enforce.
FIVE_DIGITS = r"^[0-9]{5}\z"
OLD_CODE = r"^([0-9]{3}  |[0-9]{5})\z"
SEVEN_DIGITS = r"^[0-9]{7}\z"
# Full-width katakana U+30A1-U+30FA and the prolonged sound mark U+30FC.
NOT_KANA = "[^ァ-ヺー]"
STATUS_CODES = ["0", "1", "2"]
REASON_CODES = ["0", "1", "2", "3", "4", "5", "6"]


def _breaches() -> list[tuple[str, Column]]:
    """(column, breach condition) for every unenforced format."""
    return [
        ("local_government_code", ~F.col("local_government_code").rlike(FIVE_DIGITS)),
        ("old_zip_code5", ~F.col("old_zip_code5").rlike(OLD_CODE)),
        ("zip_code7", ~F.col("zip_code7").rlike(SEVEN_DIGITS)),
        *[(c, F.col(c).rlike(NOT_KANA)) for c in KANA_FIELDS],
        ("update_status", ~F.col("update_status").isin(*STATUS_CODES)),
        ("update_reason", ~F.col("update_reason").isin(*REASON_CODES)),
    ]


def warning_condition() -> Column:
    """A loadable line breaks a documented format (the quality summary's set)."""
    conds = [c for name, c in _breaches() if name != "old_zip_code5"]
    return reduce(lambda a, b: a | b, conds)


def reject_rows(lines: DataFrame) -> DataFrame:
    """Lines that would fail the load, with position and first reason."""
    parsed = parse_lines(unique_lines(lines)).withColumn("reason", reject_reason())
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "arrived_at", "line_no", "byte_offset", "reason"
    )


def check_formats(lines: DataFrame) -> DataFrame:
    """One row per loadable line and breached format, with the raw value."""
    parsed = loadable(parse_lines(unique_lines(lines)))
    items = F.array_compact(
        F.array(
            *[
                F.when(cond, F.struct(F.lit(name).alias("column"), F.col(name).alias("value")))
                for name, cond in _breaches()
            ]
        )
    )
    return parsed.select(
        "file_name", "arrived_at", "line_no", F.explode(items).alias("_b")
    ).select("file_name", "arrived_at", "line_no", "_b.column", "_b.value")


def typed_flags(df: DataFrame) -> DataFrame:
    """The four 0/1 flags as booleans: '1' true, '0' false, anything else NULL."""
    return df.withColumns(
        {
            c: F.when(F.col(c) == "1", F.lit(True)).when(F.col(c) == "0", F.lit(False))
            for c in FLAG_FIELDS
        }
    )


def type_landed(lines: DataFrame) -> DataFrame:
    """Latest deliveries' 15-field lines with flags typed as booleans."""
    parsed = current_lines(lines).filter(F.col("n_fields") == 15)
    return typed_flags(parsed).select("file_name", "arrived_at", "line_no", *LANDED_FIELDS)


def decode_update_codes(lines: DataFrame) -> DataFrame:
    """Readable labels for the update codes of every 15-field line."""
    parsed = parse_lines(unique_lines(lines)).filter(F.col("n_fields") == 15)
    return parsed.select(
        "file_name",
        "arrived_at",
        "line_no",
        "update_status",
        status_label(F.col("update_status")).alias("status_label"),
        "update_reason",
        reason_label(F.col("update_reason")).alias("reason_label"),
    )


def status_file_mismatch(lines: DataFrame) -> DataFrame:
    """Abolished rows in add files and non-abolished rows in del files."""
    parsed = current_lines(lines).filter(F.col("n_fields") == 15)
    name, status = F.col("file_name"), F.col("update_status")
    wrong = (name.startswith("utf_add_") & status.eqNullSafe("2")) | (
        name.startswith("utf_del_") & ~status.eqNullSafe("2")
    )
    return parsed.filter(wrong).select("file_name", "line_no", "update_status", "update_reason")
