"""Feed months (``YYMM``), version dates and expected file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A month string is exactly four ASCII digits YYMM with MM 01-12, meaning
# the year 2000+YY.
VALID_YYMM = r"^[0-9]{2}(0[1-9]|1[0-2])\z"

# Feed file names: the full file and the monthly add and del files.
MONTH_FILE = r"^utf_(add|del)_([0-9]{4})\.(csv|zip)\z"

# Default download location of a source's archives.
DEFAULT_BASE_URI = "https://dl.feed-mirror.invalid/{source_system}/utf/zip/"


def is_valid_yymm(yymm: Column) -> Column:
    """True for a well-formed month string, false otherwise (also NULL)."""
    return F.coalesce(yymm.rlike(VALID_YYMM), F.lit(False))


def previous_month_start(day: Column) -> Column:
    """First day of the month before ``day`` (January gives December)."""
    return F.trunc(F.add_months(F.to_date(day), -1), "MM")


def previous_yymm(day: Column) -> Column:
    """``YYMM`` of the month before ``day``."""
    return F.date_format(previous_month_start(day), "yyMM")


def yymm_start(yymm: Column) -> Column:
    """First day of a valid ``YYMM`` month (NULL when invalid)."""
    return F.when(
        is_valid_yymm(yymm),
        F.make_date(
            (F.lit(2000) + F.substring(yymm, 1, 2).cast("int")),
            F.substring(yymm, 3, 2).cast("int"),
            F.lit(1),
        ),
    )


def previous_month(yymm: Column) -> Column:
    """The month before a valid ``YYMM`` month."""
    return yymm_of_date(F.add_months(yymm_start(yymm), -1))


def yymm_of_date(day: Column) -> Column:
    return F.date_format(day, "yyMM")


def file_kind(file_name: Column) -> Column:
    """'all' for the full file, 'add' or 'del' for a month file, else NULL."""
    return F.when(file_name.isin("utf_ken_all.csv", "utf_ken_all.zip"), F.lit("all")).when(
        file_name.rlike(MONTH_FILE), F.regexp_extract(file_name, MONTH_FILE, 1)
    )


def file_yymm(file_name: Column) -> Column:
    """The four month digits of an add or del file name, else NULL."""
    return F.when(
        file_name.rlike(MONTH_FILE), F.regexp_extract(file_name, MONTH_FILE, 2)
    )


def is_valid_yymm_text(yymm: str) -> bool:
    """Driver-side check of a month string given as an option."""
    return re.fullmatch(r"[0-9]{2}(0[1-9]|1[0-2])", yymm) is not None


def next_yymm(yymm: str) -> str:
    """The calendar month after ``yymm`` (driver-side helper)."""
    year, month = int(yymm[:2]), int(yymm[2:])
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:02d}{month:02d}"


def previous_yymm_text(yymm: str) -> str:
    """The calendar month before ``yymm`` (driver-side helper)."""
    year, month = int(yymm[:2]), int(yymm[2:])
    return f"{year - 1:02d}12" if month == 1 else f"{year:02d}{month - 1:02d}"


def month_range(first: str, last: str) -> list[str]:
    """Calendar months from ``first`` to ``last`` inclusive."""
    out, current = [], first
    while current <= last:
        out.append(current)
        current = next_yymm(current)
    return out


def month_file_names(yymm: str, extension: str = "csv") -> tuple[str, str]:
    return f"utf_add_{yymm}.{extension}", f"utf_del_{yymm}.{extension}"
