"""Readable labels for the feed's update status and update reason codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# update_status codes of the feed.
STATUS_LABELS = {
    "0": "unchanged",
    "1": "changed",
    "2": "abolished",
}

# update_reason codes of the feed.
REASON_LABELS = {
    "0": "none",
    "1": "municipal reorganisation",
    "2": "new address system",
    "3": "land readjustment",
    "4": "postal district adjustment",
    "5": "correction",
    "6": "abolished",
}


def _lookup(mapping: dict[str, str], code: Column) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, code)


def status_label(code: Column) -> Column:
    """Label of an exact status code; any other value gives NULL."""
    return _lookup(STATUS_LABELS, code)


def reason_label(code: Column) -> Column:
    """Label of an exact reason code; any other value gives NULL."""
    return _lookup(REASON_LABELS, code)
