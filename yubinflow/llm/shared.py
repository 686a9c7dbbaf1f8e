"""Small helpers that several corpus operators use."""

from __future__ import annotations

import weakref
from collections.abc import Iterator
from typing import Protocol

from pyspark.sql import DataFrame

from yubinflow.session import scratch_location


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, know the
    real size of the table, and never compute it twice.
    """
    path = scratch_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Remembering(Protocol):
    """What keeps words in memory to be faster, and can do without them."""

    def forget(self) -> None: ...


_last_remembering: list[weakref.ref[Remembering]] = []


def remember_alone(owner: Remembering | None) -> None:
    """Let what another operator remembers in this process be forgotten.

    Spark's Python workers outlive their tasks.  Without this, a worker would hold
    the words of every operator that it has ever run.  A step that remembers nothing
    itself has no ``owner``.
    """
    last = _last_remembering[0]() if _last_remembering else None
    if last is not None and last is not owner:
        last.forget()
    _last_remembering[:] = [] if owner is None else [weakref.ref(owner)]


def pieces(text: str, size: int = 1_000_000) -> Iterator[str]:
    """Cut a text into pieces of about ``size`` characters, between words.

    Only a single word longer than ``size`` is itself cut.
    """
    start = 0
    while len(text) - start > size:
        end = start + size
        cut = max(text.rfind(" ", start, end), text.rfind("\n", start, end))
        if cut > start:
            end = cut
        yield text[start:end]
        start = end
    yield text[start:] if start else text
