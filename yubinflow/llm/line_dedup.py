"""Delete passages of whole lines that repeat an earlier passage.

A run of lines counts as a passage once it has ``min_words`` words.  Every
stretch of lines that just reaches that length is a window, and the line with
its smallest hash is selected as a fingerprint.  Equal windows select the same
line, so a repeated passage always shares a fingerprint with the earlier one.
Only lines selected in two places are extended upwards and downwards.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from yubinflow.llm.shared import saved

FINGERPRINT_SCHEMA = "doc long, line_hash long, around array<struct<first int, last int, run_hash long>>"
_AROUND = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("run_hash", pa.int64())])


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _selected(text: str, min_words: int) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """The text's selected lines: their hash, and the windows that selected them.

    A window is its first line, last line and the hash of all its lines.
    Lines are compared without the white space around them; blank ones don't
    count.  From each line one window grows downwards and one upwards, so
    that together they cover every run of ``min_words`` words to both its ends.
    """
    lines = [(number, line.split()) for number, line in enumerate(text.split("\n"))]
    lines = [(number, words) for number, words in lines if words]
    if sum(len(words) for _, words in lines) < min_words:
        return []
    hashes = [xxhash.xxh64_intdigest(" ".join(words)) for _, words in lines]
    total = np.cumsum([0] + [len(words) for _, words in lines])
    down = np.searchsorted(total, total[:-1] + min_words)  # one past the last line
    up = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    spans = {(first, end) for first, end in enumerate(down.tolist()) if end < len(total)}
    spans |= {(first, last + 1) for last, first in enumerate(up.tolist()) if first >= 0}
    around = defaultdict(list)
    for first, end in spans:
        run = hashes[first:end]
        whole = xxhash.xxh64_intdigest(np.array(run, "<u8").tobytes())
        around[first + run.index(min(run))].append((lines[first][0], lines[end - 1][0], _signed(whole)))
    return [(_signed(hashes[at]), windows) for at, windows in around.items()]


def passage_fingerprints(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """A row per selected line of every text: ``doc, line_hash, around``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if found := _selected(text, min_words):
                    hashes, windows = zip(*found, strict=True)
                    parts = zip(*(window for one in windows for window in one), strict=True)
                    flat = [pa.array(part, kind.type) for part, kind in zip(parts, _AROUND, strict=True)]
                    ends = np.cumsum([0, *map(len, windows)]).astype("int32")
                    around = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(flat, fields=list(_AROUND)))
                    columns = [pa.array([doc] * len(found), pa.int64()), pa.array(hashes, pa.int64()), around]
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "line_hash", "around"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return texts.where("doc is not null and text is not null").mapInArrow(rows, FINGERPRINT_SCHEMA)


def repeated_runs(fingerprints: DataFrame) -> DataFrame:
    """The stretches of lines that occurred before: ``doc, first, last``.

    A line that was selected in one place only can't lie in a repeated passage.
    The others are extended both ways, to each window they were selected in.
    A window is compared with the first occurrence of the same lines, in order
    of document and line.  Comparing every two places of a line one by one
    would find the same, but a line in a million documents has too many pairs.
    """
    met = fingerprints.groupBy("line_hash").agg(F.count("*").alias("n")).where("n > 1").select("line_hash")
    extended = fingerprints.join(met, "line_hash").select("doc", F.inline("around"))
    earliest = extended.groupBy("run_hash").agg(F.min(F.struct("doc", "first", "last")).alias("source"))
    return (
        extended.join(earliest, "run_hash")
        .where("doc > source.doc or (doc = source.doc and first > source.last)")
        .select("doc", "first", "last")
    )


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, cuts: pd.Series) -> pd.Series:
    """Each text without the lines of the given numbers; null stays null."""

    def kept(text: str, cut: np.ndarray) -> str:
        gone = set(cut.tolist())
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)

    return pd.Series([None if cut is None else kept(text, cut) for text, cut in zip(texts, cuts, strict=True)], dtype=object)


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50
) -> DataFrame:
    """Delete from every text the runs of lines that occur earlier in the table.

    A run is deleted, over its whole length, if it has at least ``min_words``
    words and the same lines stand in a document with a smaller id, or further
    up in the same one without overlapping.  Blank lines inside it go with it.
    The first occurrence stays, so every distinct line remains somewhere.

    Returns all rows and columns of ``docs`` with the text changed, plus
    ``lines_removed`` (int; a column of that name is replaced).  A document
    that consists of repeated runs ends with an empty text.  Null and blank
    texts, short texts and rows without an id stay as they are, and rows that
    share an id count as one document.
    """
    fingerprints = saved(passage_fingerprints(docs, id_col, text_col, min_words), "line-fingerprints")
    runs = repeated_runs(fingerprints).select("doc", F.explode(F.sequence("first", "last")).alias("line"))
    cuts = saved(runs.groupBy("doc").agg(F.collect_set("line").alias("cut")), "line-cuts")
    columns = [c for c in docs.columns if c != "lines_removed"]
    # The row stays one column until the end, so that no name in it can clash.
    rows = docs.select(F.struct(*columns).alias("row"))
    # The cuts can be as many as the documents, so they are never sent to every task.
    joined = rows.join(cuts.hint("merge"), F.col("row")[id_col].cast("long") == F.col("doc"), "left")
    text = F.col("row")[text_col]
    # Only texts that change go through Python.
    shorter = _without_lines(F.when(F.col("cut").isNotNull(), text), "cut")
    changed = F.when(F.col("cut").isNull(), text).otherwise(shorter)
    return joined.select(
        *[(changed if c == text_col else F.col("row")[c]).alias(c) for c in columns],
        F.when(F.col("cut").isNull(), 0).otherwise(F.size("cut")).alias("lines_removed"),
    )
