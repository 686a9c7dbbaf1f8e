"""Find stretches of a text that repeat the same words over and over, and collapse them.

Words that are equal at a distance of one period lie on a diagonal.  A run of at
least four repeats has a stretch of at least three periods on its diagonal, so it
holds two equal word sequences of a length that only depends on the period.  Those
sequences are looked up for a range of periods at a time, from short to long, and
each pair of neighbouring occurrences is the seed of a run that is then extended to
both sides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(r"[^ \t-\r]+")
# Words that are searched together, unless one text alone has more.
_WORDS_AT_ONCE = 500_000

REPEATS = 4


def _repeated(names: np.ndarray, width: int, wider: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Name all sequences of ``wider`` words that occur twice, from those of ``width`` words.

    ``names`` has a number for each place where a sequence starts that occurs
    elsewhere, else -1.  Returns the wider names, and each place with its next one.
    """
    shift = wider - width
    at = np.flatnonzero((names[: len(names) - shift] >= 0) & (names[shift:] >= 0))
    both = names[at] * len(names) + names[at + shift]
    order = np.argsort(both, kind="stable")
    at, both = at[order], both[order]
    same = both[1:] == both[:-1]
    again = np.append(same, False)[: len(at)] | np.insert(same, 0, False)[: len(at)]
    found = np.full(len(names), -1)
    found[at[again]] = np.insert(np.cumsum(~same), 0, 0)[: len(at)][again]
    return found, at[:-1][same], at[1:][same]


def _equal_ahead(one: np.ndarray, other: np.ndarray) -> int:
    """How many values two arrays have in common at their start."""
    at, size, end = 0, 64, min(len(one), len(other))
    while at < end:
        stop = min(at + size, end)
        differ = one[at:stop] != other[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, size = stop, 2 * size
    return end


def find_runs(words: np.ndarray, longest: int, min_length: int = 6) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` in word numbers that no two texts share.

    A run is a longest stretch in which words one period apart are equal, with
    at least ``min_length`` words and four periods.  ``longest`` is the length
    of the longest text.
    """

    def overlap(lag: int) -> int:
        """The least number of equal pairs at this distance that a run has."""
        return max(min_length, REPEATS * lag) - lag

    runs = []
    covered: dict[int, int] = {}  # per distance, where the last extended stretch ends
    names, width, low = words.astype("int64"), 1, 1
    while low * REPEATS <= longest and (names >= 0).any():
        seed = min(overlap(lag) for lag in range(low, max(low, min_length // REPEATS + 1) + 1))
        while width < seed:
            wider = min(seed, 2 * width)
            names, first, second = _repeated(names, width, wider)
            width = wider
        # Up to this distance, neighbouring occurrences lie exactly one period apart.
        high = (seed + 1) // 2
        lags = second - first
        near = np.flatnonzero((lags >= low) & (lags <= high))
        near = near[np.argsort(first[near], kind="stable")]
        for start, lag in zip(first[near].tolist(), lags[near].tolist(), strict=True):
            if start < covered.get(lag, 0):
                continue
            end = start + _equal_ahead(words[start:], words[start + lag :])
            start -= _equal_ahead(words[:start][::-1], words[: start + lag][::-1])
            covered[lag] = end
            length = end - start + lag
            if length >= max(min_length, REPEATS * lag):
                runs.append((start, length, lag))
        low = high + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _searched(texts: list[list[str]], min_length: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """Each text's runs, and the text with one period left of each."""
    sizes = np.array([len(words) for words in texts])
    joined = [word for words in texts for word in words]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    runs: list[tuple[int, int, int]] = []
    if joined:
        numbers, known = pd.factorize(np.array(joined, object))
        in_text = np.repeat(np.arange(len(texts)), sizes) * len(known) + numbers
        runs = find_runs(pd.factorize(in_text)[0], int(sizes.max()), min_length)
    edges = np.zeros(len(joined) + 1, "int64")
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    repeated = np.cumsum(edges) > 0
    owners = np.searchsorted(starts, [start for start, _, _ in runs], "right") - 1
    own: dict[int, list[tuple[int, int, int]]] = {}
    for owner, (start, length, period) in zip(owners.tolist(), runs, strict=True):
        own.setdefault(owner, []).append((start - int(starts[owner]), length, period))
    for number, words in enumerate(texts):
        if number in own:
            gone = repeated[starts[number] : starts[number + 1]].tolist()
            words = [word for word, left_out in zip(words, gone, strict=True) if not left_out]
        yield own.get(number, []), " ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_length: int = 6) -> DataFrame:
    """Every document's runs of repeated words, and its text without the repeats.

    Returns the id column, ``runs`` (start as a word number from 0, length and
    period in words, by start and period) and ``collapsed``: the words that are
    left when each run keeps its first period, joined by single spaces.

    A null text counts as empty: no runs and an empty text.  A row gives a row,
    also if its id is null or repeated.  Overlapping runs are all listed.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for row, (doc, text) in enumerate(zip(batch.column(0), batch.column(1), strict=True), 1):
                ids.append(doc.as_py())
                texts.append(_WORD.findall(text.as_py() or ""))
                size += len(texts[-1])
                if size > _WORDS_AT_ONCE or row == batch.num_rows:
                    runs, collapsed = zip(*_searched(texts, min_length), strict=True)
                    listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
                    columns = [pa.array(ids, pa.int64()), pa.array(listed, kind), pa.array(collapsed, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, ["doc", "runs", "collapsed"])
                    ids, texts, size = [], [], 0

    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(rows, "doc long, runs array<struct<start long, length long, period long>>, collapsed string")
    return found.withColumnRenamed("doc", id_col)
