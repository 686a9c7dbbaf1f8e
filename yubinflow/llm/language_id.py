"""Language identification by known words, backing off to character n-grams.

The model counts words and character n-grams per language.  A text's score
for a language sums the log frequencies of its words.  A word that no
language knows is scored by its longest n-grams that are known.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yubinflow.llm.shared import pieces, remember_alone, saved

UNDETERMINED = "und"
WORD = 0  # the level of whole words; others are n-gram lengths
LEVELS = (WORD, 4, 3, 2, 1)
_RUNS = re.compile(r"[^\W\d_]+")
_MEMO_CELLS = 2_000_000


def words_of(text: str) -> Iterator[list[str]]:
    """The lower-cased letter runs of a text, a piece at a time."""
    for piece in pieces(text):
        yield _RUNS.findall(piece.lower())


def grams(word: str, level: int) -> list[str]:
    """A word's character n-grams with its ends marked, or the word itself."""
    if level == WORD:
        return [word]
    marked = f"<{word}>"
    return [marked[at : at + level] for at in range(len(marked) - level + 1)]


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams.

    For each level, ``tables`` has the row of every entry and a matrix with a
    column per language.
    """

    languages: list[str]
    tables: dict[int, tuple[dict[str, int], np.ndarray]]
    _memo: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def word_scores(self, words: list[str]) -> np.ndarray:
        """A row of log frequencies per word, from the first level that knows the word.

        Where a word has several known n-grams, their mean counts.  A word
        that no level knows says nothing.
        """
        scores = np.zeros((len(words), len(self.languages)))
        left = range(len(words))
        for level in LEVELS:
            row_of, matrix = self.tables[level]
            known, starts, rows, unknown = [], [], [], []
            for at in left:
                found = [row for gram in grams(words[at], level) if (row := row_of.get(gram)) is not None]
                if found:
                    known.append(at)
                    starts.append(len(rows))
                    rows += found
                else:
                    unknown.append(at)
            if known:
                sizes = np.diff([*starts, len(rows)])
                scores[known] = np.add.reduceat(matrix[rows], starts) / sizes[:, None]
            left = unknown
        return scores

    def _places(self, words: list[str]) -> list[int]:
        # Scores of words that this process has met, up to a fixed size.
        new = {word for word in words if word not in self._memo}
        if self._scores is None or len(self._memo) + len(new) > len(self._scores):
            self._memo.clear()
            new = set(words)
            room = max(len(new), _MEMO_CELLS // len(self.languages))
            self._scores = np.zeros((room, len(self.languages)))
        if new:
            first = len(self._memo)
            self._scores[first : first + len(new)] = self.word_scores(list(new))
            self._memo.update(zip(new, range(first, first + len(new)), strict=True))
        return [self._memo[word] for word in words]

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a text and its share of the probability."""
        total, letters = np.zeros(len(self.languages)), False
        for words in words_of(text or ""):
            letters = letters or any(any(map(str.isalpha, word)) for word in words)
            if words and self.languages:
                places = self._places(words)
                total += self._scores[places].sum(axis=0)
        if not letters or not self.languages:
            return UNDETERMINED, 0.0
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.minimum(total - total[best], 0)).sum())

    def forget(self) -> None:
        self._memo.clear()
        self._scores = None

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "tables": self.tables, "_memo": {}, "_scores": None}


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and n-grams of labelled texts, counted per batch."""
    for batch in batches:
        words: dict[str, Counter] = defaultdict(Counter)
        for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for part in words_of(text):
                words[lang].update(part)
        for lang, counts in words.items():
            for level in LEVELS:
                entries: Counter = Counter()
                for word, n in counts.items():
                    for gram in grams(word, level):
                        entries[gram] += n
                columns = [
                    pa.array([lang] * len(entries), pa.string()),
                    pa.array([level] * len(entries), pa.int32()),
                    pa.array(entries.keys(), pa.string()),
                    pa.array(entries.values(), pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "level", "entry", "n"])


def train(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 1000,
) -> LanguageModel:
    """Learn the languages that label ``docs``.

    Learns from at most ``docs_per_language`` documents of each language,
    chosen by a hash of their id, and keeps all their words and n-grams, so
    the model's size depends on the number of languages and not on the
    table's.  Rows without a text, label or id teach nothing; without any
    labelled row the model knows no language.
    """
    labelled = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    ).where("id is not null and text is not null and lang is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = saved(
        labelled.select("id", "lang").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= docs_per_language).select("id").distinct(),
        "language-sample",
    )
    sample = labelled.join(chosen, "id", "left_semi").select("lang", "text")
    counts = (
        sample.mapInArrow(_count_entries, "lang string, level int, entry string, n long")
        .groupBy("lang", "level", "entry")
        .agg(F.sum("n").alias("n"))
    )
    # At most the entries of docs_per_language texts in each language.
    table = saved(counts, "language-model").toPandas()
    return _model(sorted(table["lang"].unique()), table)


def _model(languages: list[str], table: pd.DataFrame) -> LanguageModel:
    tables = {}
    for level in LEVELS:
        rows = table[table["level"] == level]
        entry_at, entries = pd.factorize(rows["entry"])
        lang_at = np.searchsorted(languages, rows["lang"].to_numpy(str))
        counts = np.full((len(entries), len(languages)), 0.5)  # of what a language lacks
        counts[entry_at, lang_at] = rows["n"]
        totals = np.maximum(1, np.bincount(lang_at, rows["n"], len(languages)))
        tables[level] = ({entry: at for at, entry in enumerate(entries)}, np.log(counts / totals))
    return LanguageModel(languages, tables)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) to every row.

    Reads the text alone, and all of it.  A text that is null or has no letter
    gets ``und`` and score 0, as does every text if the model knows no
    language; of equally likely languages the first in the alphabet wins.
    Columns named like the results are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = [F.col(c) for c in docs.columns if c not in ("lang_pred", "lang_score")]

    def told(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        remember_alone(shared.value)
        for texts in batches:
            found = [shared.value.predict(text.as_py()) for text in texts]
            langs, scores = [lang for lang, _ in found], [score for _, score in found]
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Only texts go to Python, one at a time, and only answers come back.  Called
    # nondeterministic, it isn't run again for a filter on its result.
    tell = F.arrow_udf(told, "lang string, score double").asNondeterministic()
    answered = docs.select(*columns, tell(F.col(text_col)).alias("_told"))
    return answered.select(*columns, F.col("_told.lang").alias("lang_pred"), F.col("_told.score").alias("lang_score"))
