"""Quality rules as a ledger: measure each text once, decide as often as needed.

Every rule has a bit.  The ledger stores each document's measurements and the
bits of the rules it fails.  A policy is a named set of rules; applying one,
or asking what a rule adds to it, reads the bits and never the texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yubinflow.llm.shared import pieces

SYMBOLS = "#*$%&|<>"
_SPACE = " \t\n\v\f\r"
_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_upper", "n_letters")

# A rule's place in this list is its bit, so new rules only join at the end.
# Each is a condition under which a document fails; shares are of its words,
# word characters, lines or letters.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_lines >= 5 and 100 * n_dup_lines > 30 * n_lines"),
    ("odd_word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    ("mostly_capitals", "n_letters >= 50 and 100 * n_upper > 40 * n_letters"),
    ("few_distinct_words", "n_words >= 50 and 100 * n_distinct_words < 10 * n_words"),
    ("few_letters", "100 * n_letters < 50 * word_chars"),
)
BITS = {name: 1 << at for at, (name, _) in enumerate(RULES)}

# Versions stay as they are once used; a change of mind is a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_passages"),
    "v1": ("few_words", "repeated_passages", "many_symbols", "repeated_lines", "odd_word_length", "mostly_capitals", "few_distinct_words"),
    "v2": tuple(BITS),
}


def _repeated_words(words: np.ndarray) -> int:
    """How many words lie in a five-word window that occurs more than once."""
    n = len(words) - _WINDOW + 1
    if n < 2:
        return 0
    window = words[:n].astype(np.int64)
    for step in range(1, _WINDOW):
        # Number the windows so far, then add one more word: numbers stay exact.
        _, window = np.unique(window * (len(words) + 1) + words[step : step + n], return_inverse=True)
    again = np.bincount(window)[window] > 1
    inside = np.zeros(len(words) + 1, np.int64)
    np.add.at(inside, np.flatnonzero(again), 1)
    np.add.at(inside, np.flatnonzero(again) + _WINDOW, -1)
    return int((np.cumsum(inside) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The text's measurements, in the order of ``MEASURES``."""
    text = text or ""
    number: dict[bytes, int] = {}
    words = np.array([number.setdefault(word, len(number)) for word in text.encode().split()], np.int64)
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    letters = upper = 0
    for piece in pieces(text):
        found = "".join(re.findall(r"[^\W\d_]+", piece))
        letters += len(found)
        upper += len(re.findall(r"[A-ZÀ-ÖØ-Þ]", found)) if found.isascii() else sum(map(str.isupper, found))
    return (
        len(words),
        len(text) - sum(map(text.count, _SPACE)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(number),
        upper,
        letters,
    )


def failed_bits() -> Column:
    """The bits of all rules that a row of measurements fails."""
    bits = [F.when(F.expr(condition), F.lit(BITS[name])).otherwise(F.lit(0)) for name, condition in RULES]
    result = bits[0]
    for bit in bits[1:]:
        result = result.bitwiseOR(bit)
    return result.cast("long")


def quality_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measure every text once: id, the ``MEASURES``, and ``failed`` (bits of failed rules).

    Null and blank texts have no words and fail for it.  Ids may be null or
    repeat; other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measured = np.array([measure(text) for text in batch.column(1).to_pylist()], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, measured.T)], [id_col, *MEASURES])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    schema = ", ".join([f"`{id_col}` long", *(f"{name} long" for name in MEASURES)])
    return texts.mapInArrow(rows, schema).withColumn("failed", failed_bits())


def policy_bits(policy: str) -> int:
    return sum(BITS[rule] for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of a policy's rules."""
    return F.col("failed").bitwiseAND(F.lit(policy_bits(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule contributes to a policy: ``rule, n_failed, n_only``.

    ``n_only`` counts documents that the policy would keep without this rule.
    Equal bits are counted together first, so the sums run over a few rows.
    """
    bits = F.col("failed").bitwiseAND(F.lit(policy_bits(policy)))
    combinations = ledger.groupBy(bits.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule).alias("rule"), F.lit(BITS[rule]).cast("long").alias("bit")) for rule in POLICIES[policy]])
    has = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        combinations.select("bits", "n", F.explode(rules).alias("r"))
        .groupBy("r.rule")
        .agg(
            F.coalesce(F.sum(F.when(has, F.col("n"))), F.lit(0)).alias("n_failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only"),
        )
    )
