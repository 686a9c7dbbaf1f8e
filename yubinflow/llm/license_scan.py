"""Find licence notices in texts by comparing word pairs with templates.

A passage and a template are compared by the Dice coefficient of their
multisets of neighbouring words, after both are normalised.  The coefficient
bounds a passage's length and how many pairs it must share, so most templates
and starting points are ruled out without a comparison.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.llm.license_templates import TEMPLATES
from yubinflow.llm.shared import pieces

# Up to so many words, a wording's names and versions must all be there.
SHORT = 20
_ANY_NOTICE = frozenset(
    "a an and at be by can distributed file found generic governed identifier in international is license licensed of or "
    "released rights software source spdx style terms that the this to under universal unported use v version work".split()
)
_WORD = re.compile(r"[a-z]+|\d+(?:\.\d+)*")


def normalised(text: str) -> list[str]:
    """The words and version numbers of a text, in lower case, one spelling of licence."""
    return _WORD.findall(text.lower().replace("licence", "license").replace("'", ""))


def pairs(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:], strict=False))


class Template(NamedTuple):
    """A wording: its licence, word pairs and their number, and words that a passage must have."""

    license: str
    counts: Counter
    size: int
    needed: frozenset[str]


class Match(NamedTuple):
    """A passage like a template, from its first to its last word pair."""

    weight: int
    dice: float
    license: str
    first: int
    last: int


class LicenseMatcher:
    """Templates ready for comparison at one least coefficient, above 0."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], least: float):
        self.least = least
        self.templates = []
        for name, texts in templates.items():
            for words in map(normalised, texts):
                needed = frozenset(words) - _ANY_NOTICE if len(words) <= SHORT else frozenset()
                self.templates.append(Template(name, pairs(words), len(words) - 1, needed))
        self.known = Counter(pair for template in self.templates for pair in template.counts)
        # A passage that is similar enough shares so many pairs that it has one of the template's rarest.
        self.rare: dict[tuple[str, str], list[int]] = {}
        for at, template in enumerate(self.templates):
            spare = template.size - self._least_shared(template)
            for pair in sorted(template.counts, key=lambda pair: (self.known[pair], pair)):
                self.rare.setdefault(pair, []).append(at)
                spare -= template.counts[pair]
                if spare < 0:
                    break

    def _least_shared(self, template: Template) -> int:
        return max(1, math.ceil(self.least * template.size / (2 - self.least) - 1e-9))

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence notices in a text: name, coefficient, first and last line.

        A notice may start and end anywhere in a line.  Of overlapping finds
        the one counts that shares most word pairs, less those not shared.
        """
        places: dict[tuple[str, str], list[int]] = {}
        count, before = 0, []
        for piece in pieces(text or ""):
            words = before + normalised(piece)
            for at, pair in enumerate(zip(words, words[1:], strict=False), count):
                if pair in self.known:
                    places.setdefault(pair, []).append(at)
            count += max(0, len(words) - 1)
            before = words[-1:]
        total = sum(map(len, places.values()))
        found: list[Match] = []
        for at in {at for pair in places for at in self.rare.get(pair, ())}:
            template = self.templates[at]
            least = self._least_shared(template)
            if total >= least and sum(min(n, len(places.get(pair, ()))) for pair, n in template.counts.items()) >= least:
                found += self._passages(template, sorted((place, pair) for pair in template.counts for place in places.get(pair, ())))
        kept: list[Match] = []
        for match in sorted(found, key=lambda match: (-match.weight, -match.dice, match.license, match.first)):
            # Neighbouring pairs share a word.
            at = bisect_left(kept, match.first, key=lambda other: other.first)
            if (at == 0 or kept[at - 1].last + 1 < match.first) and (at == len(kept) or match.last + 1 < kept[at].first):
                kept.insert(at, match)
        if not kept:
            return []
        ends = list(accumulate(len(normalised(line)) for line in (text or "").split("\n")))
        return [(m.license, m.dice, bisect_right(ends, m.first), bisect_right(ends, m.last + 1)) for m in kept]

    def _passages(self, template: Template, hits: list[tuple[int, tuple[str, str]]]) -> Iterator[Match]:
        """All separate passages like the template, from the places of its word pairs.

        If no passage from one place on is similar enough, the shortfall says
        how many places further the next one can start at the earliest.
        """
        at = 0
        while at < len(hits):
            end, short = self._best(template, hits, at, 1, len(hits))
            if end is None:
                start = hits[at][0] + max(1, math.ceil(short - 1e-6))
                at = bisect_left(hits, start, lo=at + 1, key=lambda hit: hit[0])
                continue
            first, last, score = at, end[0], end[1:]
            while True:  # fit start and end in turn
                (first, *_), _ = self._best(template, hits, last, -1, at - 1)
                (last, *fitted), _ = self._best(template, hits, first, 1, len(hits))
                if fitted[0] <= score[0]:
                    break
                score = fitted
            yield Match(fitted[1], fitted[0], template.license, hits[first][0], hits[last][0])
            at = last + 1

    def _best(self, template: Template, hits: list, at: int, step: int, stop: int) -> tuple[tuple[int, float, int] | None, float]:
        """The most similar passage from one hit on: its other end, coefficient and weight.

        Also by how many words the start must move before one can be similar enough.
        """
        half, size = self.least / 2, template.size
        longest = (2 - self.least) * size / self.least + 1e-9
        left, shared, best, short = dict(template.counts) if size <= SHORT else {}, 0, None, math.inf
        missing = set(template.needed)
        for other in range(at, stop, step):
            place, pair = hits[other]
            length = abs(place - hits[at][0]) + 1
            if length > longest:
                break
            n = left.get(pair)
            if n is None:
                n = template.counts[pair]
            if n:
                shared += 1
                left[pair] = n - 1
            missing.difference_update(pair)
            short = min(short, (half * (size + length) - shared) / half)
            score = 2 * shared / (size + length)
            if score >= self.least and not missing and (best is None or score > best[1]):
                best = (other, score, 3 * shared - size - length)
        return best, min(short, half * (size + longest) - shared)


@lru_cache(maxsize=4)
def _matcher(templates: tuple[tuple[str, tuple[str, ...]], ...], least: float) -> LicenseMatcher:
    """One matcher per process, as making it takes longer than reading a small part."""
    return LicenseMatcher(dict(templates), least)


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least: float = 0.8,
    templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
) -> DataFrame:
    """One row per row of ``docs``: its id and ``licenses``, an array of
    ``license, dice, first_line, last_line`` in text order, lines from 0.

    A notice is found, wherever it starts in a line, if its Dice coefficient
    with a template is ``least`` or more.  Short ones must also have the names
    and versions of the template.  The template that fits best counts, and of
    equal ones the first by name.  Null and empty texts have no notices.  Ids may be null or repeat.
    """
    notice = pa.struct([("license", pa.string()), ("dice", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())])
    names = ("license", "dice", "first_line", "last_line")
    wordings = tuple((name, tuple(texts)) for name, texts in templates.items())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _matcher(wordings, least)
        for batch in batches:
            found = [[dict(zip(names, x, strict=True)) for x in matcher.find(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(notice))], [id_col, "licenses"])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    return texts.mapInArrow(rows, f"`{id_col}` long, licenses array<struct<license string, dice double, first_line int, last_line int>>")
