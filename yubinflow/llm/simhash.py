"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has eight bytes.  Two fingerprints that differ in at most
``max_distance`` bits differ in at most as many bytes, so a minimum number
of bytes must agree at the same position.  An inverted index over positional
bytes finds the pairs that reach that minimum; each is then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yubinflow.llm.components import component_labels
from yubinflow.llm.shared import saved

HASH_SEED = 42
BYTES = 8
# Posting lists up to this length are compared pair by pair; members of
# longer ones are linked through common neighbours, in linear work.
PAIRWISE_LIST = 64
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as an unsigned number.

    A bit is set if more than half the shingles' hashes have it.  A text
    with fewer words than a shingle is one shingle; one without words has
    fingerprint zero.
    """
    words = (text or b"").lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    count = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:count], ends[len(words) - count :]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _SHINGLES_AT_ONCE):
        block = slice(at, at + _SHINGLES_AT_ONCE)
        hashes = np.array(
            [
                xxhash.xxh64_intdigest(joined[start:end], HASH_SEED)
                for start, end in zip(starts[block].tolist(), ends[block].tolist(), strict=True)
            ],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """One row per document: ``id`` and its fingerprint ``print`` as a signed long."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x, shingle_words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "print"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(rows, "id long, print long")


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _byte_masks(kept: int) -> list[Column]:
    """A mask for every choice of ``kept`` of the eight byte positions."""
    return [
        F.lit(_signed(sum(0xFF << 8 * place for place in places))) for places in combinations(range(BYTES), kept)
    ]


def _bit_flips(most: int) -> list[int]:
    """Every way to change up to ``most`` of the 64 bits."""
    return [
        _signed(sum(1 << bit for bit in bits)) for n in range(most + 1) for bits in combinations(range(64), n)
    ]


def similar_prints(prints: DataFrame, max_distance: int) -> DataFrame:
    """Edges ``a, b`` that connect all distinct ``prints(node, print)`` within reach.

    Nodes are connected by the edges exactly if they are connected by pairs
    that differ in at most ``max_distance`` bits.  Each print is posted under
    every choice of as many positional bytes as two similar prints must share,
    so a pair meets exactly if it shares the minimum, and nothing is tallied.

    Lists of up to 64 prints give their pairs.  Longer ones come from large
    groups of near copies, where pairs would grow with the square of the
    group; there each print names all points within half the distance.  Two
    prints within the whole distance always have such a point in common, and
    prints with a common point are never further apart, so linking each
    point's prints to its smallest one loses and invents nothing.
    """
    least_shared = BYTES - max_distance
    difference = F.col("x.print").bitwiseXOR(F.col("y.print"))
    choices = F.array(*[F.col("print").bitwiseAND(mask) for mask in _byte_masks(least_shared)])
    posts = prints.select("node", "print", F.posexplode(choices).alias("places", "bytes"))
    lists = posts.groupBy("places", "bytes").agg(F.count("*").alias("n")).where("n > 1")
    # Files of fingerprints are small, but have 70 posts for each.  By the files'
    # size Spark would send all posts to every task, so the joins here are told
    # to shuffle both sides.
    met = saved(posts.join(lists.hint("merge"), ["places", "bytes"]), "postings")

    short = met.where(F.col("n") <= PAIRWISE_LIST)
    pairs = (
        short.alias("x")
        .join(short.alias("y").hint("merge"), ["places", "bytes"])
        .where("x.node < y.node")
        .where(F.bit_count(difference) <= max_distance)
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    )

    flips = F.array(*[F.lit(flip) for flip in _bit_flips(max_distance // 2)])
    crowded = met.where(F.col("n") > PAIRWISE_LIST).select("node", "print").distinct()
    points = crowded.select("node", F.explode(flips).alias("flip"), "print").select(
        "node", F.col("print").bitwiseXOR(F.col("flip")).alias("point")
    )
    lowest = points.groupBy("point").agg(F.min("node").alias("low"), F.count("*").alias("n")).where("n > 1")
    stars = points.join(lowest.hint("merge"), "point").where("node > low").select("low", "node")
    return pairs.union(stars).distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Group documents whose fingerprints are linked by few differing bits.

    Returns one row per input row: ``<id_col>``, ``print`` (the fingerprint
    as a signed long) and ``component`` (the smallest id reachable over links,
    the row's own included).  ``max_distance`` is even, from 0 to 6.

    Null and blank texts have fingerprint zero and are linked like others.
    Rows with equal ids or texts share a group.  A row without an id gets the
    group of its fingerprint, null if no row with an id has it.  Other columns
    are ignored, and an empty table gives an empty result.
    """
    if max_distance not in (0, 2, 4, 6):
        raise ValueError("max_distance must be 0, 2, 4 or 6")
    rows = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("id").alias("node")), "prints")
    labels = component_labels(similar_prints(prints.where("node is not null"), max_distance))
    groups = prints.join(labels.hint("merge"), "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return rows.join(groups.hint("merge"), "print").select(F.col("id").alias(id_col), "print", "component")
