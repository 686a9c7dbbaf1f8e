"""Pack tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; every other document stays whole.
Pieces are spread over many equal groups.  Each group is packed best fit
first and then improved by exchanging pieces between sequences with room
left, so that full ones get fuller until the emptiest are empty.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.llm.shared import saved
from yubinflow.llm.tokens import encoder

PIECES_PER_GROUP = 50_000


def document_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts, cut at ``capacity`` ids: ``doc, piece, start, length, ids_crc32``.

    Each document ends with ``end_id``.  Of a longer one, the first piece is
    the shorter and the others are full.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little")
        for batch in batches:
            found = []
            for doc, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (first, last) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    found.append((doc, piece, first, last - first, zlib.crc32(ids[4 * first : 4 * last])))
            names = ["doc", "piece", "start", "length", "ids_crc32"]
            if found:
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                columns = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc long, piece int, start long, length long, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each size, largest first, where it leaves the least room."""
    rooms: list[int] = []  # distinct amounts of room, ascending
    with_room: dict[int, list[list[int]]] = {}
    bins: list[list[int]] = []
    for size in sorted(sizes, reverse=True):
        at = bisect_right(rooms, size - 1)
        if at < len(rooms):
            room = rooms[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            room, chosen = capacity, []
            bins.append(chosen)
        chosen.append(size)
        if left := room - size:
            if left not in with_room:
                with_room[left] = []
                insort(rooms, left)
            with_room[left].append(chosen)
    return bins


def _best_exchange(target: list[int], room: int, holders: dict[int, set[int]], emptiest: list[int]) -> tuple:
    """The exchange that fills ``target`` most: gain, what leaves it, what enters.

    One piece may enter from any holder, for nothing or for one that leaves;
    or two from the emptiest bin for one.
    """
    best: tuple = (0, (), ())
    for leaves in [0, *set(target)]:
        for enters in range(leaves + room, leaves + best[0], -1):
            if enters in holders:
                best = (enters - leaves, (leaves,) if leaves else (), (enters,))
                break
        if best[0] == room:
            return best
    for first, second in set(combinations(emptiest, 2)):
        for leaves in set(target):
            if best[0] < first + second - leaves <= room:
                best = (first + second - leaves, (leaves,), (first, second))
    return best


class _Holders(dict):
    """Which bins hold a piece of each size."""

    def put(self, size: int, at: int) -> None:
        self.setdefault(size, set()).add(at)

    def drop(self, size: int, at: int) -> None:
        self[size].discard(at)
        if not self[size]:
            del self[size]


def improve(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange pieces between bins with room left until no exchange helps.

    Moves one piece, or exchanges one or two for one, always out of a bin
    that is no fuller than the one it fills up.  Each exchange raises the sum
    of squared fills, so the search ends.  It gathers all room in few bins,
    whose pieces then fit together; bins that run empty are dropped.
    """
    changed = True
    while changed:
        changed = False
        bins = sorted((chosen for chosen in bins if chosen), key=sum, reverse=True)
        holders = _Holders()
        for at, chosen in enumerate(bins):
            for size in chosen if sum(chosen) < capacity else ():
                holders.put(size, at)
        last = len(bins) - 1
        for at, target in enumerate(bins):
            room = capacity - sum(target)
            if not room or not target:
                continue
            for size in set(target):
                holders.drop(size, at)  # from here on, only later bins give
            while room:
                while last > at and not bins[last]:
                    last -= 1
                if last <= at:
                    break
                gain, leaves, enters = _best_exchange(target, room, holders, bins[last])
                if not gain:
                    break
                source = last if len(enters) == 2 else next(iter(holders[enters[0]]))
                donor = bins[source]
                for size in enters:
                    donor.remove(size)
                    target.append(size)
                for size in leaves:
                    target.remove(size)
                    donor.append(size)
                    holders.put(size, source)
                for size in set(enters) - set(donor):
                    holders.drop(size, source)
                room -= gain
                changed = True
    return bins


def pack_sizes(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of the given sizes: each one's bin and its offset there."""
    bins = improve(best_fit(sizes.tolist(), capacity), capacity)
    # Pieces of one size are alike, so hand the places out in order.
    size = np.array([x for chosen in bins for x in chosen], np.int64)
    bin_of = np.repeat(np.arange(len(bins)), [len(chosen) for chosen in bins])
    offset = np.concatenate([np.cumsum([0, *chosen[:-1]]) for chosen in bins]) if bins else size
    places, pieces = np.argsort(size, kind="stable"), np.argsort(sizes, kind="stable")
    result = np.empty((2, len(sizes)), np.int64)
    result[:, pieces] = bin_of[places], offset[places]
    return result[0], result[1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``<id_col>, piece, start, length, ids_crc32,
    sequence_id, offset``.  The pieces of a sequence follow each other without
    gaps from offset 0.  A null or empty text is its end token alone.  Ids may
    be null or repeat, and every row's tokens are packed.
    """
    pieces = saved(document_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "pieces")
    groups = 1 + pieces.count() // PIECES_PER_GROUP

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        # Ordered, so that a task that runs again gives the same sequences.
        group = group.sort_values(["doc", "piece", "ids_crc32"], kind="stable")
        bins, offsets = pack_sizes(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=bins * groups + group["group"], offset=offsets).drop(columns="group")

    schema = "doc long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    # The place in the file keeps rows that repeat from meeting in one group.
    group = F.pmod(F.xxhash64("doc", "piece", "start", "ids_crc32", "_metadata.row_index"), F.lit(groups))
    packed = pieces.withColumn("group", group).groupBy("group").applyInPandas(pack, schema)
    return packed.withColumnRenamed("doc", id_col)
