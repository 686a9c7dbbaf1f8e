"""Align the tokens that two tokenizers make of the same texts, and count the pairs.

Both tokenizers cut a text's bytes into tokens.  Wherever a token of each ends
at the same byte, the text can be cut into groups that hold the same bytes on
both sides.  The two tokens that end a group are linked.  How often an id pair
is linked in a whole corpus says which token of one vocabulary stands for which
of the other, for example to carry embeddings over to a new vocabulary.

Most groups are one token on each side with the same bytes.  The partner of
such a token is known from the vocabularies alone, so these groups are counted
in one vector per task.  Only the other groups are counted as pairs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yubinflow.llm.shared import remember_alone, saved
from yubinflow.llm.tokens import Encoder

# Characters of text that are encoded before their rows are passed on.
_CHARS_AT_ONCE = 1 << 18
# Ids that are compared at once, unless one text alone has more.
_IDS_AT_ONCE = 1 << 17
# Words that each encoder remembers.
_REMEMBERED = 100_000
_SPACED_WORDS = re.compile(r" *[^ ]+| +")
_SPACE = "▁"


class PieceEncoder:
    """A piece model's encoder, with a memory of bounded size for words."""

    def __init__(self, model_file: str, remembered: int = _REMEMBERED):
        self._model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(i) for i in ids]
        self.token_bytes = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace(_SPACE, " ").encode()
            for i, piece in zip(ids, pieces, strict=True)
        ]
        # No token then holds the end of a word and the space after it, so words can be encoded alone.
        self._by_word = not any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
        self._begins = np.array([piece.startswith(_SPACE) for piece in pieces])
        self._remembered = remembered
        self._memo: dict[str, bytes] = {}
        self._altered: set[str] = set()  # words whose tokens don't give their bytes back

    def encode(self, spaced: str) -> bytes | None:
        """The ids of a text given with the space that the model adds, as 32-bit numbers.

        None if the tokens don't give the text's bytes back.
        """
        if not self._by_word:
            [ids] = self._direct([spaced])
            return None if spaced in self._altered else ids
        words = _SPACED_WORDS.findall(spaced)
        new = set(words).difference(self._memo)
        if new:
            plain = [word for word in new if word.rfind(" ") == 0 and len(word) > 1]
            self._memo.update(zip(plain, self._words(plain), strict=True))
            others = list(new.difference(plain))
            self._memo.update(zip(others, self._direct(others), strict=True))
        ids = None if self._altered and not self._altered.isdisjoint(words) else b"".join(map(self._memo.__getitem__, words))
        if len(self._memo) > self._remembered:  # the words that were met first are the frequent ones
            for word in new:
                del self._memo[word]
            self._altered.difference_update(new)
        return ids

    def forget(self) -> None:
        self._memo.clear()
        self._altered.clear()

    def _gives(self, ids: np.ndarray, text: str) -> bool:
        return b"".join([self.token_bytes[i] for i in ids.tolist()]) == text.encode()

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of words with one space before them, from one call for all of them."""
        if not words:
            return []
        joined = "".join(words)
        ids = np.array(self._model.encode(joined[1:]), "<u4")
        if not self._gives(ids, joined):
            return self._direct(words)
        starts = np.flatnonzero(self._begins[ids]).tolist()
        data = ids.tobytes()
        return [data[4 * start : 4 * end] for start, end in zip(starts, [*starts[1:], len(ids)], strict=True)]

    def _direct(self, spaced: list[str]) -> list[bytes]:
        alone = [self._model.piece_to_id(_SPACE)]  # the model adds no space to an empty text
        found = []
        for text in spaced:
            # One text a call: for a list, the model starts threads each time.
            ids = np.array(self._model.encode(text[1:]) if text != " " else alone, "<u4")
            if not self._gives(ids, text):
                self._altered.add(text)
            found.append(ids.tobytes())
        return found


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary.

    Such vocabularies write a visible Latin-1 character as itself and the other
    bytes, in order, as the characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
    return [bytes(byte_of[c] for c in tokenizer.id_to_token(i)) for i in range(tokenizer.get_vocab_size())]


class TokenizerPair:
    """Both tokenizers, their tokens' bytes, and the map between equal tokens."""

    def __init__(self, a_file: str, b_file: str):
        self._a, self._b = Encoder(a_file, _REMEMBERED, names_are_text=True), PieceEncoder(b_file)
        tokenizer = self._a.tokenizer
        if tokenizer.normalizer is not None:
            raise ValueError(f"{a_file} changes texts before it cuts them into tokens")
        a_tokens, b_tokens = byte_level_tokens(tokenizer), self._b.token_bytes
        self._a_sizes, self._b_sizes = (np.array([len(x) for x in tokens]) for tokens in (a_tokens, b_tokens))
        self.n_a, self.n_b = len(a_tokens), len(b_tokens)
        b_ids = {token: i for i, token in reversed(list(enumerate(b_tokens)))}
        self.same = np.array([b_ids.get(token, -1) for token in a_tokens])

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """Both id lists; empty if the pieces don't give the text's bytes back.

        Byte-level tokens always do.
        """
        if not text:
            return b"", b""
        pieces = self._b.encode(" " + text)
        return (b"", b"") if pieces is None else (self._a.encode(" " + text), pieces)

    def forget(self) -> None:
        """Free what only encoding needs; the process may go on with other steps."""
        self._a.forget()
        self._b.forget()

    def group_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which tokens of each side end where one of the other side ends.

        Lists of several texts can follow each other, as both sides of a text
        have the same length in bytes.
        """
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        return np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)


def tokenizer_pair(a_file: str, b_file: str) -> TokenizerPair:
    """This process's pair for two files, shared by all tasks that run in it."""
    shared = _tokenizer_pair(a_file, b_file)
    remember_alone(shared)
    return shared


@cache
def _tokenizer_pair(a_file: str, b_file: str) -> TokenizerPair:
    # Spark runs a task per core, so threads inside a task only get in the way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenizerPair(a_file, b_file)


def encode_both(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text's ids in both vocabularies: ``doc, a_ids, b_ids``, a row per row.

    ``a_file`` is a byte-level tokenizer and ``b_file`` a piece model, which puts
    a space before each text; the first one gets the same space.  Names of
    special tokens in a text are ordinary text.  Both lists are empty for a text
    that is null or empty or that the pieces can't give back byte for byte.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        for batch in batches:
            found, size = [], 0
            for row, (doc, value) in enumerate(zip(*batch.columns, strict=True), 1):
                text = value.as_py()
                found.append((doc.as_py(), *pair.encode(text)))
                size += len(text or "")
                if size > _CHARS_AT_ONCE or row == batch.num_rows:
                    ids, a, b = zip(*found, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _lists(a), _lists(b)], ["doc", "a_ids", "b_ids"])
                    found, size = [], 0

    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, "doc long, a_ids array<int>, b_ids array<int>")


def _lists(rows: tuple[bytes, ...]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(row) // 4 for row in rows)]).astype("int32")
    return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(rows), "<i4"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with a bounded number of A ids, or of one row."""
    for batch in batches:
        ids = np.cumsum(batch.column("a_ids").value_lengths().to_numpy(zero_copy_only=False))
        cuts = [0, *(np.flatnonzero(np.diff(ids // _IDS_AT_ONCE)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(cuts[:-1], cuts[1:], strict=True))


def _numbers(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The joined lists of a column, and where each row's part starts and ends."""
    ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))])
    return column.flatten().to_numpy(zero_copy_only=False), ends.astype("int64")


def count_pairs(encoded: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """How often each id pair is linked in all texts: ``a_id, b_id, links``.

    Of two tokens that end together, the shorter one's bytes end the longer
    one.  The vocabularies alone therefore bound the number of rows (324,302 for
    50,257 byte-level tokens and 32,000 pieces), however large the corpus is.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        pair.forget()
        equal = np.zeros(pair.n_a, "int64")
        names = ["a_id", "b_id", "links"]
        for batch in _parts(batches):
            a, b = (_numbers(column)[0] for column in batch.columns)
            a_cut, b_cut = pair.group_ends(a, b)
            a, b = a[a_cut].astype("int64"), b[b_cut]
            known = pair.same[a] == b
            equal += np.bincount(a[known], minlength=pair.n_a)
            keys, links = np.unique(a[~known] * pair.n_b + b[~known], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys // pair.n_b, keys % pair.n_b, links)], names)
        ids = np.flatnonzero(equal)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (ids, pair.same[ids], equal[ids])], names)

    counted = encoded.select("a_ids", "b_ids").mapInArrow(rows, "a_id long, b_id long, links long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's groups, and how usual its links are in the whole corpus.

    Returns a row per row of ``docs``:

    * the id column, ``n_a`` and ``n_b`` (tokens), ``n_groups`` and ``n_links``;
    * ``n_best``: links whose pair is the most frequent one of its B id, ties included;
    * ``count_sum``: the pair counts of all links, added up;
    * ``groups``: ids as ``a1,a2|b1;a3|b2,b3``, one group after another.

    Texts without tokens (see :func:`encode_both`) have zeros and an empty text.
    The ids are saved once, so no text is encoded twice.
    """
    encoded = saved(encode_both(docs, a_file, b_file, id_col, text_col), "token-ids")
    # Bounded by the vocabularies, see count_pairs.
    counted = count_pairs(encoded, a_file, b_file).toArrow().to_pandas().sort_values(["a_id", "b_id"])
    usual = (counted["links"] == counted.groupby("b_id")["links"].transform("max")).to_numpy()
    pairs = docs.sparkSession.sparkContext.broadcast(
        (counted["a_id"].to_numpy(), counted["b_id"].to_numpy(), counted["links"].to_numpy(), usual)
    )

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(a_file, b_file)
        pair.forget()
        a_known, b_known, links, best = pairs.value
        keys = a_known * pair.n_b + b_known
        marked = [np.array([f"{i}{end}" for i in range(n) for end in ends], object) for n, ends in ((pair.n_a, ",|"), (pair.n_b, ",;"))]
        for batch in _parts(batches):
            (a, a_rows), (b, b_rows) = _numbers(batch.column(1)), _numbers(batch.column(2))
            a_cut, b_cut = pair.group_ends(a, b)
            at = np.searchsorted(keys, a[a_cut].astype("int64") * pair.n_b + b[b_cut])
            groups = _before(a_cut)[a_rows]  # groups before each row
            text = np.empty(len(a) + len(b), object)
            # A group's A ids stand before its B ids, after both sides of all earlier groups.
            text[np.arange(len(a)) + _before_group(b_cut, a_cut)] = marked[0][2 * a + a_cut]
            text[np.arange(len(b)) + _before_group(a_cut, b_cut, own=True)] = marked[1][2 * b + b_cut]
            ends = a_rows + b_rows
            columns = [
                batch.column(0),
                *(pa.array(np.diff(x)) for x in (a_rows, b_rows, groups, groups, _before(best[at])[groups], _before(links[at])[groups])),
                pa.array(["".join(text[s:e].tolist())[:-1] for s, e in zip(ends[:-1], ends[1:], strict=True)], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    schema = "doc long, " + ", ".join(f"{name} long" for name in names[1:-1]) + ", groups string"
    return encoded.mapInArrow(rows, schema).withColumnRenamed("doc", id_col)


def _before(values: np.ndarray) -> np.ndarray:
    """The sum of all values before each place, and of all at the end."""
    return np.concatenate([[0], np.cumsum(values, dtype="int64")])


def _before_group(other_cut: np.ndarray, cut: np.ndarray, own: bool = False) -> np.ndarray:
    """For each token of one side, the other side's tokens in earlier groups, or also in its own."""
    ends = np.concatenate([[0], np.flatnonzero(other_cut) + 1])
    return ends[_before(cut)[:-1] + own]
