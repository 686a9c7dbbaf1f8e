"""Encode texts with a ready-made tokenizer, remembering frequent words."""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
from tokenizers import Encoding, Tokenizer

from yubinflow.llm.shared import remember_alone

# Text is cut before a space or line break that follows another character.
# Encoders with a split pattern always cut there too, so the parts' ids
# joined are the ids of the whole.
_CHUNKS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
# Other white space could join a run across such a cut.
_OTHER_SPACE = re.compile(r"[^\S \n]")
# Stands between words that are encoded in one call.  Split patterns cut between
# letters and digits, and no letter gives a digit's id.
_BETWEEN = "0"
# A word of plain or accented letters and the ASCII sign or digit after it.
_WORD_AND_REST = re.compile(r"([ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-@\[-`{-~].*)", re.DOTALL)

# Blanks with a mark between them, and without it.
_MARKED_BLANKS = [(f"{a}\0{b}", a + b) for a in " \n" for b in " \n"]


def chunks_of(text: str) -> list[str]:
    """The parts that ``_CHUNKS`` finds, in half the time for most texts."""
    if "\0" in text:
        return _CHUNKS.findall(text)
    marked = text.replace(" ", "\0 ").replace("\n", "\0\n")
    for cut, whole in _MARKED_BLANKS:
        while cut in marked:
            marked = marked.replace(cut, whole)
    chunks = marked.split("\0")
    return chunks if chunks[0] else chunks[1:]


class Encoder:
    """A tokenizer file's encoder, with a memory of bounded size for chunks of text.

    The name of a special token inside a text gives that token's id, as it does
    in the tokenizer itself, unless ``names_are_text``.
    """

    def __init__(self, tokenizer_file: str, remembered: int = 1_000_000, names_are_text: bool = False):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = names_are_text
        added = self.tokenizer.get_added_tokens_decoder().values()
        self._names = [token.content for token in added if not (names_are_text and token.special)]
        [self._between_id] = self.tokenizer.encode(_BETWEEN, add_special_tokens=False).ids
        self._remembered = remembered
        self._memo: dict[str, bytes] = {}

    @property
    def vocabulary_size(self) -> int:
        return self.tokenizer.get_vocab_size()

    def encode(self, text: str) -> bytes:
        """The ids of a text, without special tokens, as little-endian 32-bit numbers."""
        if _OTHER_SPACE.search(text) or any(name in text for name in self._names):
            return self._direct([text])[0]
        chunks = chunks_of(text)
        memo = self._memo
        new = set(chunks).difference(memo)
        learnt = self._learn(new) if new else new
        ids = b"".join(map(memo.__getitem__, chunks))
        if len(memo) > self._remembered:  # the chunks that were met first are the frequent ones
            for chunk in learnt:
                del memo[chunk]
        return ids

    def forget(self) -> None:
        self._memo.clear()

    def _learn(self, chunks: set[str]) -> set[str]:
        """Remember the ids of new chunks; returns all that is new in the memory."""
        cut = {chunk: found.groups() for chunk in chunks if (found := _WORD_AND_REST.fullmatch(chunk))}
        parts = chunks - cut.keys()
        parts.update(part for pair in cut.values() for part in pair)
        wanted = parts.difference(self._memo)
        words = [part for part in wanted if part.lstrip(" \n").isalpha()]
        others = list(wanted.difference(words))
        self._memo.update(zip(words, self._words(words), strict=True))
        self._memo.update(zip(others, self._direct(others), strict=True))
        self._memo.update((chunk, self._memo[word] + self._memo[rest]) for chunk, (word, rest) in cut.items())
        return wanted | chunks

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of texts that are letters after white space, from one call for all of them."""
        if not words:
            return []
        ids = np.array(self._encode([_BETWEEN.join(words)])[0].ids, "<u4")
        ends = [*np.flatnonzero(ids == self._between_id).tolist(), len(ids)]
        data = ids.tobytes()
        return [data[4 * start : 4 * end] for start, end in zip([0, *(end + 1 for end in ends[:-1])], ends, strict=True)]

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self._encode(texts)]

    def _encode(self, texts: list[str]) -> list[Encoding]:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)


def encoder(tokenizer_file: str) -> Encoder:
    """This process's encoder for a file, shared by all tasks that run in it."""
    shared = _encoder(tokenizer_file)
    remember_alone(shared)
    return shared


@cache
def _encoder(tokenizer_file: str) -> Encoder:
    # Spark runs a task per core, so threads inside a task only get in the way.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(tokenizer_file)
