"""Find secrets in texts, also where they are encoded, even several times over.

Lines that hold URL or Unicode escapes, base64 or compressed data go to a
worklist, those over which base64 is wrapped together.  Each layer is scanned, unwrapped in every way that applies, and the
results join the worklist until nothing new appears.  Every character of a
layer remembers which characters of the text it came from.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yubinflow.llm.shared import pieces

# Kind, pattern, the group whose length counts, and its least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KIND_ORDER = {kind: at for at, (kind, *_) in enumerate(KINDS)}
_ASSIGNED = ("password", "passwd", "secret", "token", "api")
_ENCODED = re.compile(r"%[0-9A-Fa-f]{2}|\\[ux][0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{16}")
_URL = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_UNICODE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
# Base64 digits, also over several lines.
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]++(?:[ \t\r]*+\n[ \t]*+[A-Za-z0-9+/_-]++)*+={0,2}")
_DIGITS = re.compile(r"[A-Za-z0-9+/_-]+")
_ONLY_BASE64 = re.compile(r"[ \t]*+[A-Za-z0-9+/_-]++={0,2}[ \t\r]*+")
_STANDARD = str.maketrans("-_", "+/")
# No secret, and no base64 worth decoding, is shorter.
_SHORTEST = 16
_TEXT = re.compile(r"[^\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f\ud800-\udfff]{%d,}" % _SHORTEST)
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
_BLOCK = 1 << 20


class Layer(NamedTuple):
    """A text and, for each of its characters, the span of the original it came from."""

    text: str
    starts: Sequence[int]
    ends: Sequence[int]
    path: str


def find_kinds(text: str) -> list[tuple[str, int, int]]:
    """The plain secrets of one text: kind, start and end."""
    found = []
    lower = text.lower()
    for kind, pattern, group, least in KINDS:
        if kind == "assign" and not any(word in lower for word in _ASSIGNED):
            continue
        found += [(kind, *m.span()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def _readable(data: bytes) -> str | None:
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text if all(ch.isprintable() or ch in "\t\r\n" for ch in text) else None


class Decoded(NamedTuple):
    """A decoded part of a layer: where it stood, its text, and the place of each character."""

    start: int
    end: int
    text: str
    spans: list[tuple[int, int]]


def _replace(layer: Layer, found: Iterable[Decoded], name: str) -> Iterator[Layer]:
    """The layer with all decoded parts in place, if there are any."""
    parts, starts, ends, at = [], array("q"), array("q"), 0
    for part in found:
        parts += [layer.text[at : part.start], part.text]
        starts.extend(layer.starts[at : part.start])
        starts.extend(array("q", [layer.starts[first] for first, _ in part.spans]))
        ends.extend(layer.ends[at : part.start])
        ends.extend(array("q", [layer.ends[last - 1] for _, last in part.spans]))
        at = part.end
    if parts:
        starts.extend(layer.starts[at:])
        ends.extend(layer.ends[at:])
        yield Layer("".join([*parts, layer.text[at:]]), starts, ends, f"{layer.path}>{name}".lstrip(">"))


def _escapes(text: str, pattern: re.Pattern, decode) -> Iterator[Decoded]:
    for m in pattern.finditer(text):
        if decoded := decode(m[0]):
            yield Decoded(*m.span(), decoded[0], [(m.start() + first, m.start() + last) for first, last in decoded[1]])


def _from_url(run: str) -> tuple[str, list[tuple[int, int]]] | None:
    text = _readable(bytes.fromhex(run.replace("%", "")))
    if text is None:
        return None
    spans, at = [], 0
    for ch in text:
        width = 3 * len(ch.encode())
        spans.append((at, at + width))
        at += width
    return text, spans


def _from_unicode(run: str) -> tuple[str, list[tuple[int, int]]] | None:
    text, spans = "", []
    for m in re.finditer(r"\\(?:u([0-9A-Fa-f]{4})|x([0-9A-Fa-f]{2}))", run):
        code = int(m[1] or m[2], 16)
        if 0xDC00 <= code < 0xE000 and text and "\ud800" <= text[-1] < "\udc00":
            text = text[:-1] + chr(0x10000 + ((ord(text[-1]) & 0x3FF) << 10 | code & 0x3FF))
            spans[-1] = (spans[-1][0], m.end())
        else:
            text += chr(code)
            spans.append(m.span())
    return None if any(0xD800 <= ord(ch) < 0xE000 for ch in text) else (text, spans)


def _base64_runs(text: str) -> Iterator[tuple[str, Sequence[int], int]]:
    """Base64 digits without the line breaks between them, the place of each, and the end of the padding."""
    for m in _BASE64.finditer(text):
        if m.end() - m.start() < _SHORTEST:
            continue
        run = m[0].rstrip("=")
        places: Sequence[int] = range(m.start(), m.start() + len(run))
        if "\n" in run:
            places = array("q")
            for line in _DIGITS.finditer(text, *m.span()):
                places.extend(range(*line.span()))
            run = "".join(_DIGITS.findall(run))
        if len(run) >= _SHORTEST:
            yield run.translate(_STANDARD), places, m.end()


def _base64_bytes(digits: str, skipped: int = 0) -> bytes:
    """The bytes of base64 digits without the first few; a last digit that gives none is left out."""
    end = len(digits) - ((len(digits) - skipped) % 4 == 1)
    return binascii.a2b_base64(digits[skipped:end] + "=" * (-(end - skipped) % 4))


def _from_base64(text: str) -> Iterator[Decoded]:
    """What base64 decodes to readable text, in order.

    Names, paths and other text around base64 consist of the same digits.  So
    if a run isn't readable as a whole, the readable parts count that it has
    when decoded from its first, second, third or fourth digit on.
    """
    for digits, places, run_end in _base64_runs(text):
        whole = _readable(_base64_bytes(digits)) if len(digits) % 4 != 1 else None
        found = [(0, 0, whole)] if whole else []
        for skipped in range(0 if whole else 4):
            decoded = _base64_bytes(digits, skipped).decode("utf-8", "surrogateescape")
            at = before = 0
            for m in _TEXT.finditer(decoded):
                before += len(decoded[at : m.start()].encode("utf-8", "surrogateescape"))
                at = m.start()
                found.append((skipped, before, m[0]))
        parts: list[Decoded] = []
        for skipped, at, part in sorted(found, key=lambda x: -len(x[2])):
            spans = []
            for ch in part:
                width = len(ch.encode())
                first, last = skipped + at * 4 // 3, skipped - (-(at + width) * 4 // 3)
                spans.append((places[first], places[min(last, len(digits)) - 1] + 1))
                at += width
            start, end = spans[0][0], spans[-1][1]
            end = run_end if end > places[-1] else end
            where = bisect_left(parts, start, key=lambda other: other.start)
            if (where == 0 or parts[where - 1].end <= start) and (where == len(parts) or end <= parts[where].start):
                parts.insert(where, Decoded(start, end, part, spans))
        yield from parts


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Compressed data unpacked block by block; nothing if it isn't compressed."""
    if data[:2] == b"\x1f\x8b" or (len(data) > 2 and data[0] == 0x78 and (data[0] << 8 | data[1]) % 31 == 0):
        unpacker = zlib.decompressobj(47)
        while data and not unpacker.eof:
            yield unpacker.decompress(data, _BLOCK)
            data = unpacker.unconsumed_tail
    elif data[:3] == b"BZh" or data[:6] == b"\xfd7zXZ\x00":
        unpacker = bz2.BZ2Decompressor() if data[:1] == b"B" else lzma.LZMADecompressor()
        while not unpacker.eof and (data or not unpacker.needs_input):
            yield unpacker.decompress(data, _BLOCK)
            data = b""


def _blocks(lines: Iterable[str]) -> Iterator[str]:
    """The lines, with those joined over which base64 may be wrapped."""
    block: list[str] = []
    only = False
    for line in lines:
        was, only = only, _ONLY_BASE64.fullmatch(line) is not None
        if block and not (was or only or _wraps(block[-1], line)):
            yield "\n".join(block)
            block = []
        block.append(line)
    if block:
        yield "\n".join(block)


def _wraps(line: str, following: str) -> bool:
    """Whether a line ends, or the next one starts, with many base64 digits."""
    ends = (line.rstrip()[-_SHORTEST:], following.lstrip()[:_SHORTEST])
    return any(len(end) == _SHORTEST and _DIGITS.fullmatch(end) for end in ends)


def _lines(blocks: Iterable[bytes]) -> Iterator[str]:
    """The readable lines of unpacked data, an empty one for each other; a broken end is left out."""
    rest = b""
    try:
        for block in blocks:
            *lines, rest = (rest + block).split(b"\n")
            for line in lines:
                yield _readable(line) or ""
    except (zlib.error, lzma.LZMAError, OSError, EOFError):
        return
    yield _readable(rest) or ""


def _from_compressed(layer: Layer) -> Iterator[Layer]:
    """A layer for each line of compressed data, all of it from the packed run."""
    for digits, places, run_end in _base64_runs(layer.text):
        for skipped in range(4):
            data = _base64_bytes(digits, skipped)
            for m in _PACKED.finditer(data):
                span = layer.starts[places[skipped + m.start() * 4 // 3]], layer.ends[run_end - 1]
                for block in _blocks(_lines(_unpacked(memoryview(data)[m.start() :]))):
                    for piece in pieces(block) if len(block) >= _SHORTEST else ():
                        yield Layer(piece, [span[0]] * len(piece), [span[1]] * len(piece), f"{layer.path}>compressed".lstrip(">"))


def unwrap(layer: Layer) -> Iterator[Layer]:
    """The layer with one kind of encoding undone, for each kind it has."""
    yield from _replace(layer, _escapes(layer.text, _URL, _from_url), "url")
    yield from _replace(layer, _escapes(layer.text, _UNICODE, _from_unicode), "unicode")
    yield from _replace(layer, _from_base64(layer.text), "base64")
    yield from _from_compressed(layer)


def find_secrets(text: str | None) -> list[tuple[str, int, int, str]]:
    """All secrets of a text: kind, start, end, and the encodings around it.

    Ordered by start and kind.  A secret that stands there plainly has no
    encodings, and isn't reported again from a deeper layer.
    """
    text = text or ""
    found = dict.fromkeys(find_kinds(text), "")
    offset = 0
    for block in _blocks(text.split("\n")):
        if "\n" in block or _ENCODED.search(block):
            places = range(offset, offset + len(block) + 1)
            todo, seen = [Layer(block, places[:-1], places[1:], "")], {block}
            while todo:
                for inner in unwrap(todo.pop()):
                    if inner.text not in seen:
                        seen.add(inner.text)
                        todo.append(inner)
                        for kind, start, end in find_kinds(inner.text):
                            found.setdefault((kind, inner.starts[start], inner.ends[end - 1]), inner.path)
        offset += len(block) + 1
    order = sorted(found.items(), key=lambda x: (x[0][1], KIND_ORDER[x[0][0]], x[0][2]))
    return [(*span, path) for span, path in order]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and ``secrets``, an array of
    ``kind, start, end, encodings``.

    Positions count code points, with the end exclusive.  ``encodings`` names
    the layers from outside in, as in ``url>base64``, and is empty for a secret
    in plain sight.  Null and empty texts have none.  Ids may be null or repeat.
    """
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("encodings", pa.string())])
    names = ("kind", "start", "end", "encodings")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            secrets = [[dict(zip(names, x, strict=True)) for x in find_secrets(text)] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(secrets, pa.list_(kind))], [id_col, "secrets"])

    texts = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    return texts.mapInArrow(rows, f"`{id_col}` long, secrets array<struct<kind string, start long, end long, encodings string>>")
