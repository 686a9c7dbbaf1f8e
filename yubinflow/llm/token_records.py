"""Token ids as checksummed binary records, with an index for shuffled reads.

A shard is a file of records in ascending document order.  Each record is

=================  ======================================================
8 bytes            length of the payload
4 bytes            masked CRC-32 of those 8 bytes
payload            document id (8), bytes per token id (1), the token ids
4 bytes            masked CRC-32 of the payload
1 byte             newline
=================  ======================================================

with all numbers little-endian and unsigned, but for the signed document id.
The byte before the token ids is 128 higher if the document has no id.
A checksum is masked (rotated and shifted by a constant) so that checksums of
data that itself holds checksums stay reliable.  The index is a Parquet table
that says where each document lies, so a reader can visit them in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from yubinflow.llm.shared import remember_alone, saved
from yubinflow.llm.tokens import encoder

_HEAD = struct.Struct("<QI")
_DOC = struct.Struct("<qB")
_SUM = struct.Struct("<I")
_NO_ID = 128
# Documents that are encoded before their records are passed on.
_DOCS_AT_ONCE = 500
# Bytes of ids that are read before their rows are passed on.
_ID_BYTES_AT_ONCE = 1 << 21


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc: int | None, ids: bytes, width: int) -> bytes:
    """One record for a document's ids, given as little-endian 32-bit numbers."""
    packed = np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()
    payload = (_DOC.pack(0, width + _NO_ID) if doc is None else _DOC.pack(doc, width)) + packed
    length = len(payload).to_bytes(8, "little")
    return b"".join(
        (length, _SUM.pack(masked_crc(length)), payload, _SUM.pack(masked_crc(payload)), b"\n")
    )


def unframe(data: bytes | memoryview, position: int = 0) -> tuple[int | None, bytes, int]:
    """The record at ``position``: document id, 32-bit ids, where the next one starts.

    Raises ``ValueError`` if a checksum doesn't fit.
    """
    length, length_sum = _HEAD.unpack_from(data, position)
    start = position + _HEAD.size
    if masked_crc(data[position : position + 8]) != length_sum:
        raise ValueError(f"damaged record length at byte {position}")
    payload = data[start : start + length]
    if masked_crc(payload) != _SUM.unpack_from(data, start + length)[0]:
        raise ValueError(f"damaged record at byte {position}")
    doc, width = _DOC.unpack_from(payload)
    if width > _NO_ID:
        doc, width = None, width - _NO_ID
    ids = np.frombuffer(payload, f"<u{width}", offset=_DOC.size).astype("<u4").tobytes()
    return doc, ids, start + length + _SUM.size + 1


def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    docs_per_shard: int = 10_000,
) -> None:
    """Encode every text and write ``folder/shards`` and ``folder/index``.

    Each document's ids end with ``end_id``; a null or empty text has that id
    alone.  Ids take two bytes if the vocabulary allows it, else four.  Rows
    that share an id each get a record, and rows without an id come first.  An
    empty table gives an empty index.

    The index has one row per record: ``doc``, ``shard`` (file name),
    ``position`` (its first byte), ``n_tokens``, ``start`` (ids of all documents
    before it) and ``ids_crc32``, the checksum of the ids as read back from the
    file, as unsigned 32-bit numbers.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer_file)
        width = 2 if max(tokens.vocabulary_size - 1, end_id) < 1 << 16 else 4
        end = end_id.to_bytes(4, "little")
        for part in (batch.slice(at, _DOCS_AT_ONCE) for batch in batches for at in range(0, len(batch), _DOCS_AT_ONCE)):
            # The record's own newline is the separator of the text writer.
            framed = [
                frame(doc, tokens.encode(text or "") + end, width)[:-1]
                for doc, text in zip(*(column.to_pylist() for column in part.columns), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([pa.array(framed, pa.binary())], ["record"])

    in_order = (
        docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .repartitionByRange("doc")
        .sortWithinPartitions("doc")
    )
    (
        in_order.mapInArrow(rows, "record binary")
        .select(F.col("record").cast("string").alias("value"))
        .write.option("maxRecordsPerFile", docs_per_shard)
        .text(f"{folder}/shards")
    )
    _index(docs.sparkSession, folder).write.parquet(f"{folder}/index")


def _records_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of whole files, given as path and content."""
    # The words that were remembered to encode the texts aren't needed any more.
    remember_alone(None)
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.binary()]
    for batch in batches:
        for path, content in zip(batch.column(0), batch.column(1), strict=True):
            shard, data = path.as_py().rpartition("/")[2], memoryview(content.as_buffer())
            position, found, size = 0, [], 0
            while position < len(data):
                doc, ids, after = unframe(data, position)
                found.append((doc, shard, position, ids))
                position, size = after, size + len(ids)
                if size > _ID_BYTES_AT_ONCE or position >= len(data):
                    arrays = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc", "shard", "position", "ids"])
                    found, size = [], 0


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of every shard, checked: ``doc, shard, position, ids``.

    ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/shards")
    return files.select("path", "content").mapInArrow(_records_of, "doc long, shard string, position long, ids binary")


def _index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each record lies, with the number of ids before it and their checksum.

    The shards are read back once, into a small table that the rest starts from.
    """
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    read_back = read_records(spark, folder).select("doc", "shard", "position", n_tokens, F.crc32("ids").alias("ids_crc32"))
    records = saved(read_back, "token-positions")
    in_shard = Window.partitionBy("shard").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard.  Names settle the order only where shards share an id;
    # a longer name has a higher file number.
    shards = records.groupBy("shard").agg(
        F.sum("n_tokens").alias("total"), F.min("doc").alias("first"), F.max("doc").alias("last")
    )
    in_order = Window.orderBy("first", "last", F.length("shard"), "shard")
    before = F.sum("total").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    return (
        records.withColumn("ahead", F.coalesce(F.sum("n_tokens").over(in_shard), F.lit(0)))
        .join(starts, "shard")
        .select("doc", "shard", "position", "n_tokens", "ids_crc32", (F.col("shard_start") + F.col("ahead")).alias("start"))
    )
