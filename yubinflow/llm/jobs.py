"""The corpus operators applied to a folder of tables, with production settings.

Each job reads whole tables, runs one operator and shapes its result into
plain columns: ids, counts, and digests in place of long lists.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yubinflow.llm import (
    chat_format,
    decontaminate,
    language_id,
    license_scan,
    line_dedup,
    main_text,
    packing,
    periodic_runs,
    quality_rules,
    secret_scan,
    simhash,
    token_alignment,
    token_records,
)
from yubinflow.session import scratch_location
from yubinflow.sources.tables import read_table

RECORD_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, or else in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, with their SimHash fingerprints."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_distance=4)
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that repeat an earlier one."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "text", "lines_removed", F.length("text").alias("n_chars")
    )


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all documents, learnt from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"))))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def token_records_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Write all documents as token records; what the files and their index then hold."""
    out = scratch_location(spark, "token-records")
    token_records.write_records(
        read_table(spark, folder, "documents"), out, tokenizer_file(RECORD_TOKENIZER, tokenizer_folder), end_id=1
    )
    index = spark.read.parquet(f"{out}/index")
    return index.select(F.col("doc").alias("doc_id"), "start", "n_tokens", "ids_crc32", "shard", "position")


def secrets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts of the plain ones, and every span."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(spans: Column, kind: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")

    plain = F.filter("secrets", lambda x: x["encodings"] == "")
    counts = [count(plain, kind).alias(f"n_{kind}") for kind in secret_scan.KIND_ORDER]
    return secret_scan.scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all web pages."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def decontamination_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    overlap = decontaminate.benchmark_overlap(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return overlap.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.col("n_hit").cast("long"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of all documents, the rules they fail, and the newest policy's verdict."""
    ledger = quality_rules.quality_ledger(read_table(spark, folder, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes("v2").alias("kept"),
        "failed",
    )


def licenses_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents: how many, which, and the best coefficient."""
    return license_scan.find_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("licenses").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias("licenses"),
        F.array_max("licenses.dice").alias("best_dice"),
    )


def packing_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(
        read_table(spark, folder, "documents"), tokenizer_file(PACKING_TOKENIZER, tokenizer_folder), end_id=0, capacity=2048
    )


def token_alignment_job(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the byte-level tokens of all documents line up with those of the piece model."""
    files = (tokenizer_file(name, tokenizer_folder) for name in (PACKING_TOKENIZER, PIECE_MODEL))
    aligned = token_alignment.align_tokens(read_table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")


def periodic_run_digests(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words, the longest one, and digests of all runs and of the rest."""
    listed = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    by_length = F.transform("runs", lambda x: F.struct(x["length"], -x["start"], -x["period"], x.alias("run")))
    found = periodic_runs.collapse_runs(docs).withColumn("longest", F.array_max(by_length)["run"])
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.floor(F.col("longest.length") * 1000 / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, read back from its formatted text: turns, learnt text and length."""
    formatted = chat_format.format_conversations(conversations).select(
        "conv_id",
        chat_format.formatted_text(F.col("segments")).alias("formatted"),
        chat_format.learnt_text(F.col("segments")).alias("learnt"),
    )
    turns = chat_format.read_turns(F.col("formatted"))
    said = F.transform(turns, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
