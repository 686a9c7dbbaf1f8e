"""From raw documents to packed training sequences, one stage after another.

Every stage takes the documents that the one before it kept.  All but the last
return the columns of the documents table.  Each result is written before the
next stage starts, so a failure never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yubinflow.llm import decontaminate, jobs, language_id, line_dedup, packing, simhash
from yubinflow.llm.shared import saved
from yubinflow.sources.tables import read_table


def with_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that can be told; ``lang`` then says which."""
    model = language_id.train(docs)
    told = language_id.identify_language(docs, model).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return told.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that repeat an earlier one, and documents of which nothing is left."""
    cut = line_dedup.drop_repeated_lines(docs).where("lines_removed = 0 or trim(text) <> ''")
    return cut.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Number the rows as ``row_key``, since ids may be null or repeat.

    A row that is read from a file has its place there, which stays the same
    however often and wherever it is read.  Other rows are saved with numbers.
    """
    names = sorted(path.rpartition("/")[2] for path in docs.inputFiles())
    if not names or len(set(names)) < len(names):
        return saved(docs.withColumn("row_key", F.monotonically_increasing_id()), "keyed")
    # One row per file.
    files = docs.sparkSession.createDataFrame(list(enumerate(names)), "file_no long, file_name string")
    placed = docs.select(*docs.columns, F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_index"))
    key = F.shiftleft("file_no", 36) + F.col("row_index")
    return placed.join(F.broadcast(files), "file_name").select(*docs.columns, key.alias("row_key"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group, the one with the smallest id.

    Of rows that share this id one stays.  Rows without an id are grouped by
    their text like others, and one stays if no row of its group has an id.
    """
    keyed = _with_row_key(docs)
    groups = simhash.near_duplicates(keyed, id_col="row_key").join(keyed.select("row_key", "doc_id").hint("merge"), "row_key")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key"))
    kept = groups.groupBy("component").agg(first.alias("first")).select("first.row_key")
    return keyed.join(kept, "row_key", "left_semi").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a phrase of a benchmark item, also those without an id."""
    keyed = _with_row_key(docs)
    overlap = decontaminate.benchmark_overlap(keyed, read_table(spark, sf_dir, "benchmark"), id_col="row_key")
    return keyed.join(overlap.where("n_hit > 0").select("row_key"), "row_key", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, jobs.tokenizer_file(jobs.PACKING_TOKENIZER), end_id=0, capacity=2048)


STAGES = [
    ("language", with_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
