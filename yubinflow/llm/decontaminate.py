"""Find benchmark text in documents with a positional inverted index.

The index stores where each benchmark word occurs in the documents.  A phrase
is looked up from its rarest words: their position lists, shifted by the
word's place in the phrase, are intersected first, and only what survives is
compared with the lists of the other words.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yubinflow.llm.shared import saved

# A word holds ASCII digits and letters and anything outside ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Stands behind each document's last word, so its position is the word count.
END = ""


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    lower = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def phrases_of(items: DataFrame, id_col: str, text_col: str, length: int) -> DataFrame:
    """Every run of ``length`` words of every item: ``phrase, item, n, place, word``.

    An item with fewer words is one phrase, one without words has none.
    """
    runs = items.select(F.col(id_col).alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    first = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - length + 1)))
    phrases = runs.select("item", first.alias("first"), "words").select(
        "item", F.slice("words", F.col("first"), F.lit(length)).alias("words")
    )
    numbered = saved(phrases.distinct().withColumn("phrase", F.monotonically_increasing_id()), "phrases")
    return numbered.select("phrase", "item", F.size("words").alias("n"), F.posexplode("words").alias("place", "word"))


def word_postings(docs: DataFrame, id_col: str, text_col: str, vocabulary: DataFrame) -> DataFrame:
    """The positional index: ``word, doc, at`` for each occurrence of a word of ``vocabulary``.

    Each document also has an ``END`` posting.
    """
    wanted = saved(vocabulary.select("word").union(docs.sparkSession.range(1).select(F.lit(END))).distinct(), "vocabulary")
    ended = F.concat(words(F.col(text_col)), F.array(F.lit(END)))
    return docs.select(F.col(id_col).alias("doc"), F.posexplode(ended).alias("at", "word")).join(wanted, "word", "left_semi")


def find_phrases(postings: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """Where phrases occur: ``phrase, item, n, doc, start, exact``.

    ``start`` is the position of the phrase's first word.  With ``slack``, also
    finds places where each word stands up to so many words from where the
    phrase's rarest word puts it; ``exact`` tells the two apart.
    """
    frequency = postings.where(F.col("word") != END).groupBy("word").agg(F.count("*").alias("f"))
    rarest_first = Window.partitionBy("phrase").orderBy("f", "place")
    terms = saved(
        phrases.join(frequency, "word").withColumn("rank", F.row_number().over(rarest_first)), "phrase-terms"
    )
    # The lists of each phrase's two rarest words, as starts of the phrase.
    rare = terms.where("rank <= 2").select("phrase", "n", "place", "word", "rank")
    starts = postings.join(rare, "word").withColumn("start", F.col("at") - F.col("place"))
    shifts = F.when(F.col("rank") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(-slack), F.lit(slack)))
    met = (
        starts.select("phrase", "n", "doc", "start", "rank", F.explode(shifts).alias("shift"))
        .groupBy("phrase", "n", "doc", (F.col("start") + F.col("shift")).alias("start"))
        .agg(F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank"))
        .where("first_rank = 1 and last_rank = least(2, n)")
        .select("phrase", "doc", "start")
    )
    candidates = saved(met, "phrase-candidates")

    nearby = postings.join(saved(candidates.select("doc").distinct(), "candidate-docs"), "doc", "left_semi")
    expected = (
        candidates.join(terms, "phrase")
        .withColumn("shift", F.explode(F.sequence(F.lit(-slack), F.lit(slack))))
        .withColumn("at", F.col("start") + F.col("place") + F.col("shift"))
    )
    return (
        expected.join(nearby, ["doc", "word", "at"])
        .groupBy("phrase", "item", "n", "doc", "start", "place")
        .agg(F.min(F.abs("shift")).alias("off"))
        .groupBy("phrase", "item", "n", "doc", "start")
        .agg(F.count("*").alias("found"), (F.max("off") == 0).alias("exact"))
        .where("found = n")
        .drop("found")
    )


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = 10,
    slack: int = 1,
) -> DataFrame:
    """How much of each document repeats benchmark items, word for word or nearly.

    Returns one row per document: ``<id_col>``, ``n_words``, ``n_hit`` (words
    inside an exact phrase of an item), ``items`` (sorted ids, as strings, of
    items with an exact phrase) and ``n_near`` (further items of which a phrase
    occurs with words moved by up to ``slack`` places).

    Null and empty texts have no words and no hits, and items without words
    match nothing.  Repeated items count once; an item without an id marks
    words but isn't listed.  Rows that share an id are one document.  A row
    without an id has no hits.  Either table may be empty.
    """
    phrases = phrases_of(benchmark, item_col, item_text_col, phrase_words)
    postings = saved(word_postings(docs, id_col, text_col, phrases), "postings")
    found = saved(find_phrases(postings, phrases, slack), "phrases-found")

    exact = found.where("exact")
    covered = F.max(F.col("start") + F.col("n")).over(
        Window.partitionBy("doc").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1)
    )
    fresh = F.col("start") + F.col("n") - F.greatest(F.col("start"), F.coalesce(covered, F.lit(0)))
    hits = (
        exact.select("doc", "start", "n").distinct().select("doc", F.greatest(fresh, F.lit(0)).alias("fresh"))
        .groupBy("doc").agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        found.groupBy("doc", "item").agg(F.max("exact").alias("exact"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item").cast("string")))).alias("items"),
            F.count_if(~F.col("exact")).alias("n_near"),
        )
    )
    sizes = postings.where(F.col("word") == END).groupBy("doc").agg(F.sum("at").alias("n_words"))
    return (
        sizes.join(hits.join(items, "doc", "full"), "doc", "left")
        .select(
            F.col("doc").alias(id_col),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
