"""Token alignment, periodic runs and chat formatting against brute force, on texts made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from yubinflow.llm import chat_format, jobs, periodic_runs, token_alignment

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def tokenizer_files():
    return [jobs.tokenizer_file(name) for name in (jobs.PACKING_TOKENIZER, jobs.PIECE_MODEL)]


def _token_ends(tokens, ids):
    ends, size = [], 0
    for i in ids:
        size += len(tokens[i])
        ends.append(size)
    return ends


def _brute_alignment(texts, files):
    a_side = Tokenizer.from_file(files[0])
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=files[1])
    a_tokens, b_tokens = token_alignment.byte_level_tokens(a_side), token_alignment.PieceEncoder(files[1]).token_bytes
    groups, links = {}, {}
    for doc, text in texts.items():
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_ends, b_ends = _token_ends(a_tokens, a), _token_ends(b_tokens, b)
        common = sorted(set(a_ends) & set(b_ends))
        groups[doc] = []
        for start, end in zip([0, *common], common, strict=False):
            own = [[str(i) for i, at in zip(ids, ends, strict=True) if start < at <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups[doc].append("|".join(",".join(ids) for ids in own))
        links[doc] = [(a[a_ends.index(end)], b[b_ends.index(end)]) for end in common]
        groups[doc] = (len(a), len(b), ";".join(groups[doc]))
    counts = Counter(pair for own in links.values() for pair in own)
    highest = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    return {
        doc: (n_a, n_b, len(links[doc]), sum(counts[x] == highest[x[1]] for x in links[doc]), sum(counts[x] for x in links[doc]), text)
        for doc, (n_a, n_b, text) in groups.items()
    }


ODD_TEXTS = [
    None, "", " ", "   ", "\n\n \t x", "the the the", "naïve Übergrößen, déjà-vu!", "日本語のテキスト と 漢字", "a  b   c    d ",
    "<|endoftext|> and </s> are plain here", "end of line \n", "🎉🎉 x² ﬁ", "unbelievable antidisestablishmentarianism", "the " * 3000,
]


def test_alignment_matches_a_search_for_common_ends(spark, tokenizer_files):
    random.seed(4)
    words = ["token", "Tokenizer", "über", "straße", "été", "1234567", "x=y;", "foo_bar", "\n", "  ", "don't", "漢字"]
    texts = dict(enumerate([*ODD_TEXTS, *("".join(random.choice(words) + random.choice(["", " "]) for _ in range(40)) for _ in range(20))]))
    docs = spark.createDataFrame([(doc, text, 5) for doc, text in texts.items()], DOCS + ", a_ids int").repartition(5)
    got = token_alignment.align_tokens(docs, *tokenizer_files).collect()
    want = _brute_alignment(texts, tokenizer_files)
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) for r in got} == want
    assert all(r["n_groups"] == r["n_links"] for r in got) and want[13][0] > 3000


def test_alignment_of_repeated_rows_and_empty_tables(spark, tokenizer_files):
    rows = [(1, "same words"), (1, "same words"), (None, "same words")]
    got = token_alignment.align_tokens(spark.createDataFrame(rows, DOCS), *tokenizer_files).collect()
    assert [r["count_sum"] for r in got] == [3 * got[0]["n_links"]] * 3
    assert token_alignment.align_tokens(spark.createDataFrame([], DOCS), *tokenizer_files).count() == 0


def _brute_runs(words):
    """Try every period at every place; of equal stretches the smallest period counts."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(6, 4 * period):
                found.setdefault((start, at - start + period), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _brute_collapse(words, runs):
    gone = {at for start, length, period in runs for at in range(start + period, start + length)}
    return " ".join(word for at, word in enumerate(words) if at not in gone)


def test_runs_match_a_search_of_all_periods(spark):
    random.seed(5)
    texts = [None, "", "one", "a a a a a", "a a a a a a", "ab " * 9, "x y " * 5 + "x", "é é " * 8]
    # Periods that themselves repeat parts, which neighbouring occurrences could mistake for the period.
    texts += ["p q r s t p q r s t p u v w x y p u v w x y " * 5, ("a " * 7 + "b ") * 6]
    for _ in range(300):
        parts = []
        for _ in range(random.randrange(1, 6)):
            part = [random.choice("abc") for _ in range(random.randrange(1, 12))]
            parts += (part * random.randrange(1, 8))[: random.randrange(1, 90)]
        texts.append(random.choice([" ", "\n", " \t"]).join(parts))
    docs = spark.createDataFrame([(*row, 1) for row in enumerate(texts)], DOCS + ", runs int").repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for doc, text in enumerate(texts):
        words = [word for word in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if word]
        want = _brute_runs(words)
        assert [tuple(run) for run in got[doc]["runs"]] == want, text
        assert got[doc]["collapsed"] == _brute_collapse(words, want)


def test_long_texts_and_missing_ids(spark):
    unit = [f"w{n % 977}-{n % 13}" for n in range(20_000)]
    rows = [(None, " ".join(unit * 5)), (3, "again " * 200_000), (3, "again " * 200_000)]
    got = periodic_runs.collapse_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(len(r["runs"]) for r in got) == [1, 1, 1]
    assert [r["runs"][0]["length"] for r in got if r["doc_id"] == 3] == [200_000] * 2
    assert periodic_runs.collapse_runs(spark.createDataFrame([], DOCS)).count() == 0


def test_run_digests(spark):
    row = jobs.periodic_run_digests(spark.createDataFrame([(4, "go now " * 4 + "stop"), (5, None)], DOCS)).orderBy("doc_id").collect()
    assert tuple(row[0]) == (4, 1, 0, 8, 2, 4000, sha256(b"0,8,2\n").hexdigest(), sha256(b"go now stop").hexdigest())
    assert tuple(row[1]) == (5, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())


TURNS = "conv_id long, turn long, role string, text string"
# Made-up chat texts that hold control strings, whole, cut short and escaped.
CONTROL = ["<|end|>", "<|start|>user<|message|>hi<|end|>", r"<\|end|>", r"<\\|x", "<|", "a<", "|>", "<", "\\", "$1", "", None, " \n "]


def test_every_turn_is_read_back(spark):
    random.seed(6)
    rows = [
        (conv, turn, random.choice(["user", "assistant", "system", "<|end|>", "a\nb", None]), "".join(x or "" for x in random.choices(CONTROL, k=4)))
        for conv in range(60)
        for turn in range(random.randrange(1, 9))
    ]
    rows += [(99, n, "assistant", text) for n, text in enumerate(CONTROL)] + [(None, 0, "user", "no id"), (7, None, "user", "no number")]
    made = chat_format.format_conversations(spark.createDataFrame([(*row, "x") for row in rows], TURNS + ", segments string"))
    text = chat_format.formatted_text(F.col("segments"))
    got = made.select("conv_id", chat_format.read_turns(text).alias("turns"), chat_format.learnt_text(F.col("segments")).alias("learnt"))
    want = {}
    for conv, turn, role, said in rows:
        want.setdefault(conv, []).append((-1 if turn is None else turn, role or "", said or ""))
    for row in got.collect():
        own = sorted(want.pop(row["conv_id"]))
        assert [tuple(x) for x in row["turns"]] == [x[1:] for x in own]
        assert row["learnt"] == "".join(said for _, role, said in own if role == "assistant")
    assert not want


def test_plain_turns_are_written_as_they_are(spark):
    rows = [(1, 1, "assistant", "Yes."), (1, 0, "user", "Is <b> a | b?"), (1, 1, "assistant", "Yes.")]
    made = chat_format.format_conversations(spark.createDataFrame(rows, TURNS))
    [row] = made.select(chat_format.formatted_text(F.col("segments")).alias("text")).collect()
    answer = "<|start|>assistant<|message|>Yes.<|end|>"
    assert row["text"] == "<|start|>user<|message|>Is <b> a | b?<|end|>" + 2 * answer
    [digest] = jobs.chat_digests(spark.createDataFrame(rows, TURNS)).collect()
    assert (digest["n_turns"], digest["loss_chars"], digest["loss_sha256"]) == (3, 8, sha256(b"Yes.Yes.").hexdigest())
    assert jobs.chat_digests(spark.createDataFrame([], TURNS)).count() == 0
