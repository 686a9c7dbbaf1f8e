"""SimHash groups and components against brute force."""

from __future__ import annotations

import random
import re

import xxhash

import corpus_pipeline
from yubinflow.llm import simhash
from yubinflow.llm.components import component_labels


def _components(nodes, edges):
    label = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def _brute_print(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[at : at + 4]) for at in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(spark):
    random.seed(4)
    base = [random.choice("abcdefghij") * 3 + str(n) for n in range(300)]
    texts = [None, "", " \t", "ÀB c", "Àb C", "x y", " ".join(base), " ".join(base)]
    for _ in range(60):
        words = list(base)
        words[random.randrange(300)] = "changed"
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(n + 1, text, "kept out") for n, text in enumerate(texts)], "doc_id long, text string, print string")
    got = {r["doc_id"]: (r["print"] % 2**64, r["component"]) for r in simhash.near_duplicates(docs).collect()}
    prints = {n + 1: _brute_print(text) for n, text in enumerate(texts)}
    edges = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = _components(prints, edges)
    assert got == {doc: (prints[doc], want[doc]) for doc in prints}


def test_long_posting_lists_link_like_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE_LIST", 3)
    random.seed(5)
    centres = [random.getrandbits(64) for _ in range(4)]
    prints = sorted({c ^ sum(1 << b for b in random.sample(range(64), random.randrange(6))) for c in centres for _ in range(40)})
    rows = [(n, x - (1 << 64) if x >> 63 else x) for n, x in enumerate(prints)]
    edges = simhash.similar_prints(spark.createDataFrame(rows, "node long, print long"), 4).collect()
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert _components(range(len(prints)), edges) == _components(range(len(prints)), pairs)


def test_rows_without_id_and_empty_tables(spark):
    schema = "doc_id long, text string"
    rows = spark.createDataFrame([(None, "same"), (5, "same"), (None, "alone here")], schema)
    assert sorted(r["component"] or 0 for r in simhash.near_duplicates(rows).collect()) == [0, 5, 5]
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_components_of_chains_and_stars(spark):
    random.seed(6)
    edges = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 180)] + [(7, 7), (200, 199), (199, 200)]
    random.shuffle(edges)
    got = {r["node"]: r["component"] for r in component_labels(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = _components({x for edge in edges for x in edge}, edges)
    assert got == {node: low for node, low in want.items() if node != low}


def test_pipeline_keeps_one_row_of_each_group(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(rng.choices("abcdefghij", k=60)) for _ in range(4))
    rows = [(7, a), (7, a), (3, a), (None, a), (None, b), (None, b), (5, c), (5, c), (5, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(3, a), (None, b), (5, c), (5, d)], key=str)


def test_pipeline_drops_benchmark_text_without_an_id(spark, tmp_path):
    item, other = " ".join(f"item{n}" for n in range(20)), " ".join(f"other{n}" for n in range(20))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, other), (4, item), (4, other)], "doc_id long, text string")
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(map(tuple, kept.collect()), key=str) == [(4, other), (None, other)]


def test_no_join_sends_a_whole_table_to_every_task(spark, monkeypatch, capsys):
    made, saved = [], simhash.saved
    monkeypatch.setattr(simhash, "saved", lambda df, label: made.append(df) or saved(df, label))
    docs = spark.createDataFrame([(i, f"the same few words {i % 3}") for i in range(9)], "doc_id long, text string")
    made.append(simhash.near_duplicates(docs))
    capsys.readouterr()
    for df in made:
        df.explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
