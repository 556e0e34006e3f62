"""Hard negatives, token counts and ranked search against plain versions, on rows made up for the tests."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import WORDS
from tillbook.llm import hard_negatives, lexical_search, token_counts

VECTORS = "vec_id long, embedding array<float>, label int, place string, positives int"


@pytest.mark.parametrize("length", [0.2, 1, 30])
def test_packed_products_equal_plain_products(length):
    rng = np.random.default_rng(3)
    a, b = (np.floor(rng.normal(size=(n, 40)) * 40 * length) for n in (7, 23))
    packed = hard_negatives.PackedCandidates(b, a)
    assert (packed.scores(a) == a @ b.T).all() and packed.fields >= (2 if length <= 1 else 1)
    assert hard_negatives.PackedCandidates(np.zeros((3, 0)), np.zeros((2, 0))).scores(np.zeros((2, 0))).tolist() == [[0] * 3] * 2


def plain_negatives(rows, anchors, positives=5, negatives=3):
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256) for i, v, _ in rows}
    label = {i: x for i, _, x in rows}
    out = []
    for a in anchors:
        scored = sorted(((-int(whole[a] @ whole[i]), i) for i in whole if i != a))
        for minus, p in [x for x in scored if label[x[1]] == label[a]][:positives]:
            fit = [(i, -s) for s, i in scored if label[i] != label[a] and -50 * minus <= -100 * s <= -95 * minus]
            out += [(a, p, rank + 1, i, -minus, s) for rank, (i, s) in enumerate(fit[:negatives])]
    return sorted(out)


def test_hard_negatives_equal_a_comparison_of_all_rows(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 10))
    rows = []
    for i in range(700):
        v = centres[i % 6] + rng.normal(size=10) * 0.8
        v = (centres[0] if i % 3 == 0 else v) / np.linalg.norm(v)  # a third are copies, but for their length
        rows.append((i, np.round(v, 2).tolist(), int(rng.integers(4)) if i % 3 else 1))
    odd = [(900, None, 1), (950, [float("nan")] * 10, 1), (1000, [1.0] * 10, None), (1050, [None] + [1.0] * 9, 2)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], VECTORS)
    for sizes in ((2048, 16_384), (5, 100)):  # also with many groups
        monkeypatch.setattr(hard_negatives, "_ANCHORS", sizes[0])
        monkeypatch.setattr(hard_negatives, "_CANDIDATES", sizes[1])
        found = hard_negatives.mine(table, F.col("vec_id") % 50 == 0)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, range(0, 700, 50))
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0


def test_few_candidates_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0], 1, "", 1), (1, [0.9, 0.0], 1, "", 1), (2, [0.7], 2, "", 1), (3, [-1.0, 0.0], 2, "", 1)]
    table = spark.createDataFrame(rows + rows[2:3] + rows[:1], VECTORS)
    found = hard_negatives.mine(table, F.col("vec_id") == 0).collect()
    assert [(r.positive_id, r["rank"], r.negative_id) for r in sorted(found)] == [(1, 1, 2), (1, 2, 2)]
    with pytest.raises(Exception, match="too long"):
        hard_negatives.mine(spark.createDataFrame([(i, [1e9], i % 2, "", 1) for i in range(4)], VECTORS), F.lit(True)).collect()


TEXTS = [None, "", " \n\t ", "It's  we'll\r\nGO  42nd", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "naïve café — 你好 🙂",
         "x" * 3000, " ".join(WORDS * 2000), "same text here", "same  text here ", "  ́x ΑΣ ΑΣ", "same text here"]


def test_token_counts_equal_the_library_and_are_reused(spark, table, tokenizer_dir, tmp_path, monkeypatch):
    path, cache = f"{tokenizer_dir}/word_bpe_49k.json", f"{tmp_path}/cache"
    theirs = Tokenizer.from_file(path)
    expected = [len(theirs.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    docs = table(TEXTS).withColumn("content_digest", F.lit("own")).withColumn("n_tokens", F.lit("old"))

    def counted(rows, **options):
        found = token_counts.count_tokens(rows, path, cache, **options)
        assert found.columns == [c for c in docs.columns if c != "n_tokens"] + ["n_tokens"]
        assert {r.content_digest for r in found.collect()} <= {"own"}
        return {r.doc_id: r.n_tokens for r in found.collect()}

    assert counted(docs.limit(0)) == {}
    assert counted(docs.where("doc_id < 4")) == dict(enumerate(expected[:4]))
    first = spark.read.parquet(cache)
    assert first.count() == 3  # null and empty are one content
    monkeypatch.setattr(token_counts, "_FEW_CONTENTS", 2)
    assert counted(docs, normalise=token_counts.one_space) == dict(enumerate(expected))
    assert counted(docs, across_spaces=True) == dict(enumerate(expected))
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("content").distinct().count()
    other = token_counts.count_tokens(docs, f"{tokenizer_dir}/byte_bpe_50k.json", cache).where("doc_id = 3").first()
    assert other.n_tokens == len(Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json").encode(TEXTS[3]).ids)


def plain_ranking(docs, items, k=10):
    def terms(text):
        return re.findall(lexical_search.TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    held = {i: collections.Counter(terms(t)) for i, t in docs.items() if terms(t)}
    n_docs, total = len(held), sum(sum(c.values()) for c in held.values())
    df = collections.Counter(w for c in held.values() for w in c)
    out = []
    for item, text in items:
        scored = []
        for doc, c in held.items():
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in set(terms(text)) if c[w])
            if score > 0:
                scored.append((-score, doc))
        out += [(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2])
def test_ranked_search_equals_scoring_every_document(spark, table, monkeypatch, seed):
    rng = random.Random(seed)
    names = [a + b for a in WORDS for b in WORDS]
    common = "the of and Über 你好".split()
    texts = TEXTS + [" ".join(rng.choice(names[:rng.choice([5, 144])] + common * 9) for _ in range(rng.randint(1, 90))) for _ in range(400)]
    texts += [texts[20]] * 150  # copies tie
    items = [(i, " ".join(rng.choice(names + common * 9) for _ in range(rng.randint(1, 25)))) for i in range(30)]
    items += [(50, None), (51, "nowhere"), (52, "THE the, Of-AND"), (53, "ÜBER über")]
    queries = spark.createDataFrame([(*x, "t", 1) for x in items], "item_id int, text string, terms string, df int")
    expected = plain_ranking(dict(enumerate(texts)), items)
    monkeypatch.setattr(lexical_search, "_RANGE", 64)
    found = lexical_search.search(lexical_search.build_index(table(texts)), queries)
    assert sorted(map(tuple, found.collect())) == expected
    monkeypatch.setattr(lexical_search, "_QUERIES", 7)
    monkeypatch.setattr(lexical_search, "_FEW_TERMS", 0)
    monkeypatch.setattr(lexical_search, "_SEGMENT_BYTES", 3000)
    index = lexical_search.build_index(table(texts).repartition(3))
    assert index.count() > 10
    assert sorted(map(tuple, lexical_search.search(index, queries.union(queries)).collect())) == expected
    empty = lexical_search.build_index(table(texts).limit(0))
    assert lexical_search.search(empty, queries).count() == 0
    assert lexical_search.search(index, queries.limit(0)).count() == 0
