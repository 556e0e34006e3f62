"""The corpus pipeline on a few documents made up for the test."""

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import WORDS

NAMES = [a + b for a in WORDS for b in WORDS]


def test_stages_keep_clean_documents_and_act_on_the_others(spark, tmp_path):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(NAMES) for _ in range(120)) for _ in range(30)]
    passage = " ".join(rng.choice(NAMES) for _ in range(60))
    texts[3] += "\n" + passage
    texts[4] = passage + "\n" + texts[4]
    texts[5] += " password=made-up-for-the-test"
    texts += [texts[0], None, "12345", texts[1].upper()]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert set(seen["language"]) == set(range(34)) - {31, 32}
    assert set(seen["near_duplicates"]) == set(seen["secrets"]) == set(range(30))
    final = seen["secrets"]
    assert passage not in " ".join(final[3].text.split()) and final[5].text.endswith("[SECRET]")
    assert all(final[i].text == texts[i] for i in range(30) if i not in (3, 4, 5))
    assert all(r.n_chars == len(r.text) for r in final.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(30))


@pytest.mark.parametrize("label", [None, "und"])
def test_documents_without_a_stated_language_are_kept(spark, tmp_path, label):
    texts = ["river stone", "12 a", None, "", "12345 !?", "камень"]
    docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 5] and kept.columns == docs.columns
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), str(tmp_path)).count() == 0
    some = docs.union(spark.createDataFrame([(6, "river cloud", "en")], docs.schema))
    kept = corpus_pipeline.keep_known_languages(spark, some, str(tmp_path))
    assert {r.doc_id: r.lang for r in kept.collect()} == dict.fromkeys([0, 1, 5, 6], "en")


def test_an_empty_table_and_repeated_rows(spark, tmp_path):
    text = " ".join(WORDS * 5)
    rows = [(1, text, "en", "s", len(text))] * 3 + [(2, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} == {1}
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
