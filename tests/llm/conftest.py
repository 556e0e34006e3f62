import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Spark's Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

WORDS = "river stone cloud amber violet copper signal marble lantern meadow harbor thistle".split()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def table(spark):
    """Rows of (doc_id, text, source) with further columns whose names operators use inside."""
    def make(texts, sources=None):
        rows = [(i, t, (sources or {}).get(i, "a"), "k", 1, "s") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, count int, spans string")

    return make
