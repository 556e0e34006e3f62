"""Language identification in two steps: the family first, then the language.

Texts become hashed counts of letter pairs, triples and quadruples. Linear
support vector machines, one for each pair of classes, first choose between
language families and then between the languages of the winning family, which
are the ones that are easily confused.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.chunks import one_array

UNDETERMINED = "und"
# Families of common written languages; any other language is its own family.
FAMILIES = {
    "germanic": ("da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
WIDTH = 4096  # hashed features
_LETTER = regex.compile(r"\p{L}")
_GRAMS = ((1, 0x9E3779B1), (2, 0x85EBCA6B), (3, 0xC2B2AE35))  # letters after the first, multiplier


def features(text: str) -> np.ndarray:
    """Square roots of hashed n-gram counts, scaled to length one."""
    raw = np.frombuffer(f"  {text.lower()}  ".encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(WIDTH, np.int64)
    code = raw
    for reach, multiplier in _GRAMS:
        code = (code[:-1] * np.uint32(257)) ^ raw[reach:]
        counts += np.bincount((code * np.uint32(multiplier)) >> np.uint32(32 - 12), minlength=WIDTH)
    out = np.sqrt(counts, dtype=np.float32)
    return out / np.sqrt(np.float32(max(1, counts.sum())))


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, turns: int = 120) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss for labels +1 and -1."""
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    t = 1.0
    for _ in range(turns):
        short = np.maximum(0, 1 - y * (x @ ahead))
        slope = penalty * ahead - 2 * ((weight * short * y) @ x)
        new = ahead - slope / (2 + penalty)  # rows have length one, so this step can't overshoot
        grown = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / grown * (new - w), new, grown
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Pairwise machines among the families and within each of them."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def _contest(self, x: np.ndarray, classes: list[str]) -> tuple[str, float]:
        """The class with most wins, ties to the larger margins, and its worst odds."""
        wins, margins, least = defaultdict(int), defaultdict(float), dict.fromkeys(classes, np.inf)
        for a, b in combinations(classes, 2):
            margin = float(x @ self.machines[a, b])
            wins[a if margin >= 0 else b] += 1
            for side, own in ((a, margin), (b, -margin)):
                margins[side] += own
                least[side] = min(least[side], own)
        best = max(classes, key=lambda c: (wins[c], margins[c]))
        return best, float(1 / (1 + np.exp(-3 * min(least[best], 20))))

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        x = features(text)
        family, odds = self._contest(x, sorted(self.families))
        language, own = self._contest(x, self.families[family])
        return language, odds * own


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 600,
        known: dict[str, tuple[str, ...]] | None = None) -> LanguageModel:
    """Learn from about ``per_language`` different texts of each value of ``lang``, chosen by hash.

    Rows without text or language, or of language ``und``, are passed over. At
    most twice that many texts per language are used. Without any labelled row
    the model answers ``und`` to everything.
    """
    rows = labelled.where((F.col(lang).cast("string") != UNDETERMINED) & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).agg(F.approx_count_distinct(F.xxhash64(text))).collect()}
    if not counts:
        return LanguageModel({}, {})
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in counts.items() for v in (k, per_language / n)]), F.col(lang))
    chosen = rows.where(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share * 1_000_000)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                x = [features(t.as_py()).astype(np.float16).tobytes() for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(x, pa.binary())], ["lang", "x"])

    sample = (chosen.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).distinct()
              .mapInArrow(measured, "lang string, x binary").limit(2 * per_language * len(counts)).toArrow())
    names = np.array(sample["lang"].to_pylist(), object)
    x = np.frombuffer(b"".join(sample["x"].to_pylist()), np.float16).reshape(-1, WIDTH)
    of = {member: family for family, members in (known or FAMILIES).items() for member in members}
    families: dict[str, list[str]] = defaultdict(list)
    for name in sorted(set(names)):
        families[of.get(name, name)].append(name)
    groups = np.array([of.get(n, n) for n in names], object)
    machines = {}
    for label, classes in [(groups, sorted(families)), *[(names, members) for members in families.values()]]:
        for a, b in combinations(classes, 2):
            rows_ab = np.flatnonzero((label == a) | (label == b))
            machines[a, b] = fit_svm(x[rows_ab].astype(np.float32), np.where(label[rows_ab] == a, 1, -1).astype(np.float32))
    return LanguageModel(dict(families), machines)


def has_letter(text: Column) -> Column:
    """Whether a text can be in a language at all; false for null."""
    @F.arrow_udf("boolean")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([_LETTER.search(t.as_py() or "") is not None for t in one_array(texts)], pa.bool_())

    return found(text)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: a struct of ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter is ``und`` with score 0. All rows and
    other columns stay; an older column named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the languages alone

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t.as_py()) for t in one_array(texts)]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang_pred", "score"])

    return docs.withColumn(out, predicted(F.col(text)))
