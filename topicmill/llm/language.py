"""Language identification in two steps: the family, then the language within it.

Both steps are one-versus-one linear support vector machines over hashed runs of one to
three letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import write_scratch
from .ranges import unused
from .words import text_slices

UNKNOWN = "und"
WIDTH = 4096
TEXTS_AT_ONCE = 50  # counting takes some 50 bytes for each of their characters
# Languages by family; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
Planes = dict[tuple[str, str], tuple[np.ndarray, float]]


class LanguageModel(NamedTuple):
    families: dict[str, list[str]]
    planes: Planes


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("<U1"))


def letter_runs(texts: list[str | None], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text: hashed counts of runs of one to three characters (length 1 after square roots), and the number of letters.

    Case is ignored, and every character that is no letter counts as a gap.
    """
    lowered = [(text or "").lower() for text in texts]
    sizes = np.array([len(text) + 1 for text in lowered], np.int64)
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    kept = letters[codes]
    # Two places lead, so that every character has two before it.
    codes = np.concatenate([np.zeros(2, np.uint32), np.where(kept, codes, np.uint32(0))])
    kept = np.concatenate([kept.take([-2, -1], mode="wrap"), kept])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    found, n_letters = np.empty((len(texts), WIDTH)), np.zeros(len(texts))
    for first in range(0, len(texts), TEXTS_AT_ONCE):
        last = min(first + TEXTS_AT_ONCE, len(texts))
        start, stop = ends[first], ends[last]
        owner = np.repeat(np.arange(last - first), sizes[first:last])
        counts = np.zeros((last - first) * WIDTH)
        key = codes[start + 2:stop + 2].astype(np.uint64)
        used = kept[start + 2:stop + 2]
        n_letters[first:last] = np.bincount(owner, used, last - first)
        for back in range(3):
            if back:
                key = key * np.uint64(0x100000001B3) + codes[start + 2 - back:stop + 2 - back] + np.uint64(1)
                used = used | kept[start + 2 - back:stop + 2 - back]
            place = ((key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
            counts += np.bincount((owner * WIDTH + place)[used], minlength=len(counts))
        own = np.sqrt(counts.reshape(-1, WIDTH))
        np.divide(own, np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9), out=found[first:last])
    return found, n_letters


def _family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def draw(source: DataFrame, per_language: int) -> tuple[list[str], DataFrame]:
    """All labels, and about ``per_language`` distinct texts of each (all, if there are fewer), however often each occurs."""
    sizes = {r.label: r.n for r in source.groupBy("label").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return [], source
    part = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    limits = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, per_language / n)])
    return sorted(sizes), source.where(part < F.element_at(limits, F.col("label"))).distinct().sortWithinPartitions("label", "text")


def fit(labelled: DataFrame, per_language: int = 500, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Learn from about ``per_language`` distinct texts of each label, chosen by a hash of the text.

    Rows with a null text or label are left out.  Without any labelled text every prediction is ``und``.
    """
    source = labelled.select(F.col(text_column).cast("string").alias("text"), F.col(label_column).cast("string").alias("label")).dropna()
    labels, drawn = draw(source, per_language)
    if not labels:
        return LanguageModel({}, {})

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in text_slices(batches, limit=1 << 20, rows=500):
            found, _ = letter_runs(batch["text"].to_pylist(), letters)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(list(found), pa.list_(pa.float64()))], ["label", "x"])

    sample = write_scratch(drawn.mapInArrow(features, "label string, x array<double>"), "language-sample")
    families: dict[str, list[str]] = {}
    for language in labels:
        families.setdefault(_family(language), []).append(language)
    vectors = sample.select("label", array_to_vector("x").alias("features")).coalesce(4)

    def plane(first: list[str], second: list[str]) -> tuple[np.ndarray, float]:
        rows = vectors.where(F.col("label").isin(first + second)).withColumn("label", F.col("label").isin(first).cast("double"))
        model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(rows)
        return model.coefficients.toArray(), model.intercept

    planes = {(a, b): plane(families[a], families[b]) for a, b in combinations(families, 2)}
    planes |= {(a, b): plane([a], [b]) for members in families.values() for a, b in combinations(members, 2)}
    return LanguageModel(families, planes)


def _decide(rows: np.ndarray, names: list[str], planes: Planes) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that wins most duels, and how surely (0 to 1) it wins its closest one."""
    margins = np.full((len(rows), len(names), len(names)), np.inf)
    for (i, a), (j, b) in combinations(enumerate(names), 2):
        weights, offset = planes[a, b]
        margins[:, i, j] = rows @ weights + offset
        margins[:, j, i] = -margins[:, i, j]
    best = np.tanh(margins).sum(axis=2).argmax(axis=1)
    closest = margins[np.arange(len(rows)), best].min(axis=1, initial=np.inf)
    return best, 1 / (1 + np.exp(-4 * np.clip(closest, -10, 10)))


def predict(docs: DataFrame, model: LanguageModel, text_column: str = "text", label: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add each text's language and a score from 0 to 1; existing columns of these names are replaced.

    Null texts and texts without a letter are ``und`` with score 0.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        families, planes = shared.value
        names, letters = list(families), letter_table()
        for batch in batches:
            languages, scores = [], []
            for part in text_slices(iter([pa.RecordBatch.from_arrays([batch], ["text"])]), limit=1 << 20, rows=500):
                rows, count = letter_runs(part["text"].to_pylist(), letters)
                found, sure = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows))
                if names:
                    family, chance = _decide(rows, names, planes)
                    for i, name in enumerate(names):
                        own = np.flatnonzero((family == i) & (count > 0))
                        language, closer = _decide(rows[own], families[name], planes)
                        found[own], sure[own] = np.array(families[name], object)[language], chance[own] * closer
                languages += found.tolist()
                scores += sure.tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = unused(docs, "found")
    return (docs.withColumn(found, run(F.col(text_column).cast("string")))
            .withColumns({label: F.col(f"{found}.lang"), score: F.col(f"{found}.score")}).drop(found))
