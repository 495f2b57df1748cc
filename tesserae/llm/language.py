"""Language identification in two steps: the language family, then the language within it.

Texts are described by the byte pairs and triples of their letters. Linear support
vector machines, one for each pair of classes, first choose the family and then, among
the languages of that family only, the language. Related languages are thus told apart
by machines that saw nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.workers import prepare_workers
from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

DIMENSIONS = 2048
# About this many labelled texts of each language are used to fit the machines.
SAMPLE_PER_LANGUAGE = 600
UNDETERMINED = "und"
# Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_SLICE = 1 << 20


def describe(text: str | None) -> np.ndarray | None:
    """Unit vector of hashed byte pairs and triples, or None for a text without a letter."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower())
    if not any(map(str.isalpha, letters)):  # numerals such as fractions are left in, but are no letters
        return None
    codes = np.frombuffer(f" {letters} ".encode(), np.uint8)
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(codes) - 2, _SLICE):
        c = codes[at:at + _SLICE + 2].astype(np.uint32)
        pairs = c[:-2] * np.uint32(256) + c[1:-1]
        triples = pairs * np.uint32(256) + c[2:] + np.uint32(1 << 24)
        for grams in (pairs, triples):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMENSIONS)
    root = np.sqrt(counts)
    return root / np.linalg.norm(root)


def family_of(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


@dataclass
class Machines:
    """Pairwise linear machines between named classes; a positive margin favours the first."""
    classes: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def choose(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winning class of each row, and its mean share of the pairwise votes."""
        if len(self.classes) == 1:
            return np.zeros(len(x), int), np.ones(len(x))
        votes = np.zeros((len(x), len(self.classes)))
        first = 1 / (1 + np.exp(-3 * (x @ self.weights.T + self.bias)))
        for k, (a, b) in enumerate(self.pairs):
            votes[:, a] += first[:, k]
            votes[:, b] += 1 - first[:, k]
        best = votes.argmax(axis=1)
        return best, votes[np.arange(len(x)), best] / (len(self.classes) - 1)


@dataclass
class LanguageModel:
    families: Machines
    languages: list[Machines]


def _fit_pairs(sample: DataFrame, label: str, classes: list[str]) -> Machines:
    pairs = list(combinations(range(len(classes)), 2))
    weights, bias = np.zeros((len(pairs), DIMENSIONS)), np.zeros(len(pairs))
    for k, (a, b) in enumerate(pairs):
        both = sample.where(F.col(label).isin(classes[a], classes[b]))
        fitted = LinearSVC(featuresCol="features", labelCol="target", maxIter=8, regParam=1e-4).fit(
            both.select("features", (F.col(label) == classes[a]).cast("double").alias("target")))
        weights[k], bias[k] = fitted.coefficients.toArray(), fitted.intercept
    return Machines(classes, pairs, weights, bias)


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
        per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on a sample of about ``per_language`` texts of each language, chosen by a hash of ``key``.

    Rows with a null language or no letter are left out. Without any language the result
    is None.
    """
    prepare_workers(labelled.sparkSession, __name__)
    labelled = labelled.where(F.col(language).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(language).count().collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, per_language / n)])
    spread = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)

    def features(texts: pa.Array) -> pa.Array:
        return pa.array([None if v is None else v.astype(np.float32) for v in map(describe, texts.to_pylist())],
                        pa.list_(pa.float32()))

    vectors = F.arrow_udf(features, "array<float>", F.ArrowUDFType.SCALAR)
    chosen = labelled.where(spread < share[F.col(language)]).select(F.col(language).alias("language"),
                                                                    vectors(F.col(text)).alias("grams"))
    families = {name: family_of(name) for name in sizes}
    sample = write_and_read(chosen, "language_sample").where(F.col("grams").isNotNull())
    sample = sample.select(
        "language", F.create_map(*[F.lit(x) for item in families.items() for x in item])[F.col("language")].alias("family"),
        array_to_vector(F.col("grams").cast("array<double>")).alias("features"))
    present = sorted(r[0] for r in sample.select("language").distinct().collect())
    if not present:
        return None
    names = sorted({families[name] for name in present})
    return LanguageModel(_fit_pairs(sample, "family", names),
                         [_fit_pairs(sample, "language", [x for x in present if families[x] == name]) for name in names])


def identify(df: DataFrame, model: LanguageModel | None, text: str = "text", language: str = "lang_pred",
             score: str = "score") -> DataFrame:
    """Add the predicted language of every whole text and a score from 0 to 1.

    Texts that are null or hold no letter, and all texts without a model, are ``und``
    with score 0. Columns of the same names are replaced.
    """
    prepare_workers(df.sparkSession, __name__)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for at in range(0, len(texts) if model else 0, 256):
                found = [(at + i, v) for i, t in enumerate(texts[at:at + 256]) if (v := describe(t.as_py())) is not None]
                if not found:
                    continue
                rows, x = np.array([i for i, _ in found]), np.stack([v for _, v in found])
                family, sure = model.families.choose(x)
                for f in np.unique(family):
                    own = family == f
                    best, within = model.languages[f].choose(x[own])
                    for i, b, s in zip(rows[own], best, sure[own] * within):
                        names[i], scores[i] = model.languages[f].classes[b], s
            yield pa.StructArray.from_arrays([pa.array(names), pa.array(scores)], ["language", "score"])

    predict = F.arrow_udf(run, "struct<language: string, score: double>", F.ArrowUDFType.SCALAR_ITER)
    return (df.withColumn("__language", predict(F.col(text)))
            .withColumns({language: F.col("__language.language"), score: F.col("__language.score")}).drop("__language"))


def held_out(key: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    """True for rows kept out of training, by the CRC-32 of the key's decimal text."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = fit(docs.where(~held_out()))
    return (identify(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))
