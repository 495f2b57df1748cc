"""Document quality rules whose limits follow the data.

Every document is measured (words, symbols, repeated lines, repeated word windows).
The limits are not fixed numbers: each language and source gets its own, read from
quantile sketches of its documents. A sketch is a few kilobytes whatever the group's
size and is combined before the shuffle, so a source holding a third of the corpus
costs no more than any other. The fewer documents a source has, the more weight its
limits give to the whole language. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 3
MIN_WORDS = 50
# A limit lies this many times the distance between median and upper quantile above the median.
SPREADS = 8.0
# Measure -> its upper quantile. Junk can't move the upper quartile until it is a quarter of a
# source. Repetition is rare in most texts, so only the upper tenth shows how much is usual.
UPPER = {"symbol_share": 0.75, "dup_line_share": 0.9, "repeat_share": 0.9, "word_length": 0.75}
# What any document may have beyond its limit, so that one short list or refrain rejects no text:
# symbols, repeated lines, repeated words, and characters a word.
TOLERANCE = {"symbol_share": 10, "dup_line_share": 3, "repeat_share": 30, "word_length": 0.5}
# A source with this many documents has limits halfway between its own and those of its language.
EVEN_WEIGHT = 10


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the word, symbol and repetition counts of every whole text.

    A word is a run of characters other than ASCII white space. ``n_dup_lines`` counts
    lines with a word that equal an earlier line; ``n_repeat_words`` counts the words
    covered by 3-word windows that occur more than once in the text. A null or empty
    text counts zero everywhere. Columns of the same names are replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(t, "\n", -1), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    df = df.withColumns({
        "n_symbols": F.regexp_count(t, F.lit(SYMBOL)).cast("long"),
        "__lines": lines,
        "__words": F.regexp_extract_all(t, F.lit(WORD), F.lit(0)),
    })
    df = df.withColumns({
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "__hashes": F.transform(
            F.slice("__words", 1, F.greatest(F.size("__words") - (WINDOW - 1), F.lit(0))),
            lambda w, i: F.xxhash64(w, *[F.get("__words", i + k) for k in range(1, WINDOW)])),
    }).drop("__words", "__lines")
    # (hash, position) of each window: equal windows are neighbours once sorted. Most texts repeat
    # no window and need no sort.
    df = df.withColumn("__windows", F.when(
        F.size(F.array_distinct("__hashes")) < F.size("__hashes"),
        F.sort_array(F.transform("__hashes", lambda h, i: F.struct(h.alias("h"), i.alias("at")))))).drop("__hashes")
    same = lambda x, i: F.coalesce(F.get("__windows", i)["h"] == x["h"], F.lit(False))
    df = df.withColumn("__repeats", F.transform(
        F.filter("__windows", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))
    covered = F.flatten(F.transform("__repeats", lambda at: F.array(*[at + F.lit(k) for k in range(WINDOW)])))
    words_covered = F.coalesce(F.array_size(F.array_distinct(covered)), F.lit(0))
    return (df.withColumn("n_repeat_words", words_covered.cast("long"))
            .drop("__windows", "__repeats"))


def base_failed() -> Column:
    """Too short, or more than half of the words lie in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measures() -> dict[str, tuple[Column, Column]]:
    """Measure -> (amount, size that it is taken as a share of)."""
    return {"symbol_share": (F.col("n_symbols"), F.col("word_chars")), "dup_line_share": (F.col("n_dup_lines"), F.col("n_lines")),
            "repeat_share": (F.col("n_repeat_words"), F.col("n_words")), "word_length": (F.col("word_chars") / F.col("n_words"), F.lit(1))}


def limits(measured: DataFrame, language: str = "lang", source: str = "source", spreads: float = SPREADS) -> DataFrame:
    """One row per (language, source) with the highest usual value of each measure.

    Medians and upper quantiles are those of the source, averaged with those of its
    language; the weight of the source grows with its documents. Only documents that pass
    the base rules are sketched. Null languages and sources form groups of their own.
    """
    passed = measured.where(~base_failed()).select(language, source, *[(n / size).alias(name) for name, (n, size) in _measures().items()])
    by_source = passed.groupBy(language, source).agg(
        F.count(F.lit(1)).alias("__n"), *[F.kll_sketch_agg_double(n).alias(n) for n in UPPER])
    by_language = (by_source.groupBy(F.col(language).alias("__language"))
                   .agg(*[F.kll_merge_agg_double(n).alias(f"__{n}") for n in UPPER]))
    both = by_source.join(by_language, F.col(language).eqNullSafe(F.col("__language")))
    weight = F.col("__n") / (F.col("__n") + EVEN_WEIGHT)
    out = []
    for name, rank in UPPER.items():
        middle, upper = (weight * F.kll_sketch_get_quantile_double(name, F.lit(q))
                         + (1 - weight) * F.kll_sketch_get_quantile_double(f"__{name}", F.lit(q)) for q in (0.5, rank))
        out.append((middle + spreads * (upper - middle)).alias(f"max_{name}"))
    return both.select(language, source, *out)


def judge(measured: DataFrame, language: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document is kept when it passes the base rules and exceeds no limit of its language
    and source by more than the tolerance. ``measured`` is read twice: pass written data.
    """
    bounds = limits(measured, language, source).select(
        F.col(language).alias("__language"), F.col(source).alias("__source"), *[f"max_{n}" for n in UPPER])
    joined = measured.join(bounds, F.col(language).eqNullSafe(F.col("__language"))
                           & F.col(source).eqNullSafe(F.col("__source")), "left")
    within = F.lit(True)
    for name, (amount, size) in _measures().items():
        within = within & F.coalesce(amount <= F.col(f"max_{name}") * size + TOLERANCE[name], F.lit(True))
    return (joined.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & within})
            .drop("__language", "__source", *[f"max_{n}" for n in UPPER]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The measures of every document and whether the rules keep it."""
    docs = read_table(spark, root, "documents")
    measured = measure(docs.select("doc_id", "lang", "source", "text")).drop("text")
    return judge(write_and_read(measured, "quality_measures")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
