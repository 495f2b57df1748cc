"""Collocations: phrases whose words stand together more often than apart.

Counting follows the stripes pattern. Each task keeps, for every prefix of words, a
counter of the words that follow it. The empty prefix counts single words; a prefix of two
words counts their extensions, the end of a piece included. Stripes of equal prefixes are
added element by element. The merged stripe of a prefix then gives its extensions, the
prefix's own count (their sum) and the largest extension, which decides whether the
prefix is only a part of a longer phrase.

Stripes travel in buckets, as compressed Arrow tables. A bucket has all stripes of its
prefixes; only the few prefixes with a notable share of the text are split by their next
word, and their sums are added afterwards. How many buckets there are follows from the
amount of text, so that one bucket always fits in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tesserae.llm.workers import prepare_workers
from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

MIN_COUNT = 10
TOP = 2000
UNKNOWN = "und"
# A phrase is dropped when a longer one holds this share of its occurrences, in percent.
SUBSUMED = 50
# Words counted at once; keeps three word numbers within 63 bits.
BLOCK_WORDS = 1 << 20
TASK_BYTES = 16 << 20
BUCKET_BYTES = 8 << 20
# Prefixes with a larger share of all words are split. There can be no more than 1 / HOT_SHARE of them.
HOT_SHARE = 1e-4
HOT_SAMPLE_BYTES = 32 << 20
# A prefix seen less often in one block says nothing about its share of the text.
HOT_LEAST = 50
# Parts of a language that are ranked on their own first, so that no task sorts all of its phrases.
RANKED_PARTS = 64
END = "\n"


def _words(texts: pa.Array) -> pa.Array:
    """The words of all texts in order, with END after each piece."""
    texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"[.,;:!?\n\x0b\f\r]", " \n ")
    texts = pc.binary_join_element_wise(pc.replace_substring(texts, "\t", " "), END, " ")
    words = pc.split_pattern(texts, " ").flatten()
    return pa.concat_arrays([words.filter(pc.not_equal(words, "")), pa.array([END, END])])


def _stripes(words: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(names, hashes, elements, counts) of each block; an element is a row of three word numbers.

    Elements of the empty prefix are (-1, -1, word), the others (first, second, next).
    """
    import xxhash

    for at in range(0, len(words) - 2, BLOCK_WORDS):
        coded = words.slice(at, BLOCK_WORDS + 2).dictionary_encode()
        names, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in names.to_pylist()], np.uint64)
        size, end = len(names), pc.index(names, END).as_py()
        one, two, three = code[:-2], code[1:-1], code[2:]
        inside = (one != end) & (two != end)
        keys, counts = np.unique((one[inside] * size + two[inside]) * size + three[inside], return_counts=True)
        longer = np.column_stack([keys // size ** 2, keys // size % size, keys % size])
        single = np.bincount(one, minlength=size)
        if end >= 0:
            single[end] = 0
        used = np.flatnonzero(single)
        none = np.full(len(used), -1)
        yield names, hashes, np.concatenate([np.column_stack([none, none, used]), longer]), np.concatenate([single[used], counts])


def _prefix_hash(hashes: np.ndarray, elements: np.ndarray) -> np.ndarray:
    mixed = hashes[elements[:, 0]] * np.uint64(0x9E3779B97F4A7C15) + hashes[elements[:, 1]]
    return np.where(elements[:, 0] < 0, np.uint64(0), mixed)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(lang, names, hashes, elements, counts) of the texts of a task, a few megabytes at a time."""
    def flush(held: list[pa.RecordBatch]) -> Iterator[tuple]:
        table = pa.Table.from_batches(held)
        for lang in table.column("lang").unique().to_pylist():
            texts = table.filter(pc.equal(table.column("lang"), lang)).column("text").combine_chunks()
            for found in _stripes(_words(texts)):
                yield lang, *found

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > TASK_BYTES:
            yield from flush(held)
            held, size = [], 0
    if held:
        yield from flush(held)


def _find_hot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, _, hashes, elements, counts in _blocks(batches):
        prefix, at = np.unique(_prefix_hash(hashes, elements), return_inverse=True)
        n = np.bincount(at, counts).astype(np.int64)
        seen = n >= max(HOT_SHARE / 4 * n.sum(), HOT_LEAST)
        yield pa.RecordBatch.from_arrays([pa.array(prefix[seen].view(np.int64)), pa.array(n[seen])], ["prefix", "n"])


def _count_stripes(buckets: int, hot: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for lang, names, hashes, elements, counts in _blocks(batches):
            route = _prefix_hash(hashes, elements)
            split = np.isin(route, hot)
            route = np.where(split, route + hashes[elements[:, 2]], route) * np.uint64(0xD6E8FEB86659FD93)
            bucket = ((route >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bucket, (one, two, three) = bucket[order], elements[order].T
            word = lambda codes: names.take(pa.array(codes, mask=codes < 0))
            prefix = pc.fill_null(pc.binary_join_element_wise(word(one), word(two), " "), "")
            table = pa.table({"prefix": prefix, "next": word(three), "n": counts[order], "split": split[order]})
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            stripes = []
            for start, end in zip(starts, [*starts[1:], len(bucket)]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
                    writer.write_table(table.slice(start, end - start))
                stripes.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(starts), pa.string()), pa.array(bucket[starts]), pa.array(stripes, pa.binary())],
                ["lang", "bucket", "stripes"])
    return run


def _merge_stripes(least: int):
    """Phrases of a bucket with their counts; the phrase '' has the number of words."""
    def run(rows: pa.Table) -> pa.Table:
        tables = [pa.ipc.open_stream(s.as_buffer()).read_all() for s in rows.column("stripes")]
        merged = (pa.concat_tables(tables).group_by(["prefix", "next"])
                  .aggregate([("n", "sum"), ("split", "max")]).rename_columns(["prefix", "next", "n", "split"]))
        extends = pc.and_(pc.not_equal(merged["next"], END), pc.greater_equal(merged["n"], least))
        named = merged.filter(extends)
        single = pc.equal(named["prefix"], "")
        phrase = pc.if_else(single, named["next"], pc.binary_join_element_wise(named["prefix"], named["next"], " "))
        longest = pc.if_else(extends, merged["n"], 0)
        prefixes = (merged.append_column("longest", longest).group_by("prefix")
                    .aggregate([("n", "sum"), ("longest", "max"), ("split", "max")]))
        prefixes = prefixes.filter(pc.or_(prefixes["split_max"], pc.greater_equal(prefixes["n_sum"], least)))
        words = pc.if_else(pc.equal(prefixes["prefix"], ""), 0, 2)
        out = pa.concat_tables([
            pa.table({"phrase": phrase, "words": pc.if_else(single, 1, 3), "n": named["n"], "longest": pa.nulls(len(named), pa.int64())}),
            pa.table({"phrase": prefixes["prefix"], "words": words, "n": prefixes["n_sum"], "longest": prefixes["longest_max"]})])
        return out.add_column(0, "lang", pa.array([rows.column("lang")[0].as_py()] * len(out), pa.string()))
    return run


def count_phrases(df: DataFrame, text: str = "text", language: str = "lang", least: int = MIN_COUNT) -> DataFrame:
    """Rows (lang, phrase, words, n, longest) of all phrases of 1 to 3 words found ``least`` times or more.

    ``longest`` is the count of the most frequent third word after a phrase of two, if
    the phrase of three is listed itself. The phrase '' has the number of all words of its language. Pieces end at punctuation and
    line breaks; phrases don't cross them.
    """
    spark = df.sparkSession
    prepare_workers(spark, __name__)
    texts = df.select(F.coalesce(F.col(language), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    # Which prefixes are split changes the balance of tasks, not the counts, so a sample is enough to find them.
    sample = texts.sample(min(1.0, HOT_SAMPLE_BYTES / max(size, 1)), seed=1) if size > HOT_SAMPLE_BYTES else texts
    seen = sample.mapInArrow(_find_hot, "prefix long, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
    top = [r.prefix for r in seen.orderBy(F.desc("n")).limit(int(1 / HOT_SHARE)).collect()]
    hot = np.union1d(np.array(top, np.int64).view(np.uint64), np.zeros(1, np.uint64))  # the empty prefix always is
    buckets = max(size // BUCKET_BYTES, 16)
    merged = (texts.mapInArrow(_count_stripes(buckets, hot), "lang string, bucket int, stripes binary")
              .groupBy("lang", "bucket").applyInArrow(_merge_stripes(least), "lang string, phrase string, words long, n long, longest long"))
    return (merged.groupBy("lang", "phrase").agg(F.max("words").alias("words"), F.sum("n").alias("n"), F.max("longest").alias("longest"))
            .where((F.col("n") >= least) | (F.col("words") == 0)))


def _score(a: str, left: str, right: str) -> Column:
    whole = lambda c: f"CAST({c} AS DECIMAL(15,0))"
    return F.expr(f"(1000000 * ({whole(a)} * {whole(a)})) DIV ({whole(left)} * {whole(right)})")


def find_collocations(counts: DataFrame, top: int = TOP, subsumed: int = SUBSUMED) -> DataFrame:
    """The best phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase is cut where that gives the lowest score, a * a / (l * r) in millionths,
    from its own count and those of its parts. Phrases that a longer one mostly covers
    are left out. ``counts`` (see ``count_phrases``) is read several times: pass written
    data.
    """
    phrases = counts.where("words > 1")
    covered = (counts.where("words = 3").groupBy("lang", F.substring_index("phrase", " ", -2).alias("phrase"))
               .agg(F.max("n").alias("covered")))
    longest = F.greatest(F.coalesce("longest", F.lit(0)), F.coalesce("covered", F.lit(0)))
    free = phrases.join(covered, ["lang", "phrase"], "left").where((F.col("words") == 3) | (100 * longest < subsumed * F.col("n")))
    cuts = free.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), (F.col("words") - 1).cast("int"))).alias("k"))
    cuts = cuts.withColumns({"left": F.expr("substring_index(phrase, ' ', k)"),
                             "right": F.expr("substring_index(phrase, ' ', cast(k - words as int))")})
    parts = counts.where("words > 0")
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    lowest = (cuts.withColumn("score", _score("a", "l", "r")).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    best = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    for keys in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return find_collocations(write_and_read(count_phrases(read_table(spark, root, "documents")), "phrase_counts"))
