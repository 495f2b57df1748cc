"""Language-model scores of documents by prediction by partial matching.

A text is its lower-case words with one space between them, closed by an end mark. The
model predicts it byte by byte, each from the ``CONTEXT_BYTES`` bytes before it, whatever
words they belong to. If a context has not seen the next byte in training, the model pays
for an escape, excludes the bytes that the context would have predicted, and asks the
next shorter context; after the empty one, all bytes left are equally likely.

The chance of a byte depends only on the string that it ends, so each different string of
``CONTEXT_BYTES`` + 1 bytes is scored once. All strings are counted, over all texts, and
stay in tables. The scores of at most ``SHARES`` frequent strings also go to every task;
the other strings of a text find theirs by a shuffled join. None of those is a hot key.
Words are counted and looked up in the same way, for the base score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.language import held_out
from tesserae.llm.workers import prepare_workers
from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

CONTEXT_BYTES = 5
# Contexts up to this length are few whatever the corpus, so every task gets their counts.
SHORT_CONTEXT = 2
WORD_SHARES = 1 << 17
SHARES = 1 << 19
FOLDS = 7
END = b"\n"
START = END * CONTEXT_BYTES
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_HASH_BITS = 21
_HASH_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Texts are packed together until they have this many bytes.
PACKED_BYTES = 1 << 21
# A task passes its word counts on whenever it holds this many different words.
DIFFERENT_WORDS = 300_000


def tokens(text: str | None) -> list[bytes]:
    """Lower-case words (A to Z only) and one end mark."""
    return [*(text or "").encode().translate(_LOWER).split(), END]


def _strings(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())


def count_words(df: DataFrame, text: str, trained: Column) -> DataFrame:
    """Every different word with ``c``, how often the training texts hold it (possibly never)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, others = Counter(), set()

        def taken() -> pa.RecordBatch:
            words = [*counts, *(others - counts.keys())]
            found = np.zeros(len(words), np.int64)
            found[:len(counts)] = list(counts.values())
            counts.clear()
            others.clear()
            return pa.RecordBatch.from_arrays([_strings(words), pa.array(found)], ["word", "n"])

        for batch in batches:
            for text_, use in zip(batch.column(0), batch.column(1).to_pylist()):
                (counts if use else others).update(tokens(text_.as_py()))
                if len(counts) + len(others) > DIFFERENT_WORDS:
                    yield taken()
        yield taken()

    parts = df.select(F.col(text), trained.alias("__trained")).mapInArrow(run, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("c"))


def pack(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The string of ``CONTEXT_BYTES`` + 1 bytes that each byte of the texts ends, as one integer, and each text's length."""
    joined = [b" ".join(words[:-1]) + END for words in texts]
    lengths = np.array([len(t) for t in joined], np.int64)
    codes = np.frombuffer(START + START.join(joined), np.uint8)
    nodes = np.zeros(len(codes) - CONTEXT_BYTES, np.int64)
    for at in range(CONTEXT_BYTES + 1):
        nodes <<= 8
        nodes |= codes[at:at + len(nodes)]
    own = np.ones(len(nodes), bool)
    ends = np.cumsum(lengths + CONTEXT_BYTES)[:-1] - CONTEXT_BYTES
    own[(ends[:, None] + np.arange(CONTEXT_BYTES)).ravel()] = False  # the start marks of the next text
    return nodes[own], lengths


def count_strings(df: DataFrame, text: str, trained: Column) -> DataFrame:
    """Every different string of ``pack`` with ``n``, its count in training texts, and ``uses``, that in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def taken() -> pa.RecordBatch:
            marked, uses = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(marked >> 1), pa.array(uses * (marked & 1)), pa.array(uses)],
                                              ["node", "n", "uses"])

        for batch in batches:
            for rows in _slices(batch):
                nodes, lengths = pack([tokens(t.as_py()) for t in rows.column(0)])
                held.append(nodes << 1 | np.repeat(np.array(rows.column(1).to_pylist(), bool), lengths))
                size += len(nodes)
                if size >= 2 * PACKED_BYTES:
                    yield taken()
                    size = 0
        if held:
            yield taken()

    parts = df.select(F.col(text), trained.alias("__trained")).mapInArrow(run, "node long, n long, uses long")
    return parts.groupBy("node").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses"))


def _slices(batch: pa.RecordBatch, text: int = 0) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``PACKED_BYTES`` of text."""
    sizes = np.array([0 if n is None else n for n in pc.binary_length(batch.column(text)).to_pylist()], np.int64)
    run = np.cumsum(sizes) // PACKED_BYTES
    starts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(batch)]
    for start, end in zip(starts, starts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def _found(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of the wanted keys, 0 for a key that is missing; ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    different, at = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(different), np.int64)
    np.add.at(sums, at, values)
    return different, sums


def log_chances(nodes: np.ndarray, counts: np.ndarray, short: np.ndarray, short_counts: np.ndarray) -> np.ndarray:
    """log10 of the chance of each string's last byte after the bytes before it.

    ``nodes`` must hold all counted strings that agree with one of them in the last
    ``SHORT_CONTEXT`` + 1 bytes of the context; a count may be 0. ``short`` are all
    strings of ``SHORT_CONTEXT`` + 1 bytes that training texts hold.
    """
    strings = {}  # by length of the context: strings seen and their counts
    for size in range(CONTEXT_BYTES, -1, -1):
        own = (short, short_counts) if size <= SHORT_CONTEXT else (nodes[counts > 0], counts[counts > 0])
        strings[size] = _summed(own[0] & ((1 << 8 * (size + 1)) - 1), own[1])
    scores, left = np.zeros(len(nodes)), np.arange(len(nodes))
    # What the longer context has seen: kinds of bytes, and their count after this context.
    kinds_out = total_out = np.zeros(len(nodes), np.int64)
    for size in range(CONTEXT_BYTES, -1, -1):
        seen, n = strings[size]
        wanted = nodes[left] & ((1 << 8 * (size + 1)) - 1)
        contexts, totals = _summed(seen >> 8, n)
        kinds = _found(contexts, _summed(seen >> 8, np.ones_like(n))[1], wanted >> 8)
        # Each kind of byte adds one to the weight of the escape.
        new = kinds - kinds_out
        total = _found(contexts, totals, wanted >> 8) - total_out + new
        count = _found(seen, n, wanted)
        scores[left] += np.log10(np.where(new > 0, np.where(count > 0, count, new) / np.maximum(total, 1), 1.0))
        if size:
            after = _summed(seen >> 8, _found(*strings[size - 1], seen & ((1 << 8 * size) - 1)))[1]
            total_out = _found(contexts, after, wanted >> 8)[count == 0]
        kinds_out = kinds[count == 0]
        left = left[count == 0]
    scores[left] -= np.log10(256 - kinds_out)
    return scores


def string_scores(strings: DataFrame) -> DataFrame:
    """Add each string's ``score`` to the table of ``count_strings``."""
    mask = (1 << 8 * (SHORT_CONTEXT + 1)) - 1
    few = (strings.where(F.col("n") > 0).groupBy(F.col("node").bitwiseAND(F.lit(mask)).alias("node"))
           .agg(F.sum("n").alias("n")).toArrow())
    short, short_counts = few["node"].to_numpy(), few["n"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held)
            scores = log_chances(rows["node"].to_numpy(), rows["n"].to_numpy(), short, short_counts)
            yield from rows.append_column("score", pa.array(scores)).to_batches(1 << 16)

    # All strings whose longer contexts may be asked for one another; there is a fixed number of them at most.
    alike = F.shiftright("node", 8).bitwiseAND(F.lit(mask))
    return strings.repartition(alike).mapInArrow(run, "node long, n long, uses long, score double")


def most_frequent(df: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest counts, at most ``most``; equal counts stay together."""
    step = F.floor(F.log2(count) * 16)
    reached, least = 0, None
    for at, rows in df.groupBy(step.alias("at")).agg(F.count(F.lit(1))).orderBy(F.desc("at")).collect():
        reached += rows
        if reached > most:
            break
        least = at
    return df.where(F.lit(False) if least is None else step >= least)


class FrequentScores:
    """Scores of frequent strings by hashed place. A string that finds its places taken is missing."""

    def __init__(self, nodes: np.ndarray, scores: np.ndarray) -> None:
        self.tables = []
        for factor in _HASH_FACTORS:
            keys, values = np.full(1 << _HASH_BITS, -1, np.int64), np.zeros(1 << _HASH_BITS)
            at = self._place(nodes, factor)
            keys[at] = nodes
            placed = keys[at] == nodes
            values[at[placed]] = scores[placed]
            self.tables.append((factor, keys, values))
            nodes, scores = nodes[~placed], scores[~placed]

    @staticmethod
    def _place(nodes: np.ndarray, factor: int) -> np.ndarray:
        return ((nodes.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    def find(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The score of each string, 0 if it is missing, and the places of the missing ones."""
        scores, left = np.zeros(len(nodes)), None
        for factor, keys, values in self.tables:
            wanted = nodes if left is None else nodes[left]
            at = self._place(wanted, factor)
            hit = keys[at] == wanted
            if left is None:
                scores, left = np.where(hit, values[at], 0.0), np.flatnonzero(~hit)
            else:
                scores[left[hit]] = values[at[hit]]
                left = left[~hit]
        return scores, left


def score_texts(df: DataFrame, trained: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per key: token counts, the unigram base score and the model's log10 probability.

    ``trained`` marks the rows to learn from. A null text is empty: only its end mark is
    scored. Rows that repeat a key are scored one by one and added up. Without training rows
    every byte is equally likely.
    """
    prepare_workers(df.sparkSession, __name__)
    words = write_and_read(count_words(df, text, trained), "word_counts")
    total, different = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    frequent = most_frequent(words.where(F.col("c") > 0), "c", WORD_SHARES).toArrow()
    known = {w.encode(): math.log10(c + 1) for w, c in zip(frequent["word"].to_pylist(), frequent["c"].to_pylist())}
    scored = write_and_read(string_scores(write_and_read(count_strings(df, text, trained), "string_counts")), "string_scores")
    # In ascending order, as the last one gets a place that several claim.
    common = most_frequent(scored.select("node", "uses", "score"), "uses", SHARES).toArrow().sort_by("uses")
    nodes, scores = common["node"].to_numpy(), common["score"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "word", "node", "n", "n_known", "base", "score"]
        shortcut = FrequentScores(nodes, scores)
        for batch in batches:
            for rows in _slices(batch, 1):
                texts = [tokens(t.as_py()) for t in rows.column(1)]
                sums, rare, sizes = [], [], []
                for words_ in texts:
                    found, base, others = 0, 0.0, []
                    for word, times in Counter(words_).items():
                        if (value := known.get(word)) is None:
                            others.append((word, times))
                        else:
                            found += times
                            base += times * value
                    sums.append((len(words_), found, base))
                    rare.append(others)
                    sizes.append(len(others))
                strings, lengths = pack(texts)
                values, missing = shortcut.find(strings)
                keys, owners = rows.column(0), np.repeat(np.arange(len(rows)), lengths)

                def none(count: int, *kinds: pa.DataType) -> list[pa.Array]:
                    return [pa.nulls(count, kind) for kind in kinds]

                yield pa.RecordBatch.from_arrays([
                    keys, *none(len(rows), pa.string(), pa.int64()), *map(pa.array, zip(*sums)),
                    pa.array(np.bincount(owners, values, len(rows)))], names)
                pairs = list(chain.from_iterable(rare))
                if pairs:
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(np.repeat(np.arange(len(rows)), sizes))), _strings([w for w, _ in pairs]),
                        *none(len(pairs), pa.int64()), pa.array([t for _, t in pairs], pa.int64()),
                        *none(len(pairs), pa.int64(), pa.float64(), pa.float64())], names)
                if len(missing):
                    yield pa.RecordBatch.from_arrays([
                        keys.take(pa.array(owners[missing])), *none(len(missing), pa.string()), pa.array(strings[missing]),
                        *none(len(missing), pa.int64(), pa.int64(), pa.float64(), pa.float64())], names)

    kind = df.schema[key].dataType.simpleString()
    # Written, as three branches read it.
    parts = write_and_read(df.select(key, text).mapInArrow(
        run, f"key {kind}, word string, node long, n long, n_known long, base double, score double"), "text_parts")
    none, zero = F.lit(0).cast("long"), F.lit(0.0)
    rare_words = (parts.where(F.col("word").isNotNull()).select("key", "word", "n").join(words, "word")
                  .select("key", none.alias("n"), F.when(F.col("c") > 0, F.col("n")).otherwise(0).alias("n_known"),
                          (F.col("n") * F.log10(F.col("c") + 1)).alias("base"), zero.alias("score")))
    rare_strings = (parts.where(F.col("node").isNotNull()).select("key", "node").join(scored.select("node", "score"), "node")
                    .select("key", none.alias("n"), none.alias("n_known"), zero.alias("base"), "score"))
    whole = parts.where(F.col("word").isNull() & F.col("node").isNull()).drop("word", "node")
    return whole.unionByName(rare_words).unionByName(rare_strings).groupBy("key").agg(
        F.sum("n").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.sum("base").alias("__base"), F.sum("score").alias("score")).select(
        F.col("key").alias(key), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("__base") - F.col("n_tokens") * math.log10(total + different + 1)).alias("base_score"), "score")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scores = score_texts(docs, ~held_out(folds=FOLDS))
    return scores.select("doc_id", held_out(folds=FOLDS).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
