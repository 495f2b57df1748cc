"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Documents with equal fingerprints are represented once. The different fingerprints are
rotated so that each of a few blocks of bits comes first, and sorted by Gray rank:
neighbours in that order share leading bits and differ in few others. Two fingerprints
within the distance agree in at least one whole block, so under that rotation they stand
in the same run. Runs are cut into leaves of bounded size. Within a leaf, each group of
neighbours is summarised by the bits that all of them share; a fingerprint is compared
with the summary first, and the whole group is skipped once the differences in the
shared bits alone exceed the distance. A run longer than a leaf, or one that crosses a
task's border, is finished by joining its leaves, again skipping leaves by their shared
bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.components import connected_components
from tesserae.llm.workers import prepare_workers
from tesserae.plans.output import write_and_read
from tesserae.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LEAF = 1024
GROUP = 32
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_STEP = 1 << 17


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of the word shingles, repeats included; 0 for a text without a word."""
    import xxhash

    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else iter([b" ".join(words)])
    digest, total, ones = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64)
    while block := [digest(s, HASH_SEED) for s in islice(shingles, _STEP)]:
        bits = np.unpackbits(np.array(block, ">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
        total += len(block)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes())


def with_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint", width: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint as a signed 64-bit integer."""
    prepare_workers(df.sparkSession, __name__)

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), width) for t in texts], np.uint64).view(np.int64))

    return df.withColumn(name, F.arrow_udf(run, "long", F.ArrowUDFType.SCALAR)(F.col(text)))


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit word in the Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits)) if bits else value


def linked(codes: np.ndarray, distance: int) -> np.ndarray:
    """Positions of the codes (in Gray order) that have another code within the distance."""
    n = len(codes)
    starts = np.arange(0, n, GROUP)
    every, some = np.bitwise_and.reduceat(codes, starts), np.bitwise_or.reduceat(codes, starts)
    shared = ~(every ^ some)
    padded = np.concatenate([codes, np.zeros(-n % GROUP, np.uint64)]).reshape(-1, GROUP)
    real = (np.arange(padded.size) < n).reshape(-1, GROUP)
    hit = np.zeros(n, bool)
    for at in range(0, n, 256):
        own = codes[at:at + 256]
        row, group = np.nonzero(np.bitwise_count((own[:, None] ^ every[None, :]) & shared[None, :]) <= distance)
        near = (np.bitwise_count(own[row, None] ^ padded[group]) <= distance) & real[group]
        hit[at:at + 256] = np.bincount(row, near.sum(axis=1), minlength=len(own)) > 1  # one of them is the code itself
    return np.flatnonzero(hit)


def spanning_links(codes: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """(members, root) of each set of codes connected by steps within the distance."""
    rest, found = codes[linked(codes, distance)], []
    while len(rest):
        root, frontier, members, rest = rest[0], rest[:1], [], rest[1:]
        while len(frontier) and len(rest):
            near = np.zeros(len(rest), bool)
            for at in range(0, len(frontier), 256):
                near |= (np.bitwise_count(frontier[at:at + 256, None] ^ rest[None, :]) <= distance).any(axis=0)
            frontier, rest = rest[near], rest[~near]
            members.append(frontier)
        members = np.concatenate([np.zeros(0, np.uint64), *members])
        found.append((members, np.full(len(members), root)))
    return found


def _back(codes: np.ndarray, turns: np.ndarray | int) -> np.ndarray:
    """Undo the rotation; signed, as Spark stores them."""
    turns = np.asarray(turns, np.uint64)
    return ((codes >> turns) | (codes << ((np.uint64(64) - turns) % np.uint64(64)))).view(np.int64)


_FOUND = "a long, b long, turn int, run long, leaf long, every long, some long, members array<long>"


def _rows(links: list, leaves: list) -> pa.RecordBatch:
    a = np.concatenate([x for x, _ in links]) if links else np.zeros(0, np.int64)
    b = np.concatenate([x for _, x in links]) if links else np.zeros(0, np.int64)
    none, empty = [None] * len(leaves), [None] * len(a)
    columns = [pa.array([*a.tolist(), *none], pa.int64()), pa.array([*b.tolist(), *none], pa.int64())]
    for k, kind in enumerate([pa.int32(), *[pa.int64()] * 4, pa.list_(pa.int64())]):
        columns.append(pa.array([*empty, *[leaf[k] for leaf in leaves]], kind))
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "turn", "run", "leaf", "every", "some", "members"])


def _search_sorted(block: int, distance: int):
    """Cut sorted codes into leaves, link within them, and pass on the runs that a leaf doesn't hold whole."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, turns, opened = np.zeros(0, np.uint64), np.zeros(0, np.int64), True

        def leaf(size: int, closed: bool) -> pa.RecordBatch:
            """Take the first ``size`` codes; the last run ends there if ``closed``."""
            nonlocal codes, turns, opened
            own, turn = codes[:size], turns[:size]
            codes, turns = codes[size:], turns[size:]
            links, leaves = [], []
            for t in np.unique(turn):
                links += [(_back(m, t), _back(r, t)) for m, r in spanning_links(own[turn == t], distance)]
            run = own >> np.uint64(64 - block)
            ends = [0] * opened + [len(own) - 1] * (not closed)
            for turn_, run_ in {(int(turn[i]), int(run[i])) for i in ends}:
                part = own[(turn == turn_) & (run == run_)]
                every, some = np.bitwise_and.reduce(part), np.bitwise_or.reduce(part)
                signed = np.array([part[0], every, some], np.uint64).view(np.int64).tolist()
                leaves.append((turn_, run_, *signed, part.view(np.int64).tolist()))
            opened = not closed
            return _rows(links, leaves)

        for batch in batches:
            turns = np.concatenate([turns, batch.column(0).to_numpy().astype(np.int64)])
            codes = np.concatenate([codes, batch.column(1).to_numpy().view(np.uint64)])
            while len(codes) > LEAF:
                key = (codes[:LEAF + 1] >> np.uint64(64 - block)).astype(np.int64) + (turns[:LEAF + 1] << block)
                borders = np.flatnonzero(np.diff(key)) + 1
                yield leaf(int(borders[-1]), True) if len(borders) else leaf(LEAF, False)
        if len(codes):
            yield leaf(len(codes), False)
    return search


def _search_pairs(distance: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for turn, x, y in zip(*(c for c in batch.columns)):
                codes = np.concatenate([x.values.to_numpy(), y.values.to_numpy()]).view(np.uint64)
                links = [(_back(m, turn.as_py()), _back(r, turn.as_py())) for m, r in spanning_links(codes, distance)]
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*links)], ["a", "b"])
    return search


def fingerprint_links(fingerprints: DataFrame, name: str = "fingerprint", distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect exactly the different fingerprints reachable in steps within ``distance`` bits.

    The links span each connected set; not every close pair is listed.
    """
    prepare_workers(fingerprints.sparkSession, __name__)
    block = 64 // (distance + 1)
    turned = fingerprints.select(F.explode(F.array(*[
        F.struct(F.lit(k * block).alias("turn"), _rotated(F.col(name), k * block).alias("code"))
        for k in range(distance + 1)])).alias("x")).select("x.*")
    ordered = (turned.withColumn("rank", gray_rank(F.col("code"))).repartitionByRange("turn", "rank")
               .sortWithinPartitions("turn", "rank").select("turn", "code"))
    found = write_and_read(ordered.mapInArrow(_search_sorted(block, distance), _FOUND), "simhash_leaves")
    leaves = found.where(F.col("turn").isNotNull())
    x, y = leaves.alias("x"), leaves.alias("y")
    shared = lambda side: F.bitwise_not(F.col(f"{side}.every").bitwiseXOR(F.col(f"{side}.some")))
    apart = F.col("x.every").bitwiseXOR(F.col("y.every")).bitwiseAND(shared("x")).bitwiseAND(shared("y"))
    pairs = (x.join(y, (F.col("x.turn") == F.col("y.turn")) & (F.col("x.run") == F.col("y.run"))
                    & (F.col("x.leaf") < F.col("y.leaf")) & (F.bit_count(apart) <= distance))
             .select("x.turn", F.col("x.members").alias("x"), F.col("y.members").alias("y")))
    across = pairs.repartition(F.xxhash64("x", "y")).mapInArrow(_search_pairs(distance), "a long, b long")
    return found.where(F.col("turn").isNull()).select("a", "b").unionByName(across)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """One row (key, fingerprint, component_id) per document.

    ``component_id`` is the smallest key reachable over links between fingerprints that
    differ in at most ``distance`` bits. Texts without a word (null ones too) have
    fingerprint 0 and are linked like any other.
    """
    marked = write_and_read(with_fingerprint(df.select(key, text), text, width=width).select(key, "fingerprint"), "fingerprints")
    classes = write_and_read(marked.groupBy("fingerprint").agg(F.min(key).alias("first")), "fingerprint_classes")
    roots = connected_components(fingerprint_links(classes.select("fingerprint"), distance=distance))
    reached = classes.join(roots, F.col("fingerprint") == F.col("node"))
    smallest = reached.groupBy("root").agg(F.min("first").alias("component"))
    named = reached.join(smallest, "root").select("fingerprint", "component")
    components = classes.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(components, "fingerprint").select(key, "fingerprint", "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document, with its fingerprint in hexadecimal."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
