"""Line removal, collocations and whitening against plain Python versions, on rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tesserae.llm import lines, phrases, whitening

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture
def many_ranges(spark):
    """Keep every range of a sort in a task of its own, small as it is."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def _write(folder, name, columns):
    pq.write_table(pa.table(columns), folder / f"{name}.parquet")


def _documents(folder, rows):
    ids, langs, texts = zip(*rows)
    _write(folder, "documents", {
        "doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()), "lang": pa.array(langs, pa.string()),
        "source": pa.array(["web"] * len(ids)), "n_chars": pa.array([len(t or "") for t in texts], pa.int64())})


def _kept_lines(docs):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in docs:
        whole = (text or "").split("\n")
        kept = [l for l in whole if len(key(l)) < 10 or min(holders[key(l)]) == doc]
        out[doc] = (len(whole), len(whole) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_repeated_lines_stay_in_the_first_document_only(spark, tmp_path, many_ranges):
    draw = np.random.default_rng(1)
    stock = [f"line number {i} of the stock" for i in range(30)] + ["short", "", "äöüäöüäöü", "äöüäöüäöüä", "  Subscribe to our letter\t"]
    docs = [(i, "\n".join(draw.choice(stock, draw.integers(1, 12))) + "\nSUBSCRIBE to our letter") for i in range(300)]
    docs += [(300, None), (301, ""), (302, "\n\n"), (303, "subscribe to our letter\r\nÄÖÜ own line of text"), (304, "x " * 50_000)]
    _documents(tmp_path, [(d, "en", t) for d, t in docs])
    found = lines.document_lines(spark, str(tmp_path)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == _kept_lines(docs)
    assert len(found) == len(docs)


def test_lines_under_null_repeated_and_clashing_columns(spark):
    docs = spark.createDataFrame([(None, "a line of some length", "x"), (1, "a line of some length\nan own line here", "x"),
                                  (1, "a line of some length\nan own line here", "x"), (1, "an own line here", "x")],
                                 "doc_id long, text string, keep string")
    cut = lines.cut_text(docs, lines.keep_bitmaps(docs))
    assert cut.columns == ["doc_id", "text", "keep", "n_lines", "n_dropped"]
    assert sorted((r.doc_id or 0, r.text) for r in cut.collect()) == [
        (0, "a line of some length"), (1, "an own line here"), (1, "an own line here"), (1, "an own line here")]
    assert lines.keep_bitmaps(docs.limit(0)).count() == 0


def _collocations(docs, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(100 * n >= 50 * a for p, n in f.items() if len(p) == 3 and n >= least and phrase in (p[:2], p[1:])):
                continue
            score, _, l, r = min((10 ** 6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:2000], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("block, share", [(1 << 20, 1e-4), (50, 0.05), (50, 1.0)])
def test_collocations_equal_plain_counting(spark, tmp_path, monkeypatch, block, share):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "HOT_SHARE", share)
    draw = np.random.default_rng(2)
    stock = ["the", "of", "New", "York", "city", "é", "a", "Z", "über", "x", "new\tyork", "new york city.", "of the,", "!", "\n", "  "]
    odds = np.array([6, 5, 3, 3, 2, 1, 2, 1, 1, 1, 2, 4, 9, 1, 1, 1]) / 43
    docs = [(lang, " ".join(draw.choice(stock, 60, p=odds))) for lang in ("en", "de", None) for _ in range(40)]
    docs += [("en", None), ("en", ""), ("xx", "..."), ("en", "of the " * 3000)]
    _documents(tmp_path, [(i, lang, text) for i, (lang, text) in enumerate(docs)])
    found = sorted(tuple(r) for r in phrases.document_phrases(spark, str(tmp_path)).collect())
    assert len(found) > 50
    assert found == _collocations(docs)


def test_scores_are_exact_beyond_64_bits(spark):
    a, l, r = 9_999_999_999_989, 9_999_999_999_999, 99_999_999_999_973
    got = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score("a", "l", "r")).first()[0]
    assert got == 10 ** 6 * a * a // (l * r)


def test_no_phrases_in_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.find_collocations(phrases.count_phrases(docs)).count() == 0


def test_whitened_vectors_equal_the_direct_computation(spark, tmp_path):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 12)) @ draw.normal(size=(12, 12)) / 5).astype(np.float32)
    rows = [v.tolist() for v in vectors] + [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [], rows_of_ones := [1.0] * 12, rows_of_ones]
    _write(tmp_path, "embeddings", {"vec_id": pa.array(range(len(rows))), "embedding": pa.array(rows, pa.list_(pa.float32()))})
    x = np.floor(np.array([*vectors, rows_of_ones, rows_of_ones], np.float64) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    want = (x - sums / n) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = whitening.embedding_components(spark, str(tmp_path)).orderBy("vec_id", "component").collect()
    assert {r.vec_id for r in found} == {*range(400), 405, 406} and {r.n for r in found} == {n}
    assert [r.component for r in found] == [*range(1, 9)] * n
    assert [r.deviation for r in found[::8]] == [sum(int(d) ** 2 for d in n * row - sums) for row in x]
    got = np.array([r.whitened for r in found]).reshape(-1, 8)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert np.allclose([r.explained for r in found[:8]], values[::-1][:8] / np.trace(covariance))
    assert np.abs(np.cov(got.T, bias=True) - np.eye(8)).max() < 1e-9 and found[0].identity_error < 1e-9


def test_cross_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 100)
    draw = np.random.default_rng(4)
    x = draw.integers(-2 ** 45, 2 ** 45, (130, 3))
    frame = spark.createDataFrame([((row / 1024).tolist(),) for row in x], "v array<double>").repartition(1)
    found = whitening.cross_products(frame, "v").collect()
    shifted = np.column_stack([x + 100_000 - found[0].least, np.ones(len(x), int)]).astype(object)
    assert {(r.i, r.j): int(r.product) for r in found} == {
        (i, j): int((shifted[:, i] * shifted[:, j]).sum()) for i in range(4) for j in range(i, 4)}


def test_vectors_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [5.0])], "vec_id long, v array<double>")
    usable = whitening.usable_vectors(frame, "v")
    model = whitening.fit(usable, "v")
    assert sorted((r.vec_id, r.deviation, r.whitened) for r in whitening.whiten(usable, "v", model).collect()) == [
        (1, 0, [0.0, 0.0]), (2, 0, [0.0, 0.0])]
    assert whitening.fit(usable.limit(0), "v") is None
