"""The jobs over whole tables against plain Python versions, on tables made up for the tests."""

import gzip
import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tesserae.llm import bpe, language, neighbours, quality, scoring, simhash, warc, webtext

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
STOCK = {"en": "the house and of a river with many old stones that we saw when they had gone to town".split(),
         "de": "das Haus und der Fluss mit vielen alten Steinen die wir sahen als sie in die Stadt gingen".split()}


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    draw = np.random.default_rng(5)
    rows = [(i, lang, " ".join(draw.choice(STOCK[lang], draw.integers(5, 80)))) for i, lang in enumerate(["en", "de"] * 60)]
    rows += [(200 + i, None, t) for i, t in enumerate([None, "", "½ ²³ 12", "Ünï çödé\n\x0b x", rows[0][2], rows[0][2].upper() + " tail"])]
    ids, langs, texts = zip(*rows)
    pq.write_table(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()), "lang": pa.array(langs, pa.string()),
                             "source": pa.array(["a"] * len(ids)), "n_chars": pa.array([0] * len(ids), pa.int64())}), folder / "documents.parquet")
    pages = [f"<p>{'page ' * draw.integers(1, 90)}{i % 40}</p>" for i in range(90)] + [None, "", "é" * 60, "é" * 60]
    pq.write_table(pa.table({"page_id": pa.array(range(len(pages)), pa.int64()), "url": [f"http://a/{i}" for i in range(len(pages))],
                             "html": pa.array(pages, pa.string())}), folder / "pages.parquet")
    return str(folder), rows, pages


def _fold(doc, folds):
    return zlib.crc32(str(doc).encode()) % folds


def test_held_out_languages_are_predicted(spark, tables):
    folder, rows, _ = tables
    found = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert len(found) == len(rows) and all(r.held_out == (_fold(d, 4) == 2) and 0 <= r.score <= 1 for d, r in found.items())
    assert np.mean([found[d].lang_pred == lang for d, lang, _ in rows if lang and found[d].held_out]) > 0.9
    assert [found[d].lang_pred for d in (200, 201, 202)] == ["und"] * 3


def test_pages_come_back_from_their_archives(spark, tables):
    folder, _, pages = tables
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, folder).collect()}
    first, want = {}, {}
    for page, html in enumerate(pages):
        body = (html or "").encode()
        origin = first.setdefault(body, page) if len(body) >= 100 else page
        want[page] = (len(body), hashlib.sha256(body).hexdigest(), "response" if origin == page else "revisit", None if origin == page else origin)
    assert found == want and "revisit" in {w[2] for w in want.values()}


def test_archives_are_read_by_tasks_of_their_own(spark, tables, tmp_path):
    folder, _, _ = tables
    pages = spark.read.parquet(f"{folder}/pages.parquet").withColumn("html", F.col("html").cast("binary"))
    parts = [warc.write_archives(pages.where(F.col("page_id") % 12 == i).coalesce(1), str(tmp_path), "page_id", "html") for i in range(12)]
    archives = spark.createDataFrame([r for part in parts for r in part.collect()], parts[0].schema)
    assert archives.count() >= 12
    records = warc.read_archives(archives, str(tmp_path)).where("last").groupBy(F.spark_partition_id()).count().collect()
    assert len(records) >= 10 and sum(r["count"] for r in records) == pages.count()
    assert all(gzip.open(r.path).read(5) == b"WARC/" for r in archives.collect())


def test_tokens_of_whole_documents(spark, tables):
    import tiktoken

    folder, rows, _ = tables
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = {d: (len(ids := other.encode_ordinary(t or "")), digest(" ".join(map(str, ids)).encode()), digest((t or "").encode())) for d, _, t in rows}
    assert {r.doc_id: tuple(r)[1:] for r in bpe.tokenized_documents(spark, folder).collect()} == want


def test_components_equal_plain_fingerprints(spark, tables):
    import xxhash

    folder, rows, _ = tables
    prints = {}
    for doc, _, text in rows:
        words = (text or "").translate(LOWER).encode().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    root = {d: d for d in prints}
    for _ in prints:
        root = {d: min(root[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 3) for d in prints}
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.document_components(spark, folder).collect()}
    assert found == {d: (f"{prints[d]:016x}", root[d]) for d in prints}


def test_base_scores_equal_a_plain_count(spark, tables):
    folder, rows, _ = tables
    words = {d: [*(text or "").translate(LOWER).encode().split(), None] for d, _, text in rows}
    known = Counter(w for d, ws in words.items() if _fold(d, 7) != 2 for w in ws)
    total, size = sum(known.values()), len(known)
    found = {r.doc_id: r for r in scoring.document_scores(spark, folder).collect()}
    assert set(found) == set(words)
    for d, ws in words.items():
        r = found[d]
        base = sum(math.log10((known[w] + 1) / (total + size + 1)) for w in ws)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (_fold(d, 7) == 2, len(ws), sum(w in known for w in ws), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0


def test_nearest_embeddings(spark, tmp_path):
    draw = np.random.default_rng(6)
    vectors = draw.normal(size=(400, 16)).astype(np.float32)
    pq.write_table(pa.table({"vec_id": range(400), "embedding": pa.array(vectors.tolist(), pa.list_(pa.float32()))}), tmp_path / "embeddings.parquet")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    found = defaultdict(list)
    for r in neighbours.embedding_neighbours(spark, str(tmp_path)).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id])
    hits = [len(set(found[q]) & set([i for i in np.argsort(-(unit @ unit[q])) if i != q][:5])) for q in range(0, 400, 50)]
    assert set(found) == set(range(0, 400, 50)) and sum(hits) >= 0.9 * 5 * len(hits)


def test_limits_come_from_exact_quantiles_of_source_and_language(spark):
    # Two made-up sources: prose, and notes full of symbols. Each is judged by its own habits.
    draw = np.random.default_rng(7)
    word = lambda: "".join(draw.choice(list("abcdefghijklmno"), 5))
    text = lambda share: " ".join("#" * 5 if draw.random() < share else word() for _ in range(80))
    rows = [(i, "en", "prose" if i % 3 else "notes", text(0.0 if i % 3 else draw.uniform(0.1, 0.3))) for i in range(300)]
    rows += [(900, "en", "prose", text(0.3)), (901, "en", "notes", text(0.3)), (902, "en", "tiny", text(0.0))]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).drop("text").cache()
    found = {r.source: r for r in quality.limits(measured).collect()}
    passed = measured.where(~quality.base_failed()).toPandas()
    shares = (passed["n_symbols"] / passed["word_chars"]).groupby(passed["source"])
    exact = lambda values: np.quantile(values, [0.5, 0.75], method="inverted_cdf")
    for source, values in shares:
        weight = len(values) / (len(values) + quality.EVEN_WEIGHT)
        middle, upper = weight * exact(values) + (1 - weight) * exact(passed["n_symbols"] / passed["word_chars"])
        assert found[source].max_symbol_share == pytest.approx(middle + quality.SPREADS * (upper - middle), rel=0.1, abs=0.02)
    assert found["notes"].max_symbol_share > found["prose"].max_symbol_share + 0.2
    kept = {r.doc_id: r.kept for r in quality.judge(measured).collect()}
    assert all(kept[i] for i in range(300)) and not kept[900] and kept[901] and kept[902]


@pytest.mark.parametrize("page, text", [
    ("<article><h1>T</h1><p>One line.</p></article><div id=comments>{long}</div>", "T\nOne line."),
    ("<div><h1>T</h1><p>One line.</p></div><div class=comments><article>{long}</article></div>", "T\nOne line."),
    ("<div class='cookie-notice'>{long}</div><article><p>One line.</p></article>", "One line."),
    ("<div class='page cookie-consent'><h1>T</h1><p>One line.</p></div>", "T\nOne line."),
    ("<div class='comments-on'><main><p>One line.</p></main></div>", "One line."),
    ("<div class=comments>{long}</div>", "")])
def test_comments_and_notices_are_left_out_but_not_wrappers_named_like_them(page, text):
    long = "".join(f"<p>{'I have thought about this for a long time. ' * 9}</p>" for _ in range(6))
    assert webtext.main_text(f"<html><body>{page.format(long=long)}</body></html>") == text
