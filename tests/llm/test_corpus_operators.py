"""Near duplicates, mixing, archives, neighbours, chat and the pipeline, on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tesserae.llm import chat, components, mixture, neighbours, simhash, warc


def _roots(nodes, links):
    parent = {n: n for n in nodes}
    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_random_links(spark):
    draw = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    links += [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)] + [(7, 7)]
    frame = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    want = _roots({n for link in links if link[0] != link[1] for n in link}, links)
    assert {r.node: r.root for r in components.connected_components(frame).collect()} == want
    assert components.connected_components(frame.limit(0)).count() == 0


@pytest.mark.parametrize("leaf", [16, 1024])
def test_fingerprint_links_equal_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(simhash, "LEAF", leaf)
    draw = random.Random(5)
    centre = draw.getrandbits(64)
    codes = {draw.getrandbits(64) for _ in range(150)} | {0}
    for _ in range(150):  # a large group of near copies, and scattered pairs
        for code in (centre, draw.choice(sorted(codes))):
            for bit in draw.sample(range(64), draw.randrange(1, 5)):
                code ^= 1 << bit
            codes.add(code)
    signed = [int(np.array(c, np.uint64).view(np.int64)) for c in codes]
    links = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3]
    found = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in signed], "fingerprint long")).collect()
    assert _roots(signed, found) == _roots(signed, links)


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(400))
    texts = [long, long.upper().lower(), long + " more", None, "", "\n", "one two", "ONE  two", "other thing here now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("fingerprint", F.lit("x"))
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 6: 6, 7: 6, 8: 8}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_budget_goes_to_siblings_before_other_branches(spark):
    leaves = spark.createDataFrame([("a", "x", 10, 1), ("a", "y", 1000, 9), ("b", "x", 20, 1), ("b", "y", 20, 1)],
                                   "top string, sub string, tokens long, rows long")
    shared = mixture.leaf_budgets(leaves, ["top", "sub"], {"top": {"a": 1.0, "b": 1.0}}, 60, 1).collect()
    assert {(r.top, r["sub"]): round(r.budget, 6) for r in shared} == {("a", "x"): 10, ("a", "y"): 20, ("b", "x"): 15, ("b", "y"): 15}
    short = mixture.leaf_budgets(leaves, ["top", "sub"], {}, 200, 1).collect()
    assert {(r.top, r["sub"]): round(r.budget, 6) for r in short} == {("a", "x"): 10, ("a", "y"): 150, ("b", "x"): 20, ("b", "y"): 20}
    none = mixture.leaf_budgets(leaves, ["top", "sub"], {"top": {"a": 0.0}}, 60, 1).collect()
    assert sum(r.budget for r in none if r.top == "a") == 0


def test_mixture_reads_whole_epochs_and_a_seeded_prefix(spark):
    rows = [(i, "big", 5) for i in range(3000)] + [(10_000 + i, "small", 5) for i in range(100)] + [(20_000, "small", 0)]
    counted = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long").checkpoint()
    plan = mixture.plan_mixture(counted, levels=["source"], weights={}, budget=2250, max_epochs=4)
    taken = mixture.take_mixture(counted, plan, levels=["source"]).collect()
    tokens = Counter()
    for r in taken:
        tokens[r.source] += r.n_tokens
    assert tokens == {"big": 1125, "small": 1125}
    epochs = Counter(r.doc_id for r in taken if r.source == "small" and r.n_tokens)
    assert set(epochs.values()) == {2, 3} and len(epochs) == 100
    assert mixture.plan_mixture(counted.limit(0), levels=["source"]).count() == 0


def test_archives_round_trip_in_chunks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "CHUNK", 1000)
    body = [b"x" * 2500, b"x" * 2500, b"short", b"short", None, b"", "Größe\r\n\r\nWARC/1.1\r\n".encode() * 60, b"y" * 1000, b"x" * 2500]
    rows = [(i, f"http://a.example/{i} ü\n" if i % 2 else None, b) for i, b in enumerate(body)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html binary")
    archives = warc.write_archives(pages, str(tmp_path), "page_id", "html", "url")
    assert archives.agg(F.sum("records")).first()[0] == len(body)
    chunks = warc.read_archives(archives, str(tmp_path)).collect()
    for i, b in enumerate(body):
        own = sorted((r for r in chunks if r.record_id == str(i)), key=lambda r: r.chunk_no)
        end = own[-1]
        assert end.last and (end.payload_bytes, end.payload_digest) == (len(b or b""), hashlib.sha256(b or b"").hexdigest())
        assert (end.record_type, end.refers_to) == (("revisit", "0") if i in (1, 8) else ("response", None))
        if end.record_type == "response":
            assert b"".join(bytes(r.chunk) for r in own) == (b or b"") and all(len(r.chunk) <= 1000 for r in own)
    assert warc.write_archives(pages.limit(0), str(tmp_path), "page_id", "html").count() == 0


def test_neighbours_with_copies_clusters_and_unusable_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(1500, 16))
    vectors[:500] = vectors[0] + 0.01 * vectors[:500]  # near copies
    vectors[500:700] = 2 * vectors[500]  # exact copies but for their length
    vectors[500] *= 1.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where(F.col("vec_id") % 50 == 0), shard_rows=400).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -2
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - score[r.vec_id]) < 1e-12 for r in own)
        hits += sum(r.score >= np.sort(score)[-5] - 1e-12 for r in own)
    assert hits / 150 >= 0.9 and len(found) == 150
    assert neighbours.nearest(table.limit(0), table).count() == 0


def test_neighbours_among_copies_that_only_double_precision_tells_apart(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(200, 8))
    # The larger the id, the nearer to the query; ids 1 to 40 are one vector in single precision.
    side, centre = np.eye(8)[0], np.ones(8)
    vectors[41:] -= 5 * centre
    vectors[0] = centre + side
    vectors[1:41] = centre + np.linspace(1e-10, 4e-9, 40)[:, None] * side
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [40, 39, 38, 37, 36]


def test_snapshots_collapse_into_the_longest_conversation(spark, monkeypatch):
    # Made-up chat turns: 1 and 2 are beginnings of 3; 4 equals 3; 5 differs in a role.
    talk = ["hi", "hello", "how are you", None, "fine <|im_end|>"]
    roles = ["user", "assistant", None, "assistant", "user"]
    rows = [(c, i, roles[i], talk[i]) for c, n in ((1, 1), (2, 3), (3, 5), (4, 5)) for i in range(n)]
    rows += [(5, 0, "system", "hi"), (5, 0, "system", "hi"), (6, None, "user", "late"), (6, 0, "user", "early"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for block, part in ((256, None), (2, None), (2, 2)):
        monkeypatch.setattr(chat, "BLOCK_TURNS", block)
        found, rows = {}, chat.format_conversations(turns, part_turns=part).collect()
        assert len(rows) == (3 if part is None else 5)
        for r in sorted(rows, key=lambda r: (r.conv_id, r.part)):
            found[r.conv_id] = found.get(r.conv_id, "") + r.text
        assert set(found) == {3, 5, 6}
        assert found[3].count(chat.END) == 5 and found[3].startswith("<|im_start|>user\nhi<|im_end|>\n")
        assert found[6].index("early") < found[6].index("late")
