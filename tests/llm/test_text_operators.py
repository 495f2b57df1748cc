"""Tokenisation, language identification, quality rules, scoring and web text, on small made-up rows."""

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tesserae.llm import bpe, language, quality, scoring, webtext

ODD = [None, "", " ", "\n\n", "a", "It's 12 o'clock.  Ça va ?\t\n x", "<|endoftext|> 👩‍🚀é日本語", " nbsp  em", "x" * 3000,
       "one two " * 9000, "#$%& || <b>", "same line\nsame line\nother\nsame line"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", "s") for i, t in enumerate(ODD + ODD[:3])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_tokens_equal_the_reference_tokenizer_and_decode_exactly(odd):
    import tiktoken

    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    frame = odd.withColumn("ids", F.lit("replaced"))
    for row in bpe.with_digests(bpe.decode(bpe.encode(frame, tokens, offsets="starts"), tokens)).collect():
        text = row.text or ""
        assert row.ids == other.encode_ordinary(text)
        assert bytes(row.decoded).decode() == text
        assert len(row.starts) == row.n_tokens and (not row.starts or row.starts[0] == 0)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, row.ids)).encode()).hexdigest()


def test_tokens_and_their_places_equal_another_tokenizer(spark, odd):
    from tokenizers import Tokenizer

    long = [" " * 300_000, "a" + "\n" * 200_000 + "b  c", "é \t" + " " * 999 + "x" + " " * 1001 + "x" + " " * 1000 + "\x1cy"]
    odd = odd.select("text").union(spark.createDataFrame([(t,) for t in long], "text string"))

    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    for row in bpe.encode(odd, bpe.read_ranks(os.path.join(folder, bpe.RANK_FILE)), offsets="starts").collect():
        want = other.encode(row.text or "", add_special_tokens=False)
        assert (row.ids, row.starts) == (want.ids, [start for start, _ in want.offsets])


def test_long_texts_are_cut_only_where_no_token_crosses():
    text = "ab  cd e" * 50 + "  end"
    cut = list(bpe.pieces(text, 20))
    assert "".join(p for _, p in cut) == text and len(cut) > 5
    assert all(text[a:a + len(p)] == p and (a == 0 or p[0] == " " != text[a - 1]) for a, p in cut)


def test_language_is_learned_and_texts_without_letters_are_undetermined(spark):
    words = {"en": "the house with that thing and this was there", "de": "das haus mit dem ding und nicht auch eine",
             "fr": "la maison avec cette chose et pour les une", "es": "la casa con esta cosa y para los una"}
    rows = [(i * 4 + k, " ".join(t.split()[(i + j) % 8] for j in range(6)), lang)
            for i in range(24) for k, (lang, t) in enumerate(words.items())]
    rows += [(900, None, "en"), (901, "12 - 7", "de"), (902, "the house was there", None), (903, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("replaced"))
    found = {r.doc_id: r for r in language.identify(docs, language.fit(docs)).collect()}
    assert sum(r.lang_pred == r.lang for r in found.values() if r.doc_id < 900) >= 94
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "en", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_without_labels(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.fit(docs) is None
    assert language.identify(docs, None).first().lang_pred == "und"


def _measures(text):
    text = text or ""
    words, lines = re.findall(quality.WORD, text), [x for x in text.split("\n") if re.search(quality.WORD, x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(quality.SYMBOL, text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures_equal_a_plain_count(odd):
    for r in quality.measure(odd.withColumn("n_words", F.lit("replaced"))).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _measures(r.text), r.text


def test_quality_limits_follow_each_source(spark):
    # Made-up sources: "code" is full of symbols throughout, "news" is not, so only the odd one out of "news" goes.
    def text(i, mark):
        return " ".join(f"w{(i * 7 + j * j) % 997}x{j}{mark if j % 2 else ''}" for j in range(80))
    rows = [(i, "en", "code", text(i, "$" * (1 + i % 3))) for i in range(300)] + [(1000 + i, "en", "news", text(i, "")) for i in range(300)]
    rows += [(2000, "en", "news", text(1, "$$")), (2001, None, None, text(2, "")), (2002, "en", "news", None)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")).checkpoint()
    kept = {r.doc_id: r.kept for r in quality.judge(measured).collect()}
    assert len(kept) == len(rows) and not kept[2000] and kept[2001] and not kept[2002]
    assert all(kept[i] for i in range(300)) and all(kept[1000 + i] for i in range(300))
    assert quality.judge(measured.limit(0)).count() == 0


def test_scores_equal_a_plain_count_and_form_a_distribution(odd):
    trained = F.col("doc_id") % 2 == 0
    rows = scoring.score_texts(odd, trained).collect()
    counts = Counter(w for i, t in enumerate(ODD + ODD[:3]) if i % 2 == 0 for w in scoring.tokens(t))
    total, different = counts.total(), len(counts)
    assert len(rows) == len(ODD) + 3
    for r in rows:
        own = scoring.tokens((ODD + ODD[:3])[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + different + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0


def _counted(texts):
    strings = Counter(s for t in texts for s in scoring.pack([scoring.tokens(t)])[0].tolist())
    short = Counter()
    for s, n in strings.items():
        short[s & 0xFFFFFF] += n
    return strings, short


def _plain_chance(counts, context, symbol):
    """Prediction by partial matching with escapes and exclusion, one byte at a time."""
    chance, excluded = 1.0, set()
    while True:
        left = {s: n for s, n in counts.get(context, {}).items() if s not in excluded}
        total = sum(left.values()) + len(left)
        if symbol in left:
            return chance * left[symbol] / total
        if left:
            chance *= len(left) / total
            excluded |= left.keys()
        if not context:
            return chance / (256 - len(excluded))
        context = context[1:]


def test_next_byte_chances_sum_to_one():
    strings, short = _counted(["the then than a ant", "an ant then"])
    for context in (b"\n\n\n\n\n", b"e the", b"n tha", b"xq th", b"xxxan", b"xxxxx"):
        asked = {int.from_bytes(context + bytes([s])): 0 for s in range(256)} | strings
        chances = 10 ** scoring.log_chances(*[np.array(list(x), np.int64) for x in (asked, asked.values(), short, short.values())])
        own = [c for node, c in zip(asked, chances) if node >> 8 == int.from_bytes(context)]
        assert len(own) == 256 and math.isclose(sum(own), 1, rel_tol=1e-9)


@pytest.mark.parametrize("shares", [1, 1 << 20])
def test_every_context_of_the_whole_text_counts(spark, monkeypatch, shares):
    monkeypatch.setattr(scoring, "SHARES", shares)
    texts = ["the cat sat on the mat", "a cat and a dog", "the mat sat on the cat", "cat the on sat mat the", "zebra  QUIZ é"]
    counts = {}
    for t in texts[:2]:
        b = scoring.START + " ".join(t.split()).encode() + scoring.END
        for i in range(5, len(b)):
            for k in range(6):
                counts.setdefault(b[i - k:i], Counter())[b[i]] += 1
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in scoring.score_texts(df, F.col("doc_id") < 2).collect()}
    for i, t in enumerate(texts):
        b = scoring.START + " ".join(t.lower().split()).encode() + scoring.END
        assert math.isclose(found[i], sum(math.log10(_plain_chance(counts, b[j - 5:j], b[j])) for j in range(5, len(b))), rel_tol=1e-9)
    assert found[0] > found[2] > found[3]  # the same words in other orders


def test_scores_without_training_rows(odd):
    rows = scoring.score_texts(odd, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 for r in rows)
    assert scoring.score_texts(odd.limit(0), F.lit(True)).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "</p>";</script></head><body class="has-sidebar">
<header><p>Site name</p></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>The  title</h1></header><p>First &amp; long paragraph of the text,<br>with a <b>bold</b> word.<p>Short.
<form><input><button>Send</button></form><p>Last&nbsp;one.</article><section id="comments"><p>Nice article!</p></section>
<footer>&copy; us</footer></body></html>"""


def test_main_text_of_a_page():
    assert webtext.main_text(PAGE) == "The title\nFirst & long paragraph of the text, with a bold word.\nShort.\nLast one."


def test_main_text_without_semantic_tags():
    body = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(9))
    page = f"<body><div><a>One</a><br></div><div>{body}<p>End.</p></div><div class='footer'>x</div>"
    assert webtext.main_text(page).split("\n")[0].startswith("Sentence number 0") and webtext.main_text(page).endswith("End.")


STORY = "".join(f"<p>Sentence number {i} of a story that goes on for a while.</p>" for i in range(9))


def test_story_outside_the_article_element_is_kept():
    page = f"<body><div>{STORY}<p>End.</p></div><article><a href='/x'>Read more</a></article></body>"
    assert "Sentence number 0" in webtext.main_text(page) and "End." in webtext.main_text(page)


@pytest.mark.parametrize("tag", ["article", "main", "div", "section"])
def test_wrapper_named_after_its_sidebar_keeps_the_story(tag):
    page = f"<div class='layout with-sidebar'><{tag}>{STORY}</{tag}><div class='sidebar'><a>Other</a> <a>News</a></div></div>"
    assert webtext.main_text(page).split("\n") == [f"Sentence number {i} of a story that goes on for a while." for i in range(9)]


def test_pages_that_are_odd(spark):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "plain"), (4, "<p"), (5, "<div>" * 50 + "deep")], "page_id int, html string")
    found = {r.page_id: r.text for r in webtext.extract_text(pages.withColumn("text", F.lit(1))).collect()}
    assert found == {1: "", 2: "", 3: "plain", 4: "", 5: "deep"}
