"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams through the page; its events give one line per
block of text with the number of tags around it. Elements that never hold the story (menus,
footers, scripts) are left out at once. The ratio of characters to tags is smoothed over
neighbouring lines of the whole page with a Gaussian, and lines above the threshold mark
the regions that hold the content. Such a region is returned whole, so short paragraphs
between long ones stay. What a page says about its parts is a hint that changes their
ratio: text in an article counts more, text in a part named like a sidebar less. Parts named
as comments, notices or adverts are left out, unless they turn out to hold the story: its
heading, its article or the page's main element.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tesserae.llm.workers import prepare_workers
from tesserae.sources.tables import read_table

_STEP = 1 << 16
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Elements that never hold the article's text.
LEFT_OUT = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object "
                     "svg canvas audio video dialog menu".split())
# Words in a class, id or role that hint at the same; layouts use them for wrappers of the story, too.
LEFT_OUT_WORDS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion nav navbar "
                           "navigation menu breadcrumb breadcrumbs footer sidebar cookie cookies consent gdpr notice banner "
                           "popup modal newsletter subscribe subscription login signup search share sharing social related "
                           "recommended comment comments disqus pagination pager toolbar widget complementary contentinfo".split())
# Words among them for parts that never hold the story beside its heading, however long they are.
NEVER_STORY = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr "
                        "notice popup modal newsletter comment comments disqus".split())
HEADER_WORDS = frozenset("header masthead topbar".split())
ARTICLE = frozenset(("article", "main"))
REGION = frozenset("article main section div td body".split())
_WORD = re.compile(r"[a-z]+")
_CUT_OFF = re.compile(r"<[/!?a-zA-Z][^>]*")
SIGMA = 1.0
ARTICLE_HINT, LEFT_OUT_HINT = 4.0, 0.25


class _Lines(HTMLParser):
    """Collects (text, tags, region, hint, part) for each block of text.

    ``part`` numbers the innermost part named as no story, or is 0; ``wrappers`` has the
    parts that hold the story all the same.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, float, int]] = []
        # tag, region, left out, in an article, named as something else, part
        self.open: list[tuple[str, int, bool, bool, bool, int]] = [("", 0, False, False, False, 0)]
        self.text: list[str] = []
        self.tags = self.regions = self.parts = 0
        self.wrappers = {0}
        self.story_begun = False

    def _end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, region, _, article, marked, part = self.open[-1]
            self.lines.append((text, self.tags, region, LEFT_OUT_HINT if marked else ARTICLE_HINT if article else 1.0, part))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self._end_line()
        elif tag == "br":
            self.text.append(" ")
        self.tags += 1
        if tag in VOID:
            return
        _, region, left_out, article, marked, part = self.open[-1]
        starts = tag in REGION and (marked or not article)
        if not left_out and tag not in ("html", "body"):
            named = {w for k, v in attrs if k in ("class", "id", "role") and v for w in _WORD.findall(v.lower())}
            headed = tag == "header" or named & HEADER_WORDS
            left_out = (tag in LEFT_OUT or any(k == "hidden" for k, _ in attrs) or bool(headed) and not article
                        or tag == "article" and "comment" in named)
            if tag in ARTICLE:
                starts, marked = starts or marked, False
            elif named & LEFT_OUT_WORDS and tag != "h1":
                starts = marked = True
                if named & NEVER_STORY:
                    self.parts += 1
                    part = self.parts
            if not left_out and (tag == "main" or tag in ("article", "h1") and not self.story_begun):
                # An article or heading after the story's own is that of a comment or advert.
                self.wrappers.update(entry[5] for entry in self.open)
                self.story_begun = tag != "main"
        if starts:
            self.regions += 1
            region = self.regions
        self.open.append((tag, region, left_out, article or tag in ARTICLE, marked, part))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break
            if tag in INLINE | {"p", "li"} and self.open[at][0] not in INLINE | {"p", "li"}:
                break  # a stray end tag closes nothing beyond its block

    def handle_data(self, data: str) -> None:
        if not self.open[-1][2]:
            self.text.append(data)


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[reach:reach + len(values)]


def main_text(html: str | None) -> str:
    """The article's blocks, joined by line breaks; empty for a page without text."""
    parser = _Lines()
    for at in range(0, len(html or ""), _STEP):
        parser.feed(html[at:at + _STEP])
    if _CUT_OFF.fullmatch(parser.rawdata):
        parser.rawdata = ""  # the page ends within a tag
    parser.close()
    parser._end_line()
    lines = [line[:4] for line in parser.lines if line[4] in parser.wrappers]
    if not lines:
        return ""
    own = np.array([hint * len(text) / max(tags, 1) for text, tags, _, hint in lines], float)
    ratio = smooth(own)
    # A line that only its neighbours lift marks no region.
    ratio = np.minimum(ratio, own)
    least = min(own.std(), ratio.max())
    content = {region for (_, _, region, _), r in zip(lines, ratio) if r >= least}
    return "\n".join(text for text, _, region, _ in lines if region in content)


def extract_text(df: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add the main text of every whole page; a null or empty page gives an empty text."""
    prepare_workers(df.sparkSession, __name__)

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return df.withColumn(text, F.arrow_udf(run, "string", F.ArrowUDFType.SCALAR)(F.col(html)))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page and its length in characters."""
    pages = extract_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
