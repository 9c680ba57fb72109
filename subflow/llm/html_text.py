"""The main text of web pages, by how text is distributed over their lines.

Markup is stripped to one line of text per block, without what it tells apart, such as menus, scripts
and adverts. Where a page marks its article, the lines inside are the text. On all other pages, sums of
text length over a few lines at a time show where the article begins (the first surge) and ends (the
last dive); everything between is kept, as articles have runs of short lines too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subflow.llm.words import text_slices

#: Lines in a window, and the text length from which a window counts as article.
WINDOW, DENSE = 3, 80
#: Elements that never hold article text.
ASIDE = frozenset("head title script style noscript template nav footer aside form button select textarea iframe object svg menu dialog".split())
#: Elements that stand in the text without breaking its line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph, as its end tag may be left out.
ENDS_PARAGRAPH = frozenset("""address article aside blockquote center details dialog dir div dl dt dd fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul""".split())
#: Other elements without an end tag, by the elements that end them.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"},
    **dict.fromkeys(("thead", "tbody", "tfoot"), {"td", "th", "tr", "caption", "colgroup", "thead", "tbody", "tfoot"}),
}
#: Elements whose content ends nothing outside of them.
SCOPES = frozenset("ul ol menu dl table select button object template".split())
#: Words in a class, id or role that tell other parts of a page from the article.
NAMED_ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscribe|"
    r"sidebar|nav|navbar|navigation|menu|breadcrumbs?|masthead|footer|share|sharing|social|related|recommended|teasers?|comments?|commentlist|"
    r"disqus|replies|respond|login|search|widget|pagination|complementary|contentinfo)(?=$|[\s_-])", re.IGNORECASE)


class _Lines(HTMLParser):
    """Collects lines of text with the length of their text and of their text outside links."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool]] = [("", False, False, False)]
        self.lines: list[tuple[str, int, bool]] = []
        self.parts: list[str] = []
        self.unlinked, self.main = 0, False

    def end_line(self) -> None:
        if line := " ".join("".join(self.parts).split()):
            self.lines.append((line, self.unlinked, self.main))
        self.parts, self.unlinked = [], 0

    def end_implied(self, tag: str) -> None:
        """Close the open elements that a start tag ends."""
        ended = ENDS.get(tag, set()) | ({"p"} if tag in ENDS_PARAGRAPH else set())
        for i in range(len(self.open) - 1, 0, -1) if ended else ():
            if self.open[i][0] in SCOPES:
                break
            if self.open[i][0] in ended:
                del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
            self.end_implied(tag)
        if tag in VOID:
            return
        _, aside, main, link = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        if tag == "article" and not main:
            # The article itself may have a class such as "has-comments".
            named = any(map(NAMED_ASIDE.fullmatch, names.split()))
        else:
            named = tag not in ("html", "body", "main") and bool(NAMED_ASIDE.search(names))
        aside = aside or tag in ASIDE or (tag == "header" and not main) or named
        self.open.append((tag, aside, main or tag in ("article", "main"), link or tag == "a"))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        _, aside, self.main, link = self.open[-1]
        if not aside:
            self.parts.append(data)
            self.unlinked += 0 if link else len(data.strip())


def article_lines(weights: np.ndarray) -> tuple[int, int]:
    """First line and end of what lies between the first surge and the last dive, from one line with a weight to another."""
    if not weights.any():
        return 0, 0
    sums = np.convolve(weights, np.ones(WINDOW, np.int64))[WINDOW - 1 :]
    above = np.flatnonzero(sums >= min(DENSE, sums.max()))
    first, end = above[0], above[-1] + WINDOW
    inside = first + np.flatnonzero(weights[first:end])
    return int(inside[0]), int(inside[-1]) + 1


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if marked := [line for line, _, main in parser.lines if main]:
        return "\n".join(marked)
    first, end = article_lines(np.array([unlinked for _, unlinked, _ in parser.lines], np.int64))
    return "\n".join(line for line, _, _ in parser.lines[first:end])


def extract_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Replace the html of every page by its main text; null and empty pages have an empty text."""
    kept = pages.drop(text) if text != html else pages
    columns = kept.columns
    names = [text if c == html else c for c in columns]
    schema = kept.withColumn(html, F.coalesce(F.col(html), F.lit(""))).toDF(*names).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, html):
            texts = pa.array([main_text(page) for page in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == html else batch.column(c) for c in columns], names)

    return kept.mapInArrow(extract, schema)
