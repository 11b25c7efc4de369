"""The main text of web pages: the best-scoring contiguous run of words and tags.

A page is a sequence of words and tags.  Words score positive, tags negative, and the run with the highest
sum, found in one linear scan, is the core of the content; all of it is the article around that run.  Tag
weights come from pages that mark their article themselves: a tag that is rarer inside articles than outside
costs more.  No run crosses the border of an outermost article or main element; one inside another is a
section of it.  Elements that never hold content (menus, footers, adverts, forms, comments of readers, and so
on, known by tag, role or class) are left out within the run too.

Results for odd rows: null and empty pages, and pages without content, give an empty text; broken markup
is read as far as it goes; very long pages are read in full; repeated rows give the same text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.sources.tables import read_table

SAMPLE_PAGES = 2_000

#: Elements whose text is never content, whatever surrounds them.
ASIDE_TAGS = set("head title nav header footer aside form button select textarea dialog template noscript iframe svg "
                 "object menu".split())
#: Readers' comments and links to other pages: articles in them are not content either.
REMARKS = r"comments?|respon[ds][a-z]*|disqus|related"
_ASIDE_WORD = (rf"(?:{REMARKS}|ads?|advert[a-z]*|banner|sponsor[a-z]*|promo[a-z]*|nav[a-z]*|menu|breadcrumbs?|sidebar|footer|header|"
               r"masthead|cookies?|consent|notices?|newsletter|subscribe|social|share|popup|modal)")
_PLACE_WORD = (r"(?:site|page|main|global|top|bottom|left|right|post|posts|article|articles|stories|news|list|area|box|bar|block|section|"
               r"widget|wrap|wrapper|container|inner|outer|links?|items?|buttons?|slot|unit|form|body|title|text|primary|secondary|"
               r"mobile|desktop|sticky|fixed|signup|overlay|div|\d+)")
#: A whole class name or id, such as ``ad`` or ``site-footer-links``; ``has-sidebar`` and ``no-ads`` say something else.
ASIDE_NAME = re.compile(rf"(?:{_PLACE_WORD}[_-]+)*{_ASIDE_WORD}(?:[_-]+(?:{_ASIDE_WORD}|{_PLACE_WORD}))*", re.I)
_REMARKS_NAME = re.compile(rf"(?:^|[_-])(?:{REMARKS})(?:$|[_-])", re.I)
ASIDE_ROLES = set("navigation banner contentinfo complementary search dialog alert form menu".split())
#: Elements that begin a new block of text.
BLOCK_TAGS = set("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
                 "html li main ol p pre section summary table tbody tfoot thead tr ul".split()) | ASIDE_TAGS
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = set("a abbr b cite code em i mark q s small span strong sub sup td th u".split())
ARTICLE_TAGS = {"article", "main"}
#: Elements that hold an article where no article or main element does.
CONTAINER_TAGS = {"div", "section", "td"} | ARTICLE_TAGS
#: Elements that a paragraph cannot hold: their tags end it.
ENDS_PARAGRAPH = BLOCK_TAGS - set("title button select textarea dialog template noscript iframe svg object".split())

WORD_SCORE = 1.0
BOUNDARY_SCORE = -math.inf

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<",
    re.I | re.S)
_ASIDE_END = re.compile(r"</aside\b", re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)


def _aside_kind(tag: str, attributes: str) -> str:
    """``remarks`` for readers' comments and related links, ``other`` for other elements without content, else empty."""
    if tag in ("html", "body"):
        return ""
    kind = "other" if tag in ASIDE_TAGS else ""
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id"):
            names = [n for n in value.split() if ASIDE_NAME.fullmatch(n)]
            if any(map(_REMARKS_NAME.search, names)):
                return "remarks"
            kind = "other" if names else kind
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in ASIDE_ROLES):
            kind = "other"
    return kind


class Part(NamedTuple):
    """A start or end tag, or text between tags; one of ``tag`` and ``text`` is empty."""

    tag: str
    text: str
    aside: bool
    closing: bool = False


def read_page(page: str | None) -> Iterator[Part]:
    """Parts of a page in order.

    ``aside`` holds inside elements that never hold content.  Such an element ends at its end tag, at the end
    of the article around it, and, as it may lack an end tag or only look like an aside, where an article
    begins; articles among readers' comments, related links and the asides of an article do not end it.
    Only the tags of outermost articles are given as such, those of others as ``section``.
    """
    page = page or ""
    articles: list[str] = []
    leaving: list[str] = []
    keeps_articles, inner = False, 0
    for part in _TOKEN.finditer(page):
        closing, tag = part[2], (part[3] or "").lower()
        if not tag:
            if not part[1] and not part[0].startswith(("<!", "<?")):
                yield Part("", part[0], bool(leaving))
            continue
        is_article = tag in ARTICLE_TAGS
        if leaving:
            ended = False
            if leaving[0] == "p" and tag in ENDS_PARAGRAPH and not (closing and tag == "p"):
                ended = True
            elif tag == leaving[0]:
                leaving.pop() if closing else leaving.append(tag)
            elif is_article and closing:
                ended = not inner and tag in articles
                inner = max(0, inner - 1)
            elif is_article:
                ended = not keeps_articles
                inner += 1
            if not ended:
                yield Part("section" if is_article else tag, "", True, bool(closing))
                continue
            leaving.clear()
        kind = "" if closing or tag in VOID_TAGS or (is_article and not articles) else _aside_kind(tag, part[4])
        if kind and (not is_article or kind == "remarks" or "article" in articles):
            leaving.append(tag)
            keeps_articles = kind == "remarks" or "article" in articles or (tag == "aside" and bool(_ASIDE_END.search(page, part.end())))
            inner = 0
        elif is_article:
            border = not articles and not closing
            if not closing:
                articles.append(tag)
            elif tag in articles:
                while articles.pop() != tag:
                    pass
                border = not articles
            tag = tag if border else "section"
        yield Part("section" if leaving and is_article else tag, "", bool(leaving), bool(closing))


def containers(parts: list[Part], run: tuple[int, int]) -> Iterator[tuple[str, int, int]]:
    """``(tag, start, end)`` of the articles and containers that hold a run, from the inside out."""
    opened: list[tuple[str, int]] = []
    for i, part in enumerate(parts):
        if part.aside or part.tag not in CONTAINER_TAGS:
            continue
        if not part.closing:
            opened.append((part.tag, i))
        elif any(tag == part.tag for tag, _ in opened):
            tag = ""
            while tag != part.tag:
                tag, start = opened.pop()
                if start < run[0] and run[1] <= i:
                    yield tag, start, i
    for tag, start in reversed(opened):
        if start < run[0]:
            yield tag, start, len(parts)


def whole_article(parts: list[Part], run: tuple[int, int]) -> tuple[int, int]:
    """The run extended to the article around it.

    Headings and last lines often stand among tags that cost more than their few words bring.  Without an
    article or main element, the run grows to the containers around it until one adds mostly links.
    """
    around = list(containers(parts, run))
    article = next((c[1:] for c in around if c[0] in ARTICLE_TAGS), None)
    if article or not around:
        return article or run
    words, links, in_link = [0], [0], False
    for part in parts:
        in_link = not part.closing if part.tag == "a" else in_link
        n = 0 if part.aside else len(part.text.split())
        words.append(words[-1] + n)
        links.append(links[-1] + n * in_link)
    for _, start, end in around:
        added, linked = (n[run[0]] - n[start] + n[end] - n[run[1]] for n in (words, links))
        if 2 * linked > added:
            break
        run = start, end
    return run


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The content of a page: blocks in order with an empty line between them."""
    parts = list(read_page(page))
    best = total = 0.0
    start, run = 0, (0, 0)
    for i, (tag, text, aside, _) in enumerate(parts):
        if aside:
            continue
        total += weights.get(tag, weights[""]) if tag else WORD_SCORE * len(text.split())
        if total > best:
            best, run = total, (start, i + 1)
        elif total <= 0:
            total, start = 0.0, i + 1
    blocks, block = [], []
    if best > 0:
        run = whole_article(parts, run)
    for tag, text, aside, _ in parts[run[0]:run[1]]:
        if tag in BLOCK_TAGS:
            blocks.append("".join(block))
            block = []
        elif tag in ("br", "td", "th"):
            block.append(" ")
        elif text and not aside:
            block.append(text)
    texts = (" ".join(html.unescape(b).split()) for b in [*blocks, "".join(block)])
    return "\n\n".join(t for t in texts if t)


def tag_weights(pages: DataFrame) -> dict[str, float]:
    """Tag scores from at most ``SAMPLE_PAGES`` of ``pages(html)`` that mark their article.

    The score of a tag is the log of how often it stands inside articles against outside, at most -0.1 and
    at least -5; the tags of outermost articles end a run.  Elements without content do not count as outside,
    so menus made of lists do not speak against lists.  ``""`` is the score of unseen tags.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).orderBy(F.xxhash64("html"), "html").limit(SAMPLE_PAGES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: Counter[tuple[str, bool]] = Counter()
            for page in batch["html"]:
                inside = False
                for tag, _, aside, _ in read_page(page):
                    if tag in ARTICLE_TAGS:
                        inside = not inside
                    elif not aside and (tag in BLOCK_TAGS or tag in VOID_TAGS or tag in INLINE_TAGS):
                        counts[tag, inside] += 1
            yield pd.DataFrame([(t, i, n) for (t, i), n in counts.items()], columns=["tag", "inside", "n"])

    counted = marked.select("html").mapInPandas(count, "tag string, inside boolean, n long").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"))
    weights = {r.tag: min(-0.1, max(-5.0, math.log((r.inside + 1) / (r.outside + 1)))) for r in counted.collect()}
    return {"": -0.1} | weights | {tag: BOUNDARY_SCORE for tag in ARTICLE_TAGS}


def extract_main_text(page: Column, weights: dict[str, float]) -> Column:
    """The main text of a column of HTML."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in pages], dtype=object)

    return extract(page)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page: ``(page_id, url, text, n_chars)``."""
    pages = read_table(spark, data_dir, "pages")
    found = pages.select("page_id", "url", extract_main_text(F.col("html"), tag_weights(pages)).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
