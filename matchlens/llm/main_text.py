"""Extract the main text of web pages by two passes over their blocks.

The first pass decides blocks by what they are made of: parts of a page that never hold the
article, many links, or many function words in a long block.  In the second, each block still
open (a heading, a short line, a long one without function words) takes the label of the
nearest decided block.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.llm.divergence_rules import COMMON_WORDS

STOP_WORDS = frozenset(w for words in COMMON_WORDS.values() for w in words)
#: A comment, a declaration, or a tag with its name and attributes; the last may be cut off by the end of the page.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*>|[^>]*(?:>|\Z))""",
                    re.S)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)

#: Elements whose content is no text of the page.
OPAQUE = frozenset("script style noscript template textarea iframe svg select object canvas title".split())
#: Those of them that hold no tags, so that an unclosed one takes the rest of the page.
RAW = frozenset("script style textarea title iframe".split())
#: Elements that start a new block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
#: Elements that can hold a part of the page, kept on the stack of open elements.
PARTS = frozenset("""article aside body button details dialog div dl fieldset figure footer form head header main menu nav ol
    section table td ul""".split())
#: Elements, roles and words in class names and ids of parts that are not the article.
OUTSIDE = frozenset("aside button dialog footer form head menu nav".split())
OUTSIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu navigation search".split())
OUTSIDE_WORDS = frozenset("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices
    notification pagination popup promo promotion related replies reply respond search share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split())
#: Words that say where or how such a part stands, and nothing about what it is.
PLACE_WORDS = frozenset("""area bar block bottom box button buttons center column container content global group header inner
    item items left link links list main middle outer page panel posts right row section site slot top unit wrap wrapper""".split())
ARTICLE_WORDS = frozenset("article content entry main post story".split())

#: Elements whose text belongs to an article even if all of it is a link.
PROSE = frozenset("blockquote figcaption h1 h2 h3 h4 h5 h6 p pre".split())

SHORT, MANY_STOP_WORDS, MANY_LINKS = 60, 0.15, 0.5
#: A block of this length is text in a page whose language has no known stop words.
LONG = 200


@dataclass
class Block:
    outside: bool
    article: int
    element: str = ""
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    good: bool | None = None


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(source)}


def _is_outside(name: str, attributes: dict[str, str], in_article: bool) -> bool:
    if name in OUTSIDE or (name == "header" and not in_article) or attributes.get("role", "").lower() in OUTSIDE_ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(
            r"display\s*:\s*none", attributes.get("style", "")):
        return True
    if name in ("body", "main"):
        return False
    for label in f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split():
        # The whole label has to say so: "comment-list" does, "comment-on-law" doesn't.
        words = {w for w in re.split(r"[-_0-9]+", label) if w}
        if words & OUTSIDE_WORDS and words <= OUTSIDE_WORDS | PLACE_WORDS:
            return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The page's blocks with text: whether they lie in an outside part, and in which article (0: none)."""
    blocks, current, articles, links, at = [], Block(False, 0), 0, 0, 0
    open_parts: list[tuple[str, bool, int]] = []  # name, outside, article
    never_closed: set[str] = set()  # opaque elements without an end tag in the rest of the page

    def add(text: str) -> None:
        if text:
            current.parts.append(text)
            if links:
                current.linked += len(text.strip())

    while match := MARKUP.search(page, at):
        add(page[at:match.start()])
        at, name = match.end(), (match[2] or "").lower()
        if not name:
            continue
        closing = match[1] == "/"
        if name in OPAQUE and not closing:
            if name in never_closed or (name == "svg" and match[3].endswith("/>")):
                continue
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            if end:
                at = end.end()
            elif name in RAW:
                at = len(page)
            else:
                never_closed.add(name)
        elif name == "a":
            links = 0 if closing else 1
        elif name == "br":
            add(" ")
        elif name in BLOCKS or name in PARTS:
            _, outside, article = open_parts[-1] if open_parts else ("", False, 0)
            if name in PARTS and closing:
                depth = next((i for i in range(len(open_parts) - 1, -1, -1) if open_parts[i][0] == name), None)
                if depth is not None:
                    del open_parts[depth:]
            elif name in PARTS:
                if name == "body":
                    open_parts.clear()
                    outside = False
                attributes = _attributes(match[3])
                outside = outside or _is_outside(name, attributes, article > 0)
                labels = set(re.split(r"[\s_-]+", f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()))
                if not outside and not article and (name in ("article", "main") or name in ("div", "section")
                                                    and labels & ARTICLE_WORDS):
                    articles += 1
                    article = articles
                open_parts.append((name, outside, article))
            blocks.append(current)
            _, outside, article = open_parts[-1] if open_parts else ("", False, 0)
            current, links = Block(outside, article, "" if closing else name), 0
    add(page[at:])
    blocks.append(current)
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    return [b for b in blocks if b.text]


def _is_sentence(text: str) -> bool:
    """Whether a text is long enough and has as many stop words as running text."""
    words = text.split()
    return len(text) >= SHORT and (sum(w.lower().strip(".,;:!?\"'()") in STOP_WORDS for w in words)
                                   >= MANY_STOP_WORDS * len(words))


def decide(block: Block, has_article: bool, known_language: bool = True) -> bool | None:
    """The first pass: good, bad, or open."""
    linked = block.linked > MANY_LINKS * len(block.text) and not (block.article and block.element in PROSE)
    if block.outside or (has_article and not block.article) or linked:
        return False
    if len(block.text) < SHORT:
        return None
    if _is_sentence(block.text) or (not known_language and len(block.text) >= LONG):
        return True
    return None if block.article else False


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has none."""
    blocks = blocks_of(page or "")
    has_article = any(b.article and not b.outside for b in blocks)
    known_language = any(_is_sentence(b.text) for b in blocks)
    for b in blocks:
        b.good = decide(b, has_article, known_language)

    def nearest(order: Iterator[int]) -> dict[int, tuple[int, bool]]:
        """For every open block, how far the last decided one lies, and its label.

        Parts outside the article say nothing about their neighbours, nor do lists of links within it.
        """
        found, last = {}, {}
        for i in order:
            b = blocks[i]
            if b.good is None:
                found[i] = last.get(b.article)
            elif not b.outside and (b.good or not b.article):
                last[b.article] = (i, b.good)
        return {i: (abs(i - x[0]), x[1]) for i, x in found.items() if x}

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    kept = []
    for i, b in enumerate(blocks):
        near = [x[i] for x in (after, before) if i in x]
        # Of two equally near blocks the later counts: a heading belongs to what follows.  Alone in its article, it stays.
        good = b.good if b.good is not None else min(near, key=lambda x: x[0])[1] if near else b.article > 0
        if good:
            kept.append(b.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the main text of the whole page in column ``source``, and ``n_chars``, its length, to every page.

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line breaks.  A null or empty page, or one without an article, has an empty
    text.  Repeated rows stay; the source and input columns named like a result are left out.
    """
    @F.pandas_udf("string")
    def extract(batch: pd.Series) -> pd.Series:
        return pd.Series([main_text(x) for x in batch], dtype=object)

    others = [c for c in pages.columns if c not in (source, "text", "n_chars")]
    return (pages.select(*others, extract(source).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
