"""Main text of web pages by the distribution of text over their lines.

Markup is stripped so that each block element becomes a line.  Elements that by
name, class, id or role hold menus, notices, adverts, comments and the like are
left out; those that frame a page leave a line without text, as do the ends of
an element marked as the article, and link text has no length outside of it.
The lengths are summed over a sliding window of lines; the text runs from the
point where the sum surges to the point where it dives for good, and on over
short lines of text that adjoin.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lines summed on each side of a line, and the characters from which on the sum counts as text:
#: a fixed number, which no long paragraph raises.
REACH, SURGE = 1, 40

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|</?[a-zA-Z!?][^<>]*\Z|[^<]+|<", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Elements whose content is never text.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr", "img", "br"}
#: Elements beside the article, by tag and by words of class, id or role.
_ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object", "svg",
          "canvas", "audio", "video"}
_ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "copyright", "dialog", "disqus", "footer", "header", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promoted",
    "related", "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored",
    "subscribe", "toolbar", "widget"}
#: Of these, what frames a page; adverts and the like also stand amid the text.
_FRAME = {"comments", "footer", "header", "masthead", "menu", "nav", "navbar", "navigation", "sidebar"}
_WHOLE = {"html", "body", "main", "article"}
#: Elements whose content is text, however short; and what else tells a line of text from a label.
_TEXT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "td", "th", "caption", "figcaption"}
_SENTENCE = re.compile("[.!?…:;。！？][\"'”’»)\\]]*$")
_RIGHTS = re.compile(r"©|\(c\)|copyright\b", re.I)
#: Classes that say what else a page has, as in has-sidebar.
_LAYOUT = re.compile(r"(?:has|have|with|without|no|hide|show)[-_]")
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
           "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Line:
    """A block with text, or, without text, a place where the page's frame begins or ends."""

    text: str
    plain: int      # characters that count as text
    beside: int     # number of the innermost element beside the article around it, 0 if none
    loose: bool     # could be a label: neither in an element for text nor ending like a sentence


def _is_loose(text: str, block: str) -> bool:
    return bool(_RIGHTS.match(text)) or block not in _TEXT and not _SENTENCE.search(text)


def _beside(tag: str, attributes: str) -> set:
    """Words by which an element stands beside the article; none for most elements."""
    if tag in _WHOLE:
        return set()
    names = [n for value in _NAMES.findall(attributes) for n in value.strip("\"'").lower().split()]
    words = {w for n in names if not _LAYOUT.match(n) for w in re.findall(r"[a-z]+", n)}
    return words & _ASIDE_WORDS | {tag} & _ASIDE


def parse(html: str) -> tuple[list[Line], list[int], list[bool]]:
    """(lines, parents, names): the page's lines, and for each numbered element
    beside the article the one around it and whether its name alone could
    mislead.  Element 0 is the page."""
    found, parents, named = [], [0], [False]
    open_, names, blocks = [], Counter(), ["body"]  # open_: (tag, number if beside the article, article)
    parts, plain, beside, article, links, at = [], 0, 0, 0, 0, 0

    def close():
        nonlocal beside, article, links
        tag, number, main = open_.pop()
        names[tag] -= 1
        if tag not in _INLINE:
            blocks.pop()
        if number:
            beside = parents[number]
        article, links = article - main, links - (tag == "a")
        if main and not article:
            found.append(Line("", 0, beside, False))

    def flush():
        nonlocal plain
        if parts and (text := " ".join(unescape("".join(parts)).split())):
            found.append(Line(text, len(text) if article else plain, beside, _is_loose(text, blocks[-1])))
        parts.clear()
        plain = 0

    while at < len(html):
        token = _TOKEN.match(html, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if token[0][0] != "<" or token[0] == "<":
                parts.append(token[0])
                plain += 0 if links else len(token[0].strip())
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in _INLINE:
            flush()
        if token[1]:
            if names[tag]:
                while open_[-1][0] != tag:
                    close()
                close()
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _EMPTY or token[3].endswith("/") and tag not in _WHOLE:
            continue
        while open_ and open_[-1][0] in _CLOSES.get(tag, ()) or open_ and tag not in _INLINE and open_[-1][0] == "p":
            close()
        why = _beside(tag, token[3])
        if tag == "article":
            why = set(re.findall("[a-z]+", token[3].lower())) & {"comment", "comments", "reply", "replies", "related", "promo"}
        if why == {"header"} and article:
            why = set()  # an article's own heading
        main = tag in ("article", "main") or "articlebody" in token[3].lower()
        if main and not article:
            found.append(Line("", 0, beside, False))
        if why:
            flush()
            if why & _FRAME:
                found.append(Line("", 0, beside, False))
            parents.append(beside)
            named.append(tag not in _ASIDE - {"form"} and not why & _FRAME - {"header", "sidebar"})
            beside = len(parents) - 1
        open_.append((tag, beside if why else 0, main))
        names[tag] += 1
        if tag not in _INLINE:
            blocks.append(tag)
        article, links = article + main, links + (tag == "a")
    flush()
    return found, parents, named


def lines(html: str) -> list[Line]:
    """The page's lines without those beside the article.

    Where nothing but labels would be left, a form or an element left out by its
    name that holds most of the page's text is taken for a wrapper; what stands
    beside the article inside it is still left out."""
    found, parents, named = parse(html)
    held = [0] * len(parents)
    for line in found:
        held[line.beside] += line.plain
    bare = all(line.beside or line.loose or not line.plain for line in found)
    for number in range(len(parents) - 1, 0, -1):
        held[parents[number]] += held[number]
    out = [False] * len(parents)
    for number in range(1, len(parents)):
        wrapper = bare and named[number] and 2 * held[number] > held[0]
        out[number] = out[parents[number]] or not wrapper
    return [line for line in found if not out[line.beside]]


def main_text(html: str) -> str:
    """The text between surge and dive, one block per line; empty if there is none.

    Short lines that adjoin it belong to it unless they could be labels, such as
    a site's name, a menu or a copyright line.  Of labels before the text, the
    one next to it is its title."""
    found = lines(html)
    sizes = [line.plain for line in found]
    if not any(sizes):
        return ""
    sums = [sum(sizes[max(0, i - REACH):i + REACH + 1]) for i in range(len(sizes))]
    level = min(SURGE, max(sums))
    high = [i for i, (total, own) in enumerate(zip(sums, sizes)) if own and total >= level] or [sizes.index(max(sizes))]
    firm = [i for i in high if not found[i].loose]
    first, last = high[0], high[-1]
    if firm:
        first, last = max(first, firm[0] - 1), firm[-1]
        if not sizes[first]:
            first = firm[0]
    while first and sizes[first - 1] and not found[first - 1].loose:
        first -= 1
    while last + 1 < len(sizes) and sizes[last + 1] and not found[last + 1].loose:
        last += 1
    return "\n".join(line.text for line in found[first:last + 1] if line.plain)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py() or "") for x in batch.column(batch.num_columns - 1)], pa.string())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], [*batch.schema.names[:-1], "text"])


def extract(pages: DataFrame, html_col: str = "html", keep: tuple = ("page_id", "url")) -> DataFrame:
    """The columns in ``keep``, ``text`` (the main text) and ``n_chars`` of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line feeds in page order.  A null or empty
    page, and one without article text, has an empty text.  Repeated rows are
    each extracted; other columns are ignored.
    """
    rows = pages.select(*keep, F.col(html_col).alias("_html"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return (rows.mapInArrow(_extract, f"{kinds}, text string")
            .withColumn("n_chars", F.char_length("text").cast("long")))
