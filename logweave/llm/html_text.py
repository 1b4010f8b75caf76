"""The main text of web pages, from flat blocks and a small decision tree.

A page is read as a flat list of text blocks. Each block has its number of words, the
share of them in links, the same two numbers of its neighbours, and whether its markup
stands for content or for page furniture. A decision tree trained on the labelled blocks
of ``block_labels.csv`` decides which blocks belong to the article.
"""

from __future__ import annotations

import csv
import html
import re
from collections.abc import Iterator
from functools import lru_cache
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("words", "links", "prev_words", "prev_links", "next_words", "next_links", "region")

_CONTENT = {"article", "main"}
_FURNITURE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select"}
#: Words in class, id and role attributes that name page furniture.
_NAMES = re.compile(
    r"(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|"
    r"modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|repl(?:y|ies)|search|share|sharing|side-?bar|"
    r"signup|social|sponsor\w*|subscribe|toolbar|widgets?)(?![a-z])", re.I)
#: Names of articles that are remarks on another one or lead to it.
_REMARK = re.compile(r"(?<![a-z])(?:ads?|advert\w*|comment|promo\w*|related|reply|sponsor\w*)(?![a-z])", re.I)
#: Elements of an article that carry ids of their own, named after their subject.
_HEADED = {"section", "p", "h1", "h2", "h3", "h4", "h5", "h6"}
_ID = re.compile(r"""\bid\s*=\s*(?:"[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_HEADER = re.compile(r"(?<![a-z])header(?![a-z])", re.I)
_FORM_END = re.compile(r"</form\b", re.I)
_LINK = re.compile(r"\bhref\s*=", re.I)
_ATTRIBUTES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements that stand inside a line of text; all others end a block.
_INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
              "samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never text of the page.
_HIDDEN = "script|style|noscript|template|svg|math|iframe|object|title|textarea"
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b(?:"[^"]*"|'[^']*'|[^'">])*(?<=/)>"""
    rf"|<(?P<hidden>{_HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.I | re.S)


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """(text, words, words in links, region) of every block with text, in page order.

    The region is 1 inside content elements, -1 inside page furniture, else 0; the
    innermost of them counts, except that all inside elements such as nav or footer stays
    furniture. Names in a class or id say less, as they may stand on a wrapper of the whole
    page: a main element inside starts content, and so does an article, unless it stands
    in another article or is named as a remark on one. Inside content, ids of sections and
    headings name its subject, and a header is that of the article. A form that holds most
    of the page is no furniture.
    """
    blocks: list[tuple[str, int, int, int]] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    link_depth = 0
    open_tags: list[tuple[str, int]] = []
    region = 0  # -2 inside elements that are always furniture, -1 inside those named so

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words = text.count(" ") + 1
            blocks.append((text, words, min(linked, words), max(region, -1)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text.split()) if in_link else 0

    at = 0
    for token in _TOKEN.finditer(page):
        add(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            in_link, link_depth = not token["close"] and bool(_LINK.search(token["rest"])), len(open_tags)
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        end_block()
        if token["close"]:
            for k in range(len(open_tags) - 1, -1, -1):
                if open_tags[k][0] == tag:
                    region = open_tags[k][1]
                    del open_tags[k:]
                    # A link that was never closed ends with the element around it.
                    in_link = in_link and k >= link_depth
                    break
        elif tag not in _VOID:
            open_tags.append((tag, region))
            if tag in _CONTENT:
                if region >= 0 or region == -1 and (tag == "main" or not (
                        any(t == "article" for t, _ in open_tags[:-1]) or _named(token["rest"], _REMARK))):
                    region = 1
            elif tag == "form" and _end_of_form(page, at) - at > len(page) / 2:
                continue
            elif tag in _FURNITURE and not (tag == "header" and region == 1):
                region = -2
            elif region != -2 and tag not in ("body", "html", "header"):
                names = token["rest"]
                if region == 1 and names:
                    names = _HEADER.sub("", _ID.sub("", names) if tag in _HEADED else names)
                region = -1 if _named(names) else region
    add(page[at:])
    end_block()
    return blocks


def _end_of_form(page: str, at: int) -> int:
    end = _FORM_END.search(page, at)
    return end.start() if end else len(page)


def _named(attributes: str, names: re.Pattern = _NAMES) -> bool:
    return any(names.search(m[1]) for m in _ATTRIBUTES.finditer(attributes)) if attributes else False


def features(blocks: list[tuple[str, int, int, int]]) -> np.ndarray:
    """One row of FEATURES per block; missing neighbours have no words."""
    words = np.array([0, *(b[1] for b in blocks), 0], float)
    links = np.array([0, *(b[2] for b in blocks), 0], float) / np.maximum(words, 1)
    region = np.array([b[3] for b in blocks], float)
    return np.stack([words[1:-1], links[1:-1], words[:-2], links[:-2], words[2:], links[2:], region], axis=1)


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5, least: int = 2):
    """A decision tree: a share of main text, or (feature, threshold, tree below, tree above).

    Every split is the one with the smallest Gini impurity.
    """
    if depth == 0 or len(set(y)) < 2:
        return float(y.mean())
    best = None
    for f in range(x.shape[1]):
        values = np.unique(x[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            low = x[:, f] <= cut
            if min(low.sum(), (~low).sum()) < least:
                continue
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, cut)
    if best is None:
        return float(y.mean())
    _, f, cut = best
    low = x[:, f] <= cut
    return f, cut, grow(x[low], y[low], depth - 1, least), grow(x[~low], y[~low], depth - 1, least)


def classify(tree, x: np.ndarray) -> np.ndarray:
    """Share of main text at the leaf of every row."""
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, cut, below, above = tree
    return np.where(x[:, f] <= cut, classify(below, x), classify(above, x))


@lru_cache(maxsize=1)
def default_tree():
    """The tree grown from the labelled blocks that come with this module."""
    with files(__package__).joinpath("block_labels.csv").open() as file:
        rows = list(csv.DictReader(file))
    x = np.array([[float(r[f]) for f in FEATURES] for r in rows])
    return grow(x, np.array([float(r["main"]) for r in rows]), depth=8)


def main_text(page: str, tree=None) -> str:
    """The blocks of the article, with a blank line between them."""
    blocks = text_blocks(page)
    if not blocks:
        return ""
    keep = classify(tree or default_tree(), features(blocks)) >= 0.5
    return "\n\n".join(b[0] for b, k in zip(blocks, keep) if k)


def _extract(batches: Iterator[pa.RecordBatch], tree) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            texts = [main_text(page or "", tree) for page in batch.column(1)[k:k + 256].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0)[k:k + 256], pa.array(texts, pa.string())], ["row", "text"])


def extract_text(pages: DataFrame, html_col: str = "html", tree=None) -> DataFrame:
    """``pages`` with the html column replaced by ``text``, its main text.

    Null pages count as empty; pages without main text have an empty text. A column that
    is already called ``text`` is replaced.
    """
    tree = tree or default_tree()
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    rows = pages.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), F.col(html_col).alias("html"))
    schema = rows.select("row", F.lit("").alias("text")).schema
    out = rows.mapInArrow(lambda batches: _extract(batches, tree), schema)
    return out.select(*(F.col("row")[c].alias(c) for c in rest), "text")
