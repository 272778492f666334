"""The main text of web pages, by a graphical model over the page's tree.

Every element and every block of text is a node that is content or not.  What
a node looks like (tag, names, links, length) speaks for one of the two, and
a table of potentials says how often parent and child agree.  Sum-product
messages run up and down the tree and give each block's marginal.  All
numbers are counted from pages whose main text is known.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedline.llm.tables import read_documents, read_pages
from feedline.llm.workers import bounded

BLOCKS = {
    "html", "body", "main", "article", "section", "div", "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl",
    "dt", "dd", "table", "tr", "td", "th", "thead", "tbody", "tfoot", "caption", "blockquote", "pre", "figure", "figcaption",
    "nav", "header", "footer", "aside", "form", "fieldset", "hr", "address", "details", "summary", "dialog",
}
#: Elements whose text a reader never sees as text.
HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "button", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: An element of the key closes an open one of the value.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in tags, classes, ids and roles of what surrounds an article.
ASIDE_NAMES = re.compile(
    r"\b(nav|navigation|menu|breadcrumbs?|header|footer|aside|sidebar|form|ads?|advert\w*|banner|promo\w*|sponsor\w*|cookies?"
    r"|consent|notice|newsletter|subscribe|share|social|related|comments?|replies|reply|respond|popup|modal|dialog)\b")
#: Names of a layout that has or lacks such a thing, not of the thing.
LAYOUT_NAMES = re.compile(r"\b(?:with|without|has|no|hide|show) \w+|\b\w+ free\b")
#: Elements and names whose articles are not the page's own.
OTHER_ARTICLES = re.compile(r"\b(nav|footer|aside|form|dialog|related|promo\w*|sponsor\w*|comments?|replies|reply|respond)\b")
SPACE = re.compile(r"\s+")
NUMBERED = re.compile(r"[^a-z]+")


class Tree(HTMLParser):
    """Nodes in page order, parents first: ``parents``, ``looks`` and, for blocks of text, ``texts``."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.looks, self.texts = [-1], [("root",)], {}
        # Tag, node, whether in something beside the article, and whether an article in it would be as well.
        self.open, self.hidden, self.links = [("", 0, False, False)], [], 0
        self.parts, self.size, self.linked = [], 0, 0
        self.feed(html)
        self.close()
        self.flush()

    def node(self, look: tuple) -> int:
        self.parents.append(self.open[-1][1])
        self.looks.append(look)
        return len(self.parents) - 1

    def flush(self) -> None:
        """End the present block of text."""
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            share = self.linked / self.size
            words = text.count(" ") + 1
            look = (f"links {round(2 * share)}", f"words {min(4, int(math.log2(words)) // 2)}", f"sentence {text[-1] in '.!?'}",
                    f"aside {self.open[-1][2]}")
            self.texts[self.node(look)] = text
        self.parts, self.size, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        elif tag == "br":
            self.parts.append(" ")
        elif tag == "a":
            self.links = int(any(name == "href" for name, _ in attrs))
        elif tag in BLOCKS:
            self.flush()
            if self.open[-1][0] == "p" or self.open[-1][0] in CLOSES.get(tag, ()):
                self.open.pop()
            if tag not in VOID:
                names = NUMBERED.sub(" ", " ".join([tag, *(v for k, v in attrs if v and k in ("class", "id", "role"))]).lower())
                if tag in ("html", "body") or tag == "header" and any(x[0] == "article" for x in self.open):
                    names = ""  # an article's own header is part of it
                names = LAYOUT_NAMES.sub(" ", names)
                other = self.open[-1][3] or bool(OTHER_ARTICLES.search(names))
                above = other if tag in ("article", "main") else self.open[-1][2]
                aside = above or bool(ASIDE_NAMES.search(names))
                self.open.append((tag, self.node((f"tag {tag}", f"aside {aside}")), aside, other))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden and tag in self.hidden:
            del self.hidden[self.hidden.index(tag):]
        elif tag == "a":
            self.links = 0
        elif tag in BLOCKS:
            self.flush()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth][0] == tag:
                    del self.open[depth:]
                    break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.size += len(data)
            self.linked += len(data) * self.links


class PageModel(NamedTuple):
    """Log-odds of content per look, and the chance of a content child by the parent's state."""

    looks: dict[str, float]
    child: tuple[float, float]


def train(labelled: Iterable[tuple[str, str]]) -> PageModel:
    """Count looks and agreements in pairs of page and main text.

    A block is content when most of its runs of three words are in the main
    text, an element when most of the text under it is.  A few made-up counts
    stand for the names of page furniture, so the model also works untrained.
    """
    seen = [Counter({"aside True": 8, "aside False": 2}), Counter({"aside True": 0.1, "aside False": 10})]
    totals, agree = [10.0, 10.1], [[9.0, 1.0], [1.0, 9.0]]
    for html, main in labelled:
        tree, words = Tree(html), main.split()
        runs = {tuple(words[i:i + 3]) for i in range(len(words))}
        content, below = [0] * len(tree.parents), [0] * len(tree.parents)
        for i, text in tree.texts.items():
            words = text.split()
            own = [tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
            below[i], content[i] = len(text), len(text) * (2 * sum(x in runs for x in own) > len(own))
        for i in range(len(tree.parents) - 1, 0, -1):
            content[tree.parents[i]] += content[i]
            below[tree.parents[i]] += below[i]
        states = [2 * x > n for x, n in zip(content, below)]
        for i in range(1, len(states)):
            if below[i]:
                seen[states[i]].update(tree.looks[i])
                totals[states[i]] += 1
                agree[states[tree.parents[i]]][states[i]] += 1
    looks = {look: math.log((seen[1][look] + 0.5) / (totals[1] + 1)) - math.log((seen[0][look] + 0.5) / (totals[0] + 1))
             for look in seen[0].keys() | seen[1].keys()}
    return PageModel(looks, tuple(row[1] / sum(row) for row in agree))


def marginals(tree: Tree, model: PageModel) -> list[float]:
    """The probability of each node to be content, by messages from the leaves to the root and back."""
    n = len(tree.parents)
    odds = [math.exp(max(-30.0, min(30.0, sum(model.looks.get(x, 0.0) for x in look)))) for look in tree.looks]
    belief = [(1 / (1 + x), x / (1 + x)) for x in odds]
    up = [(1.0, 1.0)] * n
    in_other, in_content = model.child
    for i in range(n - 1, 0, -1):
        other, content = belief[i]
        up[i] = a, b = (1 - in_other) * other + in_other * content, (1 - in_content) * other + in_content * content
        x, y = belief[tree.parents[i]]
        x, y = x * a, y * b
        belief[tree.parents[i]] = x / (x + y), y / (x + y)
    for i in range(1, n):
        x, y = belief[tree.parents[i]]
        x, y = x / up[i][0], y / up[i][1]
        other, content = belief[i]
        other *= x * (1 - in_other) + y * (1 - in_content)
        content *= x * in_other + y * in_content
        belief[i] = other / (other + content), content / (other + content)
    return [content for _, content in belief]


def main_text(html: str, model: PageModel) -> str:
    """The blocks that are more likely content than not, one per line."""
    tree = Tree(html)
    chances = marginals(tree, model)
    return "\n".join(text for i, text in tree.texts.items() if chances[i] > 0.5)


def extract(pages: DataFrame, model: PageModel) -> DataFrame:
    """``pages`` with ``text`` and ``n_chars`` from their column ``html``.

    A null or empty page, or one without content, has an empty text.  Columns
    of these names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    columns = [c for c in pages.columns if c != "html"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "html"):
            texts = [main_text(html, model) if html else "" for html in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.select(columns).columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*columns, "text", "n_chars"])

    kinds = dict(pages.dtypes)
    schema = "".join(f"`{c}` {kinds[c]}, " for c in columns)
    return pages.mapInArrow(read, f"{schema}text string, n_chars bigint")


def labelled_pages(pages: DataFrame, docs: DataFrame, most: int = 300) -> list[tuple[str, str]]:
    """About ``most`` pages with the document that their address ends in, picked by a hash of the page; never over twice as many."""
    number = F.regexp_extract("url", r"/(\d+)(?:[?#].*)?$", 1).try_cast("bigint")
    pages = pages.where("html is not null").select("page_id", "url", "html", number.alias("doc_id"))
    pages = pages.where("doc_id is not null")
    share = most / max(most, pages.count())
    picked = pages.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(1 << 20)) < share * (1 << 20)).limit(2 * most)
    texts = docs.where("text is not null").select("doc_id", F.col("text").alias("main"))
    return [(r["html"], r["main"]) for r in picked.join(texts, "doc_id").select("html", "main").collect()]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; the model learns from pages of known documents."""
    pages = read_pages(spark, tables_dir)
    return extract(pages, train(labelled_pages(pages, read_documents(spark, tables_dir))))
