"""Main text of web pages by a linear-chain conditional random field over the leaf blocks of the page tree.

A leaf block is the text between two tags that begin or end a block. Each block has features of the tags it is
nested in (with hints from their class, id and role names) and of its own text; the chain learns that article
blocks follow each other. The weights are fitted on a small set of labelled pages, and the best labelling of a
page is found by Viterbi decoding.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.session import ship_package
from riskloom.sources.tables import read_table

#: Tags that begin and end a block; all others, unknown ones included, stand inside a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html input label legend li main menu nav ol optgroup option p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
VOID = frozenset(("hr", "input"))
#: Tags whose end tag may be missing: which open ones they end, and the tags that such an end does not reach beyond.
ENDED_BY = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu", "dir"})), **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"tr", "table"})), "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(["thead", "tbody", "tfoot"], ({"thead", "tbody", "tfoot"}, {"table"})), "option": ({"option"}, {"optgroup", "form"}),
}
#: Deeper elements stand beside each other instead of inside, as in browsers.
DEEPEST = 512
LANDMARKS = ("article", "main", "nav", "header", "footer", "aside", "form")
PARTS = ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "table", "blockquote", "pre", "figure", "button", "label", "div", "section")
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\W_])(ads?|advert\w*|alert|banner|bar|breadcrumbs?|comments?|consent|contentinfo|cookies?|copyright|disclaimer|footer|form|header|links"
    r"|login|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|replies|respond|search|share|sidebar|signup|social|sponsor\w*|subscribe|toolbar|warning|widget)(?=$|[\W_])", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\W_])(article|body|content|entry|main|post|story|text)(?=$|[\W_])", re.I)

#: A self-closed svg is whole; the other elements without text of their own reach to their end tag.
_TOKEN = re.compile(
    r"<!---?>|<!--.*?(?:--!?>|\Z)|<svg(?=[\s/])(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+(?<=/)>|<(script|style|noscript|template|title|textarea|svg|iframe|select)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_TRAIN_MARK = "data-main"


def leaf_blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(ancestors, text, characters inside links) of every leaf block with text, in page order.

    An ancestor is its tag, with ``-`` or ``+`` added when its names hint at boilerplate or content, and ``!`` when
    it bears the training mark. Character references are decoded and white space is one space.
    """
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    stack: list[str] = []
    tags: list[str] = []
    shared: dict[tuple[str, ...], tuple[str, ...]] = {}
    pieces: list[str] = []
    linked = links = at = 0

    def flush() -> None:
        nonlocal linked
        if pieces:
            text = " ".join(unescape("".join(pieces)).split())
            if text:
                ancestors = tuple(stack)
                blocks.append((shared.setdefault(ancestors, ancestors), text, linked))
            pieces.clear()
        linked = 0

    for token in _TOKEN.finditer(html):
        if token.start() > at:
            pieces.append(html[at : token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in BLOCKS:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                links = 0 if token[2] else 1
            continue
        flush()
        links = 0
        if token[2]:
            if tag in tags:
                begin = len(tags) - 1 - tags[::-1].index(tag)
                del stack[begin:], tags[begin:]
            continue
        begin = len(tags)
        if tags and tags[-1] == "p":  # a block ends the paragraph before it
            begin -= 1
        ended, barriers = ENDED_BY.get(tag, ((), ()))
        for k in range(begin - 1, -1, -1) if ended else ():
            if tags[k] in barriers:
                break
            if tags[k] in ended:
                begin = k
                break
        begin = min(begin, DEEPEST - 1)
        del stack[begin:], tags[begin:]
        if tag not in VOID:
            names = " ".join(_NAMES.findall(token[4])) if token[4] else ""
            hint = "-" if BOILERPLATE_NAMES.search(names) else "+" if CONTENT_NAMES.search(names) else ""
            stack.append(tag + hint + "!" * (_TRAIN_MARK in token[4]))
            tags.append(tag)
    if at < len(html):
        pieces.append(html[at:])
    flush()
    return blocks


@lru_cache(maxsize=20_000)
def _ancestor_features(ancestors: tuple[str, ...]) -> tuple[str, ...]:
    tags = [entry.rstrip("+-!") for entry in ancestors]
    names = [entry.rstrip("!")[-1:] for entry in ancestors]
    marks = [t for t in tags if t in LANDMARKS]
    found = {f"in {t}" for t in tags if t in LANDMARKS or t in PARTS}
    found.add(f"nearest {marks[-1]}" if marks else "no landmark")
    if {"article", "main"} & set(marks[:-1]):
        found.add(f"{marks[-1]} in article")
    if "-" in names:
        found.add("boilerplate name")
        inner = max(k for k, name in enumerate(names) if name == "-")
        found.add("boilerplate name in article" if {"article", "main"} & set(tags[:inner]) else "boilerplate name outside")
    if "+" in names:
        found.add("content name")
    if "-" in names and "+" in names:
        found.add("boilerplate inside content" if names[::-1].index("-") < names[::-1].index("+") else "content inside boilerplate")
    return tuple(sorted(found))


def block_features(ancestors: tuple[str, ...], text: str, linked: int) -> list[str]:
    """Names of the features that hold for one block."""
    found = [*_ancestor_features(ancestors), f"length {min(len(text).bit_length(), 9)}"]
    if 2 * linked > len(text):
        found.append("mostly links")
    if text[-1] in ".!?:;\"'»”)":
        found.append("ends a sentence")
    if "©" in text:
        found.append("copyright sign")
    return found


class BlockLabeller:
    """Weights of a chain with the two labels 0 (boilerplate) and 1 (article)."""

    def __init__(self, names: dict[str, int], unary: np.ndarray, pairs: np.ndarray):
        self.names, self.unary, self.pairs = names, unary, pairs

    def scores(self, blocks: list[tuple[tuple[str, ...], str, int]]) -> list[float]:
        """Score of label 1 over label 0 for each block on its own."""
        bias, names, unary = self.unary[-1], self.names, self.unary
        return [float(bias + sum(unary[names[f]] for f in block_features(*b) if f in names)) for b in blocks]

    def decode(self, blocks: list[tuple[tuple[str, ...], str, int]]) -> list[int]:
        """The most probable labelling (Viterbi)."""
        (p00, p01), (p10, p11) = self.pairs.tolist()
        zero = one = 0.0
        back: list[tuple[int, int]] = []
        for k, score in enumerate(self.scores(blocks)):
            if k == 0:
                one = score
                continue
            from_one_0, from_one_1 = one + p10 > zero + p00, one + p11 > zero + p01
            back.append((int(from_one_0), int(from_one_1)))
            zero, one = max(zero + p00, one + p10), max(zero + p01, one + p11) + score
        if not blocks:
            return []
        labels = [int(one > zero)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit_labeller(pages: list[str], penalty: float = 0.005, steps: int = 600, rate: float = 0.5) -> BlockLabeller:
    """Fit by gradient ascent on the conditional log-likelihood (forward-backward), with an L2 penalty."""
    blocks = [b for b in map(leaf_blocks, pages) if b]
    truth = [np.array([any(entry.endswith("!") for entry in a) for a, _, _ in page], int) for page in blocks]
    found = [[block_features(*b) for b in page] for page in blocks]
    names = {f: k for k, f in enumerate(sorted({f for page in found for b in page for f in b}))}
    rows = []
    for page in found:
        x = np.zeros((len(page), len(names) + 1))
        x[:, -1] = 1
        for k, features in enumerate(page):
            x[k, [names[f] for f in features]] = 1
        rows.append(x)
    unary, pairs = np.zeros(len(names) + 1), np.zeros((2, 2))
    for _ in range(steps):
        unary_step, pairs_step = -penalty * unary, -penalty * pairs
        for x, y in zip(rows, truth, strict=True):
            local = np.stack([np.zeros(len(y)), x @ unary], axis=1)
            ahead, after = np.zeros_like(local), np.zeros_like(local)
            ahead[0] = local[0]
            for k in range(1, len(y)):
                ahead[k] = local[k] + np.logaddexp.reduce(ahead[k - 1][:, None] + pairs, axis=0)
            for k in range(len(y) - 2, -1, -1):
                after[k] = np.logaddexp.reduce(pairs + (local[k + 1] + after[k + 1])[None, :], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            one = np.exp(ahead[:, 1] + after[:, 1] - total)
            unary_step += x.T @ (y - one) / len(rows)
            for k in range(1, len(y)):
                expected = np.exp(ahead[k - 1][:, None] + pairs + (local[k] + after[k])[None, :] - total)
                expected[y[k - 1], y[k]] -= 1
                pairs_step -= expected / len(rows)
        unary, pairs = unary + rate * unary_step / 4, pairs + rate * pairs_step / 4
    return BlockLabeller(names, unary, pairs)


def labelled_pages() -> list[str]:
    """The labelled pages that come with the library."""
    return resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8").split("<!-- page -->")[1:]


def main_text(html: str, labeller: BlockLabeller) -> str:
    """The article blocks of a page, one a line."""
    blocks = leaf_blocks(html)
    return "\n".join(text for (_, text, _), label in zip(blocks, labeller.decode(blocks), strict=True) if label)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller | None = None, html_col: str = "html",
                      keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns, ``text`` and ``n_chars`` (its code points) of every page.

    A null or empty page, or one without article blocks, gives an empty text. Pages are read whole and each on its
    own, so repeated rows give repeated results; other columns are not read.
    """
    spark = pages.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(labeller or fit_labeller(labelled_pages()))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [main_text(html or "", shared.value) for html in part.column(part.num_columns - 1).to_pylist()]
                columns = [part.column(k) for k in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*part.schema.names[:-1], "text"])

    fields = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in keep)
    found = pages.select(*keep, F.col(html_col).alias("_html")).mapInArrow(run, f"{fields}, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
