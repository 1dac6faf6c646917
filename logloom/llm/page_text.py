"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a sequence of leaf blocks, the stretches of text between block-level
tags.  Each block has features from its ancestors' tags and class names and
from its own text.  The model weighs them together with the labels of
neighbouring blocks; Viterbi decoding picks the most likely labelling of the
whole page, and the blocks labelled as main text are joined.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that a new one of the same group ends, if it is not nested in one of the second set.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
            "tr": ({"tr"}, {"table"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
            "option": ({"option"}, {"select"})}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*'|[\"'])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
MARK = re.compile(r"""\bdata-main\s*=\s*["']?([01])""")
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Element:
    """An open element: its tag, the features it gives to blocks inside, and its annotation."""

    tag: str
    features: tuple[str, ...]
    main: str | None


@dataclass
class Block:
    """A leaf block's text, how much of it is inside links, and the elements around it."""

    text: str
    linked: float
    path: tuple[str, ...]
    tag: str
    main: str | None


@dataclass
class _Open:
    parts: list[str] = field(default_factory=list)
    linked: int = 0


def _element(tag: str, attributes: str) -> Element:
    names = [p.lower() for m in NAMES.finditer(attributes) for p in NAME_PARTS.findall(m[1] or m[2] or m[3] or "")]
    mark = MARK.search(attributes)
    return Element(tag, (f"in {tag}", *(f"named {n}" for n in names)), mark and mark[1])


def page_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order, with character references decoded."""
    stack: list[Element] = []
    blocks: list[Block] = []
    text, links = _Open(), 0

    def flush() -> None:
        nonlocal text
        whole = " ".join("".join(text.parts).split())
        if whole:
            path = tuple(f for e in stack for f in e.features)
            tag = next((e.tag for e in reversed(stack)), "")
            main = next((e.main for e in reversed(stack) if e.main), None)
            blocks.append(Block(whole, min(1.0, text.linked / len(whole)), path, tag, main))
        text = _Open()

    def add(raw: str) -> None:
        if raw:
            plain = html.unescape(raw) if "&" in raw else raw
            text.parts.append(plain)
            text.linked += len(plain) if links else 0

    def close(tags: set[str], within: set[str]) -> None:
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in tags:
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    at = 0
    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag == "br":
            text.parts.append(" ")
        if tag not in BLOCK_TAGS:
            continue
        flush()
        links = 0
        if m[2]:
            close({tag}, {"body"} if tag != "body" else set())
        elif tag not in VOID_TAGS:
            close({"p"}, BLOCK_TAGS - {"p"})
            if tag in SIBLINGS:
                close(*SIBLINGS[tag])
            stack.append(_element(tag, m[4]))
    add(page[at:])
    flush()
    return blocks


def text_features(block: Block) -> list[str]:
    """Features of a block's own text."""
    t = block.text
    out = [f"tag {block.tag}", f"length {min(6, len(t).bit_length() // 2)}", f"linked {round(3 * block.linked)}"]
    out += ["sentence"] if t[-1] in ".!?…。" else []
    out += ["copyright"] if "©" in t else []
    return out


@dataclass(frozen=True)
class Labeller:
    """Weights of the field: for each feature and label, and from label to label."""

    weights: dict[str, tuple[float, float]]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block], known: dict[tuple[str, ...], tuple[float, float]]) -> list[int]:
        """The most likely labels of a page's blocks.  ``known`` keeps the scores of paths seen before."""
        none, best, back = (0.0, 0.0), (0.0, 0.0), []
        for i, block in enumerate(blocks):
            if block.path not in known:
                found = [self.weights.get(f, none) for f in set(block.path)]
                known[block.path] = (sum(w[0] for w in found), sum(w[1] for w in found))
            s0, s1 = known[block.path]
            for f in text_features(block):
                w = self.weights.get(f, none)
                s0, s1 = s0 + w[0], s1 + w[1]
            if i:
                (a, b), (c, d) = self.moves
                from0 = (best[0] + a >= best[1] + c, best[0] + b >= best[1] + d)
                back.append((0 if from0[0] else 1, 0 if from0[1] else 1))
                best = (max(best[0] + a, best[1] + c) + s0, max(best[0] + b, best[1] + d) + s1)
            else:
                best = (s0, s1)
        labels = [int(best[1] > best[0])] if blocks else []
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def fit(pages: list[str], rounds: int = 250, rate: float = 0.1, penalty: float = 0.002) -> Labeller:
    """Train on annotated pages by gradient ascent on the penalised log likelihood.

    Forward and backward sums run over all pages at once, block by block.
    """
    found = [[b for b in page_blocks(p) if b.main] for p in pages]
    found = [b for b in found if b]
    names = {f: i for i, f in enumerate(sorted({f for bs in found for b in bs for f in (*b.path, *text_features(b))}))}
    n, longest = len(found), max(map(len, found))
    x = np.zeros((n, longest, len(names)))
    y, real = np.zeros((n, longest, 2)), np.zeros((n, longest, 1), bool)
    for i, bs in enumerate(found):
        for t, b in enumerate(bs):
            x[i, t, [names[f] for f in {*b.path, *text_features(b)}]] = 1
            y[i, t, int(b.main)] = real[i, t] = 1
    seen_moves = np.einsum("nti,ntj->ij", y[:, :-1], y[:, 1:])
    flat = x.reshape(-1, len(names))
    params = [np.zeros((len(names), 2)), np.zeros((2, 2))]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    blocks = real.sum()
    for step in range(1, rounds + 1):
        weights, moves = params
        score = (flat @ weights).reshape(n, longest, 2)
        ahead, after = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            new = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(real[:, t], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = np.logaddexp.reduce(moves + (score[:, t + 1] + after[:, t + 1])[:, None], axis=2)
            after[:, t] = np.where(real[:, t + 1], new, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None]
        chance = np.where(real, np.exp(ahead + after - total[:, None]), 0)
        pair = ahead[:, :-1, :, None] + moves + (score + after)[:, 1:, None] - total[:, None, None]
        expected = np.where(real[:, 1:, :, None], np.exp(np.minimum(pair, 0)), 0).sum((0, 1))
        slopes = [flat.T @ (y - chance).reshape(-1, 2) / blocks - penalty * weights,
                  (seen_moves - expected) / blocks - penalty * moves]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope**2
            params[k] = params[k] + rate * (first[k] / (1 - 0.9**step)) / (
                np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    weights, moves = params
    return Labeller({f: tuple(weights[i].tolist()) for f, i in names.items()}, tuple(map(tuple, moves.tolist())))


def extract_text(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Blocks are joined by one newline.  A page without main text, or with a
    null html, has an empty text.  Other columns are ignored.
    """
    # Only the html goes to Python: beside nulls, pandas would round large ids.
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            known: dict[tuple[str, ...], tuple[float, float]] = {}
            texts = []
            for page in batch:
                blocks = page_blocks(page or "")
                texts.append("\n".join(b.text for b, main in zip(blocks, labeller.label(blocks, known)) if main))
            yield pd.Series(texts, dtype=object)

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
