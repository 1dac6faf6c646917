"""Find passwords, keys and tokens in texts.

Three fixed patterns find values behind words such as ``password``, access
key ids and long hexadecimal numbers.  Other credentials are found by their
format.  From labelled examples of a format a prefix tree is built, and
states of the tree whose continuations do not differ statistically are merged
into a probabilistic automaton.  Every string of 16 or more characters that
could be a credential is then scored by each format's automaton and by that
of ordinary strings.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import accumulate
from math import log, sqrt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.labelled_credentials import ORDINARY

#: Kinds that fixed patterns find, in the order of spans that begin together.
FIXED = ["assign", "access", "hex"]
_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]")

#: Chance of keeping two equal states apart.
ALPHA = 0.05
#: How much likelier, as a natural logarithm, a credential's format must be than an ordinary string.
MARGIN = 20.0
#: What a step costs that no example took; ordinary strings take any, formats none.
UNSEEN = log(1e-4)
END = ""

#: Characters that count as one symbol while states are compared; all others stand for themselves.
_CLASSES = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"]
_SYMBOL = {c: group[0] for group in _CLASSES for c in group}
_WIDTH = {group[0]: len(group) for group in _CLASSES}


class State:
    """How often each symbol and character follows, and the state it leads to."""

    def __init__(self) -> None:
        self.next: dict[str, State] = {}
        self.symbols: Counter[str] = Counter()
        self.chars: Counter[str] = Counter()

    def chance(self, symbol: str) -> float:
        return (self.symbols[symbol] + 0.01) / (self.symbols.total() + 0.1)


def prefix_tree(values: Iterable[str]) -> State:
    root = State()
    for value in values:
        state = root
        for char in value:
            symbol = _SYMBOL.get(char, char)
            state.symbols[symbol] += 1
            state.chars[char] += 1
            state = state.next.setdefault(symbol, State())
        state.symbols[END] += 1
    return root


def compatible(a: State, b: State) -> bool:
    """Whether no continuation's frequency differs beyond Hoeffding's bound, here or further on."""
    n, m = a.symbols.total(), b.symbols.total()
    if n and m:
        bound = sqrt(log(2 / ALPHA) / 2) * (1 / sqrt(n) + 1 / sqrt(m))
        if any(abs(a.symbols[s] / n - b.symbols[s] / m) > bound for s in a.symbols.keys() | b.symbols.keys()):
            return False
    return all(compatible(a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys())


def fit_of(tree: State, state: State | None) -> float:
    """Log-likelihood of all that follows in ``tree`` if it began in ``state``."""
    if state is None:
        return sum(UNSEEN * n for n in tree.symbols.values()) + sum(fit_of(t, None) for t in tree.next.values())
    return (sum(n * log(state.chance(s)) for s, n in tree.symbols.items())
            + sum(fit_of(t, state.next.get(s)) for s, t in tree.next.items()))


def absorb(state: State, tree: State) -> None:
    """Add the counts of ``tree`` to ``state`` and the states after it."""
    state.symbols.update(tree.symbols)
    state.chars.update(tree.chars)
    for symbol, after in tree.next.items():
        if symbol in state.next:
            absorb(state.next[symbol], after)
        else:
            state.next[symbol] = after


def automaton(values: Iterable[str]) -> State:
    """The first state of an automaton learned from examples.

    States are settled from the start of the tree on, the most visited first.
    Each is merged with the compatible settled state that explains its
    continuations best, or settled itself if there is none.
    """
    start = prefix_tree(values)
    settled = [start]
    while True:
        known = {id(s) for s in settled}
        open_ = [(after.symbols.total(), i, symbol) for i, s in enumerate(settled)
                 for symbol, after in s.next.items() if id(after) not in known]
        if not open_:
            return start
        _, i, symbol = max(open_)
        tree = settled[i].next[symbol]
        alike = [s for s in settled if compatible(s, tree)]
        if alike:
            best = max(alike, key=lambda s: fit_of(tree, s))
            settled[i].next[symbol] = best
            absorb(best, tree)
        else:
            settled.append(tree)


def log_likelihood(state: State, value: str, unseen: float = float("-inf")) -> float:
    """How likely an automaton that starts in ``state`` writes ``value``; unseen steps cost ``unseen`` and lead nowhere."""
    total = 0.0
    for char in value:
        symbol = _SYMBOL.get(char, char)
        n = state.symbols[symbol]
        if not n:
            total += unseen
            continue
        width = _WIDTH.get(symbol, 1)
        total += log(state.chance(symbol) * (state.chars[char] + 1) / (n + width))
        state = state.next[symbol]
    return total + log(state.chance(END))


def learn_formats(examples: Iterable[tuple[str, str]]) -> dict[str, State]:
    """One automaton for each label of the ``label, value`` examples; ORDINARY must be among the labels."""
    values = defaultdict(list)
    for label, value in examples:
        values[label].append(value)
    if ORDINARY not in values:
        raise ValueError(f"no examples are labelled {ORDINARY!r}, so nothing can be compared with them")
    return {label: automaton(found) for label, found in values.items()}


def format_of(formats: dict[str, State], value: str) -> str | None:
    """The likeliest format of ``value``; None if it may well be an ordinary string."""
    scores = {label: log_likelihood(start, value) for label, start in formats.items() if label != ORDINARY}
    best = max(scores, key=scores.get, default=None)
    usual = log_likelihood(formats[ORDINARY], value, UNSEEN)
    return best if best is not None and scores[best] - usual >= MARGIN else None


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of what the three patterns find."""
    low = text.lower()
    found = []
    if any(word in low for word in _KEYWORDS):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def find_credentials(docs: DataFrame, formats: dict[str, State]) -> DataFrame:
    """``doc_id, spans`` for every row: ``start, end, kind`` of each credential, in code points, by start.

    Kinds are those of FIXED and the labels of ``formats``.  What overlaps a
    span of a fixed pattern is not reported again.  Null and empty texts have
    no spans; repeated rows each have theirs.  Other columns are ignored.
    """
    order = {kind: i for i, kind in enumerate([*FIXED, *sorted(formats)])}

    def spans(text: str | None, label: Callable[[str], str | None]) -> list[dict]:
        found = fixed_spans(text or "")
        taken = sorted(found)
        starts, reach = [s[0] for s in taken], [0, *accumulate((s[1] for s in taken), max)]
        for m in _CANDIDATE.finditer(text or ""):
            free = reach[bisect_left(starts, m.end())] <= m.start()
            if free and (kind := label(m[0])):
                found.append((*m.span(), kind))
        found.sort(key=lambda s: (s[0], order[s[2]]))
        return [{"start": a, "end": b, "kind": kind} for a, b, kind in found]

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        label = lru_cache(1 << 16)(partial(format_of, formats))
        for texts in batches:
            yield texts.map(partial(spans, label=label))

    return docs.select("doc_id", search("text").alias("spans"))
