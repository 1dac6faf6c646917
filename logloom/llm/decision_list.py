"""Learn readable quality rules and apply them as one Spark expression.

Sequential covering: grow a conjunction of thresholds on text rates that
covers poor documents and few good ones, prune it on rows kept aside, drop
the rows it covers and go on.  The rules stay in the order they were found
and become the branches of a conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.label_sample import SAMPLE_ROWS, sample_labels
from logloom.llm.text_stats import RATE_NAMES, let, rates, text_stats

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class Test:
    """One threshold: ``rate >= cut`` if ``above``, else ``rate < cut``."""

    rate: str
    above: bool
    cut: float


@dataclass(frozen=True)
class Rule:
    """A conjunction of tests and the share of poor rows among those it covered."""

    tests: tuple[Test, ...]
    precision: float


def _holds(x: np.ndarray, tests: tuple[Test, ...]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for t in tests:
        v = x[:, RATE_NAMES.index(t.rate)]
        out &= v >= t.cut if t.above else v < t.cut
    return out


def _gain(poor: np.ndarray, all_: np.ndarray, before: float) -> np.ndarray:
    """Information gained about poor rows by narrowing a rule to them."""
    return poor * (np.log2((poor + 1e-9) / np.maximum(all_, 1)) - np.log2(before))


def _grow(x: np.ndarray, poor: np.ndarray, max_tests: int) -> tuple[Test, ...]:
    tests: tuple[Test, ...] = ()
    inside = np.ones(len(x), bool)
    while len(tests) < max_tests and poor[inside].any() and not poor[inside].all():
        best, chosen = 1e-6, None
        share = poor[inside].mean()
        for k, rate in enumerate(RATE_NAMES):
            v, y = x[inside, k], poor[inside]
            order = np.argsort(v, kind="stable")
            v, below = v[order], np.cumsum(y[order])
            cuts = np.flatnonzero(v[1:] > v[:-1]) + 1
            if not len(cuts):
                continue
            low = below[cuts - 1]
            for above, hit, n in ((True, below[-1] - low, len(v) - cuts), (False, low, cuts)):
                gains = _gain(hit, n, share)
                i = int(np.argmax(gains))
                if gains[i] > best:
                    best, chosen = gains[i], Test(rate, above, float((v[cuts[i]] + v[cuts[i] - 1]) / 2))
        if chosen is None:
            break
        tests += (chosen,)
        inside = _holds(x, tests)
    return tests


def _worth(x: np.ndarray, poor: np.ndarray, tests: tuple[Test, ...]) -> float:
    hit = _holds(x, tests)
    return (poor[hit].sum() - (~poor[hit]).sum()) / max(1, hit.sum())


def learn_rules(x: np.ndarray, poor: np.ndarray, max_rules: int = 12, max_tests: int = 4,
                min_precision: float = 0.9, min_rows: int = 3) -> list[Rule]:
    """Rules for poor rows from rates ``x`` (columns as RATE_NAMES) and their labels.

    Every third row is kept aside for pruning.  Learning ends when a rule's
    precision on the rows left falls below ``min_precision``.
    """
    rules: list[Rule] = []
    aside = np.arange(len(x)) % 3 == 2
    left = np.ones(len(x), bool)
    while len(rules) < max_rules and poor[left & ~aside].any():
        tests = _grow(x[left & ~aside], poor[left & ~aside], max_tests)
        px, py = x[left & aside], poor[left & aside]
        while len(tests) > 1 and _worth(px, py, tests[:-1]) >= _worth(px, py, tests):
            tests = tests[:-1]
        covered = left & _holds(x, tests)
        if not tests or covered.sum() < min_rows or poor[covered].mean() < min_precision:
            break
        rules.append(Rule(tests, float(poor[covered].mean())))
        left &= ~covered
    return rules


def rule_number(stats: Column, rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects a text; null if none does."""
    values = rates(stats)
    verdict = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        holds = F.lit(True)
        for t in rule.tests:
            holds = holds & (values[t.rate] >= t.cut if t.above else values[t.rate] < t.cut)
        verdict = F.when(holds, F.lit(number)).otherwise(verdict)
    return verdict


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from at most ``sample_rows`` labelled documents; no labels, no rules."""
    measured = (docs.select("doc_id", "text").join(F.broadcast(sample_labels(labels, sample_rows)), "doc_id")
                .select("doc_id", "quality", let(text_stats(F.col("text")), lambda s: F.array(
                    *[v for v in rates(s).values()])).alias("x")))
    rows = sorted((r["doc_id"], r["quality"], tuple(r["x"])) for r in measured.collect())
    if not rows:
        return []
    return learn_rules(np.array([r[2] for r in rows]), np.array([r[1] == 0 for r in rows]))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics and verdict of every row of ``docs``.

    ``base_failed`` marks texts of under 20 words or with over 30% of their
    words in repeated 8-word windows.  ``kept`` is false for those and for
    texts that a learned rule rejects, whose number is in ``rule``.  A null
    text counts as empty; repeated rows get equal verdicts; other columns are
    ignored.
    """
    rules = fit(docs, labels)
    stats = docs.select("doc_id", text_stats(F.col("text")).alias("s"))
    judged = stats.select("doc_id", "s", rule_number(F.col("s"), rules).alias("rule"))
    failed = ((F.col("s.n_words") < MIN_WORDS)
              | (100 * F.col("s.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("s.n_words")))
    return judged.select(
        "doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule")
