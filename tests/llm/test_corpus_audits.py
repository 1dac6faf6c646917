"""Source divergence, phrases and credentials against brute force.  All texts and credentials are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from logloom.llm import credentials, divergence, phrases
from logloom.llm.labelled_credentials import ORDINARY, labelled_credentials

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Documents in three languages with few words, so that phrases repeat, and odd rows."""
    rng = random.Random(3)
    words = ["The", "the", "é", "of", "ÉTÉ", "a", "x1y", "don't", "漢字", "b-c", "zu"]
    marks = [" ", " ", " ", " ", "  ", "\t ", ", ", ". ", "\n", "\r\n", " "]
    passage = " ".join(rng.choices(words, k=60))
    out = []
    for i in range(90):
        text = "".join(w + rng.choice(marks) for w in rng.choices(words, weights=range(11, 0, -1), k=rng.choice([2, 40, 300])))
        out.append((text + passage * (i % 5 == 0), ["en", "de", None][i % 3], [None, "", "s1", "s2", "Ü"][i % 5]))
    return out + [(None, "en", "s9"), ("", "fr", "s1"), (" \t\n", None, None), ("...", "fr", "s2"), out[0], out[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n long, term string").repartition(4)


def test_source_divergence(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "MAX_STRIPES", 7)
    held, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        terms = [t.translate(LOWER) for t in LETTERS.findall(text or "")]
        held[lang or ""].update(set(terms))
        uses[lang or ""][source or ""].update(terms)
    want = set()
    for lang, sources in uses.items():
        kept = [t for t, n in held[lang].items() if n >= 5]
        total = {s: sum(c[t] for t in kept) for s, c in sources.items()}
        share = lambda n, of: 1 + 10 ** 9 * (n + 5) // (of + 5 * len(kept))
        own = {s: {t: share(c[t], total[s]) for t in kept} for s, c in sources.items()}
        usual = {t: share(sum(c[t] for c in sources.values()), sum(total.values())) for t in kept}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(usual[t] - own[s][t], t.encode()) for t in kept if sources[s][t] and own[s][t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:3])):
                want |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    assert {tuple(r) for r in divergence.source_divergence(docs, 5, 3).collect()} == want
    assert {r[2] for r in want} == {"pair", "term"} and divergence.source_divergence(docs.limit(0)).count() == 0


def test_shares_of_huge_counts():
    import numpy as np

    counts, totals = np.array([[5, 10 ** 14, 3 * 10 ** 15]]), np.array([[7, 10 ** 15 + 7, 8 * 10 ** 15 + 1]])
    assert divergence.shares(counts, totals).tolist() == [
        [1 + 10 ** 9 * c // t for c, t in zip(counts[0].tolist(), totals[0].tolist())]]


@pytest.mark.parametrize("chunk_words", [1, 8])
def test_collocations(docs, rows, monkeypatch, chunk_words):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "MAX_CHUNKS", 10)
    found, total = defaultdict(Counter), Counter()
    for text, lang, _ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                found[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    want = set()
    for lang, counts in found.items():
        frequent = {p: n for p, n in counts.items() if n >= 12}
        inner = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and n >= counts[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in inner:
                score, k = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        want |= {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:40])}
    assert {tuple(r) for r in phrases.collocations(docs, 12, 40).collect()} == want
    assert max(len(r[2].split(" ")) for r in want) > 2 and phrases.collocations(docs.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    """A phrase found 10**14 times: the products have 32 digits."""
    huge = spark.createDataFrame([("en", "a b", 2, 10 ** 14), ("en", "c", 1, 7 * 10 ** 14)], "lang string, chunk string, own int, n long")
    monkeypatch.setattr(phrases, "chunk_dictionary", lambda docs: huge)
    got = phrases.collocations(spark.createDataFrame([], "lang string, text string")).first()
    assert (got["phrase"], got["a"], got["n"], got["score"]) == ("a b", 10 ** 14, 9 * 10 ** 14, 9000)


@pytest.fixture(scope="module")
def formats():
    return credentials.learn_formats(labelled_credentials())


def test_unseen_credentials_are_told_from_ordinary_strings(formats):
    held_out = labelled_credentials(40, seed=99)
    secret = [credentials.format_of(formats, value) == label for label, value in held_out if label != ORDINARY]
    plain = [credentials.format_of(formats, value) is None for label, value in held_out if label == ORDINARY]
    assert sum(secret) >= 0.95 * len(secret) and sum(plain) >= 0.98 * len(plain)


@pytest.mark.parametrize("value", [
    "internationalization", "Donaudampfschifffahrtsgesellschaft", "src/main/java/org/apache/spark/sql/DataFrame.java",
    "application/x-www-form-urlencoded", "XMLHttpRequestEventTarget", "/usr/lib/x86_64-linux-gnu/libc.so.6",
    "mail7.example.com", "2024-01-02T10-11-12", "+49-170-12345678-99", "a" * 3000])
def test_common_strings_are_no_credentials(formats, value):
    assert credentials.format_of(formats, value) is None


def test_spans(spark, formats):
    key = "ghp_" + "aB3dE6gH9jK2" * 3
    texts = [None, "", "no secrets here", f"é漢 Password: hunter22. key {key}, end", "token=short", f"PASSWD='{key}'",
             "token: api_key: abcdefgh1", "AKIA" + "Q7" * 6 + " AKIA123 " + "0f" * 16, "ſecret: longenough1", f"{'0f' * 20} " * 500]
    docs = spark.createDataFrame([((1 << 60) + i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["doc_id"]: [(s["kind"], texts[(r["doc_id"] or 0) % (1 << 60)][s["start"]:s["end"]]) for s in r["spans"]]
           for r in credentials.find_credentials(docs, formats).collect()}
    assert got == {(1 << 60) + i if i else None: spans for i, spans in enumerate([
        [], [], [], [("assign", "Password: hunter22."), ("github", key)], [], [("assign", f"PASSWD='{key}")], [],
        [("access", "AKIA" + "Q7" * 6), ("hex", "0f" * 16)], [], [("hex", "0f" * 20)] * 500])}


def test_learning_needs_ordinary_strings():
    with pytest.raises(ValueError, match="ordinary"):
        credentials.learn_formats([("github", "ghp_x")])


def test_digest_of_fixed_spans(spark, tmp_path):
    from logloom.llm.queries import secret_spans

    spark.createDataFrame([(1, "secret = 0123456789abcdef0123456789abcdef"), (2, None)], "doc_id long, text string"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r["doc_id"]: r for r in secret_spans(spark, str(tmp_path)).collect()}
    assert got[1]["spans"] == "assign:0:41,hex:9:41" and (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 0, 1)
    assert got[1]["base_sha256"] == hashlib.sha256(b"assign:0:41,hex:9:41").hexdigest()
    assert got[2]["spans"] == "" and got[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
