"""Corpus operators against brute-force versions on small made-up texts."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import re
import textwrap
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import (components, decision_list, decontaminate, licences, mixing, near_duplicates, page_text,
                         quality_model, repeated_text, sharding, text_stats, warc, word_sets)
from logloom.llm.labelled_pages import labelled_pages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def invented(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    """Texts with shared passages, edited copies, copies of copies and runs of one word."""
    rng = random.Random(5)
    passage, out = " ".join(invented(rng, 40)), []
    for i in range(70):
        words = invented(rng, rng.choice([3, 30, 120, 300]))
        if i % 3 == 1:
            words[len(words) // 2:1] = [passage]
        if i % 4 == 2:
            words = out[rng.randrange(len(out))].split(" ")
            for _ in range(max(1, len(words) // 60)):
                words[rng.randrange(len(words))] = rng.choice(["Zu", "é", "new\nline"])
        if i % 17 == 5:
            words += ["spam"] * 70
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i * 3, t, f"s{i % 4}") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string").repartition(5)


@pytest.mark.parametrize("crowded", [2, 1000])
def test_repeated_stretches(docs, texts, crowded, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWDED", crowded)
    seen, want = set(), {}
    for i, t in enumerate(texts):
        data = t.encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            gone[s:s + 100] |= data[s:s + 100] in seen
            seen.add(data[s:s + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        want[i * 3] = (int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept)
    got = {r["doc_id"]: (r["n_removed"], r["n_spans"], r["kept_sha256"], bytes(r["kept"]))
           for r in repeated_text.remove_repeats(docs).collect()}
    assert got == want


def test_near_duplicate_groups(docs, texts, monkeypatch):
    monkeypatch.setattr(near_duplicates, "SMALL", 3)
    sets = []
    for t in texts:
        w = WORD.findall(t.lower())
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))})
    group = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates.group_documents(docs).collect()}
    assert got == {i * 3: (len(s), group[i] * 3) for i, s in enumerate(sets)}
    assert len(set(group)) < len(group)


def test_dropping_compares_five_words(spark):
    """Scattered edits leave four-word shingles more alike than five-word ones."""
    words = [f"w{i}" for i in range(400)]
    edited = ["x" if i % 40 == 20 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, " ".join(words))],
                                 "doc_id long, text string")
    alike = lambda n: 100 * (401 - n - 10 * n) / (401 - n + 10 * n)
    assert alike(5) < near_duplicates.MIN_PERCENT <= alike(4)
    assert {r["component_id"] for r in near_duplicates.group_documents(docs).collect()} == {1}
    assert {r["doc_id"] for r in near_duplicates.drop_near_duplicates(docs).collect()} == {1, 2}


def test_blocks_of_a_group_meet(docs, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.group_documents(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 2)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", 200)
    assert {tuple(r) for r in near_duplicates.group_documents(docs).collect()} == whole


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 100), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}


def test_text_statistics(docs, texts):
    got = {r["doc_id"]: r["s"] for r in docs.select("doc_id", text_stats.text_stats(F.col("text")).alias("s")).collect()}
    for i, t in enumerate(texts):
        w = WORD.findall(t)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        covered = {p for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for p in range(k, k + 8)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        s = got[i * 3]
        assert (s["n_words"], s["word_chars"], s["n_repeat_words"], s["n_dup_lines"]) == (
            len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))


def test_rules_and_scores_hold_on_unseen_texts(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = invented(rng, 60)
        if i % 5 == 0:
            words = [w + "$$" for w in words] if i % 2 else [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words), int(i % 5 != 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = quality_model.score_documents(labelled, labelled).join(labelled, "doc_id").where("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in scored) >= 0.98 * len(scored) > 100
    learned = labelled.where("doc_id < 400").select("doc_id", "quality")
    judged = decision_list.judge_documents(labelled, learned).join(labelled, "doc_id").where("doc_id >= 400").collect()
    assert sum(r["kept"] == (r["quality"] == 1) for r in judged) >= 0.98 * len(judged)


def test_benchmark_items_are_found_with_small_edits(spark):
    rng = random.Random(8)
    items = [invented(rng, n) for n in (14, 30, 60)]
    edited = list(items[2])
    edited[59] = "other"
    around = lambda words: " ".join(invented(rng, 50) + words + invented(rng, 50))
    docs = spark.createDataFrame(
        [(0, around(items[0])), (1, around([w.upper() + "," for w in items[1]])), (2, around(edited)),
         (3, around(items[2][:20])), (4, around([]))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.find_items(docs, benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1), (2, 2)}
    assert found[0, 0] == found[1, 1] == 1 and found[2, 2] == 55 / 57


def test_benchmark_items_are_dropped_without_an_id(spark):
    rng = random.Random(9)
    item = " ".join(invented(rng, 30))
    clean = " ".join(invented(rng, 60))
    docs = spark.createDataFrame([(None, f"{clean} {item}"), (None, clean), (1, item), (1, clean), (None, None)],
                                 "doc_id long, text string")
    left = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert Counter(tuple(r) for r in left.collect()) == Counter([(None, clean), (1, clean), (None, None)])


def test_shards_are_even_and_stable(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    sizes = {arc: 100 + arc % 50 for arc in range(sharding.ARCS)}
    before, after = sharding.place_arcs(sizes, 16), sharding.place_arcs(sizes, 17)
    load = [sum(sizes[a] for a, s in before.items() if s == k) for k in range(16)]
    assert max(load) <= 1.001 * min(load) * 1.01
    assert sum(before[a] != after[a] for a in sizes) < 0.45 * len(sizes)


def test_mix_meets_targets(docs):
    assert mixing.targets([100, 100, 10]) == pytest.approx([200, 95, 20])
    rows = mixing.words_taken(docs).collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in mixing.words_taken(docs).collect())
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK
    n = np.full(1000, 777)
    assert sorted(mixing.permute(np.arange(777), n[:777], n[:777])) == list(range(777))


def test_mixed_rows_may_share_an_id(spark):
    """Each row gives its own words, at most twice, and the mix meets its total."""
    texts = [" ".join(f"r{i}w{k}" for k in range(50)) for i in range(40)] + ["same words here"] * 5
    docs = spark.createDataFrame([(None if i % 2 else 7, t, "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string")
    taken = Counter(w for r in mixing.mixed_documents(docs, block=16).collect() for w in r["text"].split())
    assert all(n <= 2 for w, n in taken.items() if w[0] == "r")
    assert abs(sum(taken.values()) - mixing.TOTAL * sum(len(t.split()) for t in texts)) <= 2 * 16


def test_archives_round_trip_and_show_damage():
    payload = "päge ".encode() * 50_000
    digest = hashlib.sha256(payload).hexdigest()
    record = warc.record_bytes(1, "http://x/ y", payload, digest, None, "2000-01-01T00:00:00Z")
    again = warc.record_bytes(2, None, payload, digest, 1, "2000-01-01T00:00:00Z")
    rows = list(warc.read_records(io.BytesIO(record + again)))
    assert rows[0] == (1, "http://x/%20y", "response", len(payload), digest, None, True, payload)
    assert rows[1] == (2, None, "revisit", len(payload), digest, 1, True, None)
    wrong = warc.record_bytes(1, None, payload, "0" * 64, None, "2000-01-01T00:00:00Z")
    assert [r[2:7:4] for r in warc.read_records(io.BytesIO(wrong + record[:-30]))] == [("response", False), ("damaged", False)]


def test_archives_of_crawlers_are_read():
    """A made-up archive with the kinds of records that crawlers write."""
    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:0-1>", *fields, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")
    http, sha1 = "Content-Type: application/http; msgtype=", base64.b32encode(hashlib.sha1(b"<p>x").digest()).decode()
    page = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>x"
    data = (record("warcinfo", b"software: x\r\n", "Content-Type: application/warc-fields")
            + record("request", b"GET / HTTP/1.1\r\nHost: x\r\n\r\n", http + "request")
            + record("response", page, http + "response", f"WARC-Payload-Digest: sha1:{sha1}")
            + record("response", page + b"y", http + "response", f"WARC-Payload-Digest: sha1:{sha1}")
            + record("revisit", b"") + record("metadata", b"a: b"))
    assert [(r[2], r[3], r[6], r[7]) for r in warc.read_records(io.BytesIO(data))] == [
        ("warcinfo", 13, True, b"software: x\r\n"), ("request", 0, True, b""), ("response", 4, True, b"<p>x"),
        ("response", 5, False, b"<p>xy"), ("revisit", None, True, None), ("metadata", 4, True, b"a: b")]


def test_main_text_of_unseen_pages():
    labeller = page_text.fit(labelled_pages())
    right = total = 0
    for page in labelled_pages(150, seed=99):
        blocks = page_text.page_blocks(page)
        right += sum(int(b.main) == label for b, label in zip(blocks, labeller.label(blocks, {})))
        total += len(blocks)
    assert right >= 0.97 * total
    page = "<nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>Some  <b>bold</b>\ntext.<p>More.</article><script>x('</p>')</script>"
    blocks = page_text.page_blocks(page)
    assert [b.text for b in blocks] == ["Home", "A & B", "Some bold text.", "More."]
    assert labeller.label(blocks, {}) == [0, 1, 1, 1]


#: Pages written by hand for this test, in other styles than the training pages; main text is marked.
RIVER = "The river rose again last night and the lower road is closed until further notice."
HAND_WRITTEN = {
    "news": f"""<header><a href=/>Daily</a></header><article data-main=1><h1>River rises</h1><p>{RIVER} {RIVER}</p>
        <p>{RIVER}</p></article><section class=comments><p>I saw it from my window and it was very high.</p>
        <p>Same here, stay safe everyone.</p></section><div class=newsletter><p>Get the best stories every morning.</p></div>
        <div class="cookie-consent"><p>We use cookies to make this site work. By using it you agree.</p></div>
        <footer><p>The Daily is published by a small team.</p><p>All content is protected by law.</p></footer>""",
    "blog": f"""<div id=wrap><div class=site-header><p>Notes from the valley, written by hand.</p></div>
        <div class=post data-main=1><h2>River</h2><p>{RIVER}</p><ul><li>Bring boots</li></ul><p>{RIVER}</p></div>
        <div id=respond><form><p>Your address will not be shown.</p></form></div>
        <div class=page-footer><p>Made with care in the valley since the flood.</p></div></div>""",
    "manual": f"""<nav><a href=/1>Start</a> <a href=/2>Install</a></nav><main data-main=1><h1>Install</h1><p>{RIVER}</p>
        <h2>Steps</h2><ol><li>Unpack the archive.</li><li>Run the program.</li></ol></main>
        <aside><p>Was this page of any help to you? Tell us more about it.</p></aside>""",
}


@pytest.fixture(scope="module")
def trained():
    return page_text.fit(labelled_pages())


@pytest.mark.parametrize("style", [
    "news", "manual", pytest.param("blog", marks=pytest.mark.xfail(
        strict=True, reason="a sentence above the text, in a div named site-header, is taken for main text"))])
def test_main_text_of_hand_written_pages(trained, style):
    blocks = page_text.page_blocks(f"<html><body data-main=0>{HAND_WRITTEN[style]}</body></html>")
    kept = [b.text for b, main in zip(blocks, trained.label(blocks, {})) if main]
    assert kept == [b.text for b in blocks if b.main == "1"]


def test_an_unpaired_quote_leaves_no_markup():
    page = "<main><p class=\"lead>One.</p><p title='x>Two.</p></main>"
    assert [b.text for b in page_text.page_blocks(page)] == ["One.", "Two."]


def test_licences(spark):
    docs = spark.createDataFrame([
        (1, "MIT License\n\nCopyright (c) 2001 Nobody\n\n" + licences.TEXTS["MIT"].replace("\n", "  ")),
        (2, "words\nThis software is distributed under the terms of the MIT Licence\nwords"),
        (3, "a permit to park, and a license to drive")], "doc_id long, text string")
    found = {tuple(r) for r in licences.find_licences(docs).collect()}
    assert found == {(1, "MIT", True, 1), (2, "MIT", False, 1)}  # the first text is a single line, too


def test_entire_texts_in_any_line_width(spark):
    """Each stored text is found as it stands, and with its terms wrapped anew below the heading."""
    names, rows = [], []
    for name, text in licences.licence_texts():
        head, *rest = re.split(r"\n\s*\n", text)
        if name.startswith("GPL"):
            head, rest = head + "\n\n" + rest[0], rest[1:]
        narrow = "\n\n".join([head, *(p if "<year>" in p else textwrap.fill(p, 50, break_long_words=False)
                                      for p in rest)])
        names += [name, name]
        rows += [text, narrow]
    bsd = dict(licences.licence_texts())["BSD-3-Clause"]
    names.append("BSD-3-Clause")
    rows.append("BSD 3-Clause License\n\nCopyright (c) 2001, Nobody\nAll rights reserved.\n\n"
                + bsd.replace("the copyright holder nor", "Nobody Inc. nor").replace("1. ", "* ").replace("2. ", "* "))
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {(r["doc_id"], r["licence"]) for r in licences.find_licences(docs).where("whole_text").collect()}
    assert found == set(enumerate(names))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0"} <= set(names)


def test_notices_as_they_stand_in_files(spark):
    """Made-up files with the usual notices, in comments of several styles."""
    header = textwrap.dedent("""\
        Copyright 2001 Nobody

        {}
        """)
    texts = licences.FILE_HEADERS
    apache = header.format(textwrap.fill(texts["Apache-2.0"], 60)) + "\n    http://www.apache.org/licenses/LICENSE-2.0\n"
    gpl = header.format(textwrap.fill(texts["GPL-3.0"], 70))
    files = {
        "Apache-2.0": "\n".join("# " + line for line in apache.split("\n")) + "\nimport os\n",
        "GPL-3.0": "/*\n" + "\n".join(" * " + line for line in gpl.split("\n")) + "\n */\nint main() {}\n",
        "MIT": "// Copyright (c) 2001 Nobody\n//\n" + "\n".join(
            "// " + line for line in licences.TEXTS["MIT"].split("\n")) + "\npackage main\n",
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;\n",
        "CC-BY-SA-4.0": "A page.\nText is available under the Creative Commons Attribution-ShareAlike 4.0 License\n",
        "CC-BY-4.0": "A page.\nThis work is licensed under a CC BY 4.0 licence, or so they say.\n"}
    docs = spark.createDataFrame(list(files.items()), "doc_id string, text string")
    found = {(r["doc_id"], r["licence"]) for r in licences.find_licences(docs).collect()}
    assert found == {(name, name) for name in files if name != "CC-BY-4.0"}


def test_reserved_rights(spark):
    docs = spark.createDataFrame([
        (1, "words\nAll rights reserved.\nwords"), (2, "words\n© 2001 Nobody. All Rights Reserved\n"),
        (3, "All rights reserved."), (4, "not all rights reserved here are yours")], "doc_id long, text string")
    found = {tuple(r) for r in licences.find_licences(docs).collect()}
    assert found == {(1, "All-rights-reserved", False, 1), (2, "All-rights-reserved", False, 1),
                     (3, "All-rights-reserved", True, 1)}


def test_shingle_sets_ignore_ascii_case_only():
    assert (word_sets.shingle_set("A b\tC d É") == word_sets.shingle_set("a B c D É")).all()
    assert len(np.intersect1d(word_sets.shingle_set("a b c É"), word_sets.shingle_set("a b c é"))) == 0
