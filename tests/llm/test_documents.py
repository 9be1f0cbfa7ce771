"""Operators on texts, compared with brute-force versions on small rows.

All texts, labels and markup are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from marktide.llm import decontamination, line_dedup, lm_scoring, near_duplicates, quality, toxicity

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, source string, extra string"


def _text(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(size))


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def _near_copies(seed: int) -> list[tuple[int, str | None, str, str]]:
    """Groups of texts with changed words, exact copies, odd texts and one very long one."""
    rng = random.Random(seed)
    texts: list[str | None] = [None, "", "   ", "one", "One", "two words", "two  WORDS", _text(rng, 30_000)]
    for _ in range(12):
        base = _text(rng, rng.randrange(20, 120)).split(" ")
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(0, 7)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i + 1, text, f"s{i % 3}", "x") for i, text in enumerate(texts)]


@pytest.mark.parametrize("block_rows", [256, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(near_duplicates, "WORTHWHILE", 1.0)  # one round of pivots, the rest in blocks
    rows = _near_copies(3)
    sets = {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text or ""))
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), size=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 1])
def test_overlaps_match_a_search_for_every_window(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(5)
    items = [(f"i{i}", _text(rng, size)) for i, size in enumerate((14, 30, 3, 1, 10, 25))]
    items += [("none", None), ("blank", " .,"), ("twin", items[0][1].upper())]
    documents: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, items[0][1]), (3, items[2][1] + ". " + items[1][1])]
    for i in range(4, 30):
        words = _text(rng, rng.randrange(5, 80)).split(" ")
        part = rng.choice(items[:6])[1].split(" ")
        at = rng.randrange(len(words))
        documents.append((i, " ".join(words[:at] + part[rng.randrange(4) :] + words[at:])))

    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows: dict[tuple[str, ...], set[str]] = {}
    for name, text in items:
        words = split.findall(_lower(text or ""))
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(name)
    expected = {}
    for i, text in documents:
        words, hit, names = split.findall(_lower(text or "")), set(), set()
        for window, owners in windows.items():
            for at in range(len(words) - len(window) + 1):
                if tuple(words[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    names |= owners
        expected[i] = (len(words), len(hit), sorted(names))

    frame = spark.createDataFrame(documents, "doc_id long, text string").withColumn("items", F.lit("clash"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = decontamination.find_overlaps(frame, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    cut = {r.doc_id: r.text for r in decontamination.find_overlaps(frame, benchmark, cut=True).collect()}
    for i, text in documents:
        words, hits = expected[i][:2]
        assert cut[i] == text if not hits else len(split.findall(cut[i])) == words - hits


def test_lines_on_many_sites_are_cut(spark):
    rows = [(i, f"Menu\n own text number {i} that is long enough \n\nfooter {i % 2}", f"s{i}", "x") for i in range(12)]
    rows += [(90, None, "s1", "x"), (91, "", "s1", "x"), (92, "Menu", "s1", "x"), (93, "Menu\na long line without a site", None, "x")]
    rows += [rows[0]]
    found = line_dedup.remove_boilerplate(spark.createDataFrame(rows, SCHEMA), min_sites=7).collect()
    texts = {r.doc_id: (r.text, r.lines_removed, r.extra) for r in found}
    assert len(found) == len(rows)
    assert texts[3] == (" own text number 3 that is long enough \n\nfooter 1", 1, "x")
    assert texts[90][0] is None and texts[91][0] == ""
    assert texts[92][:2] == ("", 1)
    assert texts[93][0] == "a long line without a site"


def test_boilerplate_equals_a_count_of_sites_per_line(spark):
    rng = random.Random(8)
    # copies of one text on many sites, and names that clash with the operator's own
    rows = [(i, "\n".join(rng.choices("abcdefgh ", k=4)), f"s{rng.randrange(9)}") for i in range(60)]
    rows += [(100 + i, "copied text\nof two lines", f"s{i % 9}") for i in range(40)]
    sites: dict[str, set] = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    common = {line for line, on in sites.items() if line and len(on) >= 8}
    frame = spark.createDataFrame(rows, "common long, text string, source string").withColumn("key", F.lit(1))
    found = line_dedup.remove_boilerplate(frame, min_sites=8)
    assert found.columns == ["common", "text", "source", "key", "lines_removed"]
    expected = {i: "\n".join(x for x in text.split("\n") if x.strip() not in common) for i, text, _ in rows}
    assert {r["common"]: r["text"] for r in found.collect()} == expected
    kept = line_dedup.remove_boilerplate(frame, min_sites=8, min_left=0.5)
    whole = {i: text if len(expected[i]) * 2 < len(text) else expected[i] for i, text, _ in rows}
    assert {r["common"]: r["text"] for r in kept.collect()} == whole


def _judged(seed: int, bad: str) -> list[tuple[int, str | None, int]]:
    rng = random.Random(seed)
    rows: list[tuple[int, str | None, int]] = []
    for i in range(400):
        label = int(rng.random() < 0.3)
        words = _text(rng, rng.randrange(8, 40)).split(" ")
        if label:
            words.insert(rng.randrange(len(words)), bad + rng.choice(["", "er", "est"]))
        rows.append((i, " ".join(words), label))
    return rows


def test_toxic_words_are_learned_and_found_in_other_texts(spark):
    schema = "doc_id long, text string, toxic int"
    index = toxicity.fit(spark.createDataFrame([*_judged(1, "grumbl"), (900, None, 1)], schema))
    unseen = [*_judged(2, "grumbl"), (900, None, 0), (901, "", 0)]
    frame = spark.createDataFrame(unseen, schema).withColumn("toxicity", F.lit("clash"))
    found = {r.doc_id: r.toxicity for r in toxicity.score(frame, index).collect()}
    assert len(found) == len(unseen)
    right = sum((found[i].score >= 0.5) == bool(label) for i, _, label in unseen)
    assert right >= 0.98 * len(unseen)
    assert all(0 <= x.score <= 1 for x in found.values())


def test_nearest_examples_are_those_of_a_full_search(spark):
    schema = "doc_id long, text string, toxic int"
    rows = [(i, f"{text} {'mumbl' * (i % 3 == 0)}", label) for i, text, label in _judged(3, "grumbl")]
    index = toxicity.fit(spark.createDataFrame(rows, schema), neighbours=5)
    import numpy as np

    matrix = np.zeros((len(index.ids), len(index.terms)))
    for term in range(len(index.terms)):
        part = slice(index.starts[term, 0], index.starts[term, -1])
        matrix[index.examples[part], term] = index.values[part]
    for terms in (np.array([0]), np.arange(len(index.terms))):
        vector = index.vector(terms, np.ones(len(terms)))
        _, cosines = index.nearest(terms, vector)
        assert np.allclose(cosines, np.sort(matrix[:, terms] @ vector)[::-1][: len(cosines)])


def test_scoring_without_examples(spark):
    schema = "doc_id long, text string, toxic int"
    index = toxicity.fit(spark.createDataFrame([], schema))
    assert toxicity.score(spark.createDataFrame([(1, "a b", 0)], schema), index).first().toxicity.score < 0.5


def test_target_like_documents_have_a_lower_difference(spark):
    rng = random.Random(7)
    rows = []
    for i in range(200):
        target = i % 2 == 0
        rows.append((i, " ".join("".join(rng.choice("abcde" if target else "vwxyz") for _ in range(5)) for _ in range(40)), target))
    rows += [(900, None, None), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    found = {r.doc_id: r.lm for r in lm_scoring.score(frame, lm_scoring.fit(frame)).collect()}
    assert all((found[i].difference < 0) == target for i, _, target in rows[:200])
    assert found[900].difference == found[901].difference == 0.0


def _brute_force_losses(rows: list[tuple], text: str) -> list[float]:
    """Mean loss per byte under the target and the background model, from counts in dictionaries."""
    padded = lambda t: b"\0" * lm_scoring.ORDER + (t or "").encode()
    found = []
    for side in (True, False):
        counts: Counter = Counter()
        for _, other, target in rows:
            if bool(target) == side:
                data = padded(other)
                counts.update(data[end - n : end] for end in range(lm_scoring.ORDER, len(data) + 1) for n in range(5))
        data, total = padded(text), 0.0
        for end in range(lm_scoring.ORDER + 1, len(data) + 1):
            chance = 1 / 256
            for n in range(1, lm_scoring.ORDER + 1):
                gram = data[end - n : end]
                chance = (counts[gram] + lm_scoring.BACKOFF * chance) / (counts[gram[:-1]] + lm_scoring.BACKOFF)
            total -= math.log2(chance)
        found.append(total / max(1, len((text or "").encode())))
    return found


@pytest.mark.parametrize("block_bytes", [100, 1 << 20])
def test_language_model_losses_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    texts = [None, "", "a", "aaaa", "the cat", "the cat sat", "Zoë ate 漢字", "the cat", "x\0\0y", "on the mat " * 30]
    rows = [(i, text, [True, False, None][i % 3]) for i, text in enumerate(texts)]
    frame = spark.createDataFrame([*rows, rows[4]], "block long, text string, row boolean")
    found = lm_scoring.score(frame, lm_scoring.fit(frame, target="row")).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert [r.lm.target_loss, r.lm.background_loss] == pytest.approx(_brute_force_losses([*rows, rows[4]], r.text))
        assert r.lm.n_tokens == len((r.text or "").encode())
    assert lm_scoring.score(frame.limit(0), lm_scoring.fit(frame.limit(0), target="row")).count() == 0


def test_quality_of_unlabelled_documents(spark):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        good = rng.random() < 0.6
        text = _text(rng, 40) if good else " ".join(f"{w.upper()}!!" for w in _text(rng, 40).split(" "))
        rows.append((i, text, "s1" if good == (rng.random() < 0.9) else "s2", int(good) if i % 4 == 0 else None, good))
    rows += [(900, None, None, None, False), (901, "", "s1", None, False)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, label int, truth boolean")
    found = quality.score(frame, categories=["source"], numbers=[]).collect()
    assert len(found) == len(rows)
    known = [r for r in found if r.doc_id < 900]
    assert sum((r.quality >= 0.5) == r.truth for r in known) >= 0.98 * len(known)
