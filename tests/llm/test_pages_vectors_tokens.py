"""Page extraction, languages, vector search and encoding on small rows made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marktide.llm import language_id, main_text, pieces, queries, vector_search

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")

PAGE = """<!DOCTYPE html><html lang="en"><head><title>T</title><script>var t="</p>";</script></head><body>
<div class="cookie-notice">We use cookies on this site, please accept them all to go on reading.</div>
<nav><ul><li><a href="/">Home</a></li></ul></nav><article><h1>A &amp; B</h1><p>First   part,
with <b>bold</b> text.<p>Second part.<div class="ad">Buy now</div></article>
<section id="comments"><p>A reader's comment of some length that is not part of the article at all.</p></section>
<footer>&copy; me</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text.main_text(PAGE) == "A & B\nFirst part, with bold text.\nSecond part."


def test_text_between_surge_and_dive_without_an_article_element():
    long = "A sentence that belongs to the text and is long enough to count. " * 3
    lines = ["Home", "About", *[long] * 4, "Terms"]
    page = "<body>" + "".join(f"<div>{line}</div>" for line in lines) + "</body>"
    assert main_text.main_text(page) == "\n".join([long.strip()] * 4)


@pytest.mark.parametrize("html", [None, "", "<", "<p", "<!-- open", "<script>x", "<nav>only a menu</nav>"])
def test_pages_without_text(html):
    assert main_text.main_text(html) in ("", "<")


STORY = "<p>A first paragraph that is long enough to be the text of a story, with a second sentence.</p>" * 2


@pytest.mark.parametrize(
    "part",
    [
        '<div class="entry-header"><h1>Title</h1></div>',
        '<section id="share-prices"><h2>Title</h2></section>',
        "<p title=it's>Title</p>",
        "<p title=\"a > b\">Title</p>",
    ],
)
def test_parts_of_an_article_stay(part):
    for page in (f"<nav>Menu</nav><article>{part}{STORY}</article><footer>End</footer>", f"<article>{STORY}{part}</article>"):
        lines = main_text.main_text(page).split("\n")
        assert len(lines) == 3 and "Title" in (lines[0], lines[2])


def test_all_articles_stay_but_comments_go():
    page = f"<article><h2>One</h2>{STORY}</article><article><h2>Two</h2>{STORY}</article>"
    page += f'<article class="comment">{STORY}</article><div class="share-buttons">Share</div>'
    lines = main_text.main_text(page).split("\n")
    assert len(lines) == 6 and lines[0] == "One" and lines[3] == "Two"


def test_extraction_keeps_all_rows_and_columns(spark):
    rows = [(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "y")]
    found = main_text.extract(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id, r.html is None, r.text[:5]) for r in found) == [(1, False, "A & B"), (1, False, "A & B"), (2, True, "")]


def test_languages_from_text_and_from_the_address_alone(spark):
    rng = random.Random(1)
    letters = {"aa": "abcde", "zz": "vwxyz"}
    text = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(30))
    documents = spark.createDataFrame([(text(lang), lang) for lang in letters for _ in range(20)], "text string, lang string")
    pages = [
        (i, f"http://{lang}{i % 3}.site-{lang}.org/{i}", f'<html lang="{lang}"><p>{text(lang)}</p>', lang)
        for i, lang in enumerate(itertools.islice(itertools.cycle(letters), 60))
    ]
    pages += [(90, "http://zz1.site-zz.org/", None, "zz"), (91, "http://new.site-aa.org/", "", "aa")]
    languages = list(letters)
    frame = spark.createDataFrame([*pages, (92, None, None, None)], "page_id long, url string, html string, truth string")
    found = language_id.identify(frame, language_id.fit(documents, languages), languages).collect()
    assert len(found) == len(pages) + 1
    assert all(r.language == r.truth for r in found if r.truth)


def test_evidence_of_other_pages_only(spark):
    """The fused probabilities equal those computed page by page from all other pages."""
    languages, model = ["aa", "zz"], np.log(np.random.default_rng(3).dirichlet(np.ones(1 << 18), 2)).astype(np.float32)
    pages = [
        ("http://a.x.org/1", "aa", "ab"), ("http://a.x.org/2", "aa", "cd"), ("http://b.x.org/", "zz", "ef"), ("http://c.y.net/", None, "gh"),
        ("http://c.y.net/", None, "gh"), ("http://only.one/", "qq", "ij"), (None, None, "kl"), (None, "aa", ""),
    ]
    rows = [(url, f"<html lang='{code}'>{text}" if code else text, "clash") for url, code, text in pages]
    frame = spark.createDataFrame(rows, "url string, html string, language string")
    found = language_id.identify(frame.withColumn("row", F.monotonically_increasing_id()), model, languages).orderBy("row").collect()
    alone = language_id._text_evidence(frame.select(F.regexp_replace("html", "<[^>]*>", " ").alias("t"), F.monotonically_increasing_id().alias("row")), model, "t")
    evidence = np.array([r.evidence for r in alone.orderBy("row").collect()])
    belief = np.exp(evidence - evidence.max(axis=1, keepdims=True))
    belief /= belief.sum(axis=1, keepdims=True)
    share = (belief.sum(axis=0) + 1) / (belief.sum() + 2)
    hosts = [(url or "").partition("//")[2].partition("/")[0] for url, *_ in pages]
    keys = {"host": hosts, "domain": [".".join(h.split(".")[-2:]) for h in hosts], "suffix": [h.split(".")[-1] for h in hosts], "code": [c or "" for _, c, _ in pages]}

    def others(key, i, wider):
        near = [j for j, k in enumerate(keys[key]) if k and k == keys[key][i] and j != i]
        return (belief[near].sum(axis=0) + language_id.PRIOR_PAGES * wider) / (len(near) + language_id.PRIOR_PAGES)

    for i, r in enumerate(found):
        logs = evidence[i] + np.log(others("host", i, others("domain", i, share)))
        logs += np.log(others("code", i, share) / share) + np.log(others("suffix", i, share) / share)
        expected = np.exp(logs - logs.max()) / np.exp(logs - logs.max()).sum()
        assert r.probabilities == pytest.approx(expected.tolist(), abs=1e-6)
        assert r.language == languages[int(expected.argmax())]


def test_languages_of_an_empty_table(spark):
    model = np.zeros((2, 1 << 18), np.float32)
    assert language_id.identify(spark.createDataFrame([], "url string, html string"), model, ["aa", "zz"]).count() == 0


@pytest.mark.parametrize("shard_rows", [8192, 50])
def test_search_matches_a_full_scan(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(2)
    vectors = rng.integers(-4, 5, (300, 6)).astype(float)
    vectors[50:120] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), rows[3]]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, vector array<double>")
    found: dict[int, list] = {}
    for r in vector_search.top_k(frame, frame.where("vec_id % 20 = 0 or vec_id = 51"), k=7).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == {*range(0, 300, 20), 51}
    for query, best in found.items():
        scores = vectors @ vectors[query]
        order = sorted((i for i in range(300) if i != query), key=lambda i: (-scores[i], i))[:7]
        assert sorted(best) == [(rank, i, scores[i]) for rank, i in enumerate(order, 1)]


def test_odd_vectors_take_no_part(spark, tmp_path):
    rows = [(i, [float(i % 5), -i / 7]) for i in range(45)]
    odd = [(100, None), (120, [math.nan, 3.0]), (140, [math.inf, 3.0]), (160, [None, 3.0]), (180, [1.0, 2.0, 3.0]), (181, [4.0, 1.0, 1.0])]
    frame = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    frame.write.parquet(str(tmp_path / "embeddings.parquet"))
    grid = {i: np.floor(np.array(v, np.float32).astype(float) * 64) for i, v in [*rows, *odd[-2:]]}
    expected = []
    for query in (0, 20, 40, 180):
        others = [i for i in grid if i != query and len(grid[i]) == len(grid[query])]
        best = sorted(others, key=lambda i: (-(grid[i] @ grid[query]), i))[:20]
        expected += [(query, rank, i, int(grid[i] @ grid[query])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, queries.nearest_vectors(spark, str(tmp_path)).collect())) == expected


def test_tied_runners_up_differ():
    found = {text: (256 + i, -float(len(text))) for i, text in enumerate([" ", "a", "b", " a", "ab", "ba", " ab", "bb"])}
    vocabulary = pieces.Vocabulary(found, list(range(256)), -9.0, 3)
    for text in ("abba", "ab ab", "bb", "ababab"):
        every = {tuple(ids) for _, ids in _all_segmentations(f" {text}", vocabulary)}
        ids, score, others = next(iter(pieces.Encoder(vocabulary, 4).encode([text])))
        ways = [tuple(ids.tolist())]
        for other in others:
            changed = ids.tolist()
            for change in sorted(other["changes"], key=lambda x: -x["at"]):
                changed[change["at"] : change["at"] + change["length"]] = change["ids"]
            ways.append(tuple(changed))
        assert len(set(ways)) == len(ways) == min(4, len(every)) and set(ways) <= every


def _small_vocabulary() -> pieces.Vocabulary:
    texts = [" ", "a", "b", " a", "ab", "ba", "aba", " ab", "bb"]
    found = {text: (256 + i, -1.0 - 0.37 * i) for i, text in enumerate(texts)}
    return pieces.Vocabulary(found, list(range(256)), -9.0, 3)


def _all_segmentations(text: str, vocabulary: pieces.Vocabulary):
    if not text:
        yield 0.0, []
    for size in range(1, min(len(text), vocabulary.longest) + 1):
        if text[:size] in vocabulary.pieces:
            i, score = vocabulary.pieces[text[:size]]
            for rest, ids in _all_segmentations(text[size:], vocabulary):
                yield score + rest, [i, *ids]


@pytest.mark.parametrize("text", ["abba", "ab ab", "a", "ababab ba b", "bbbb  aab"])
def test_n_best_segmentations_are_the_best_of_all(text):
    vocabulary = _small_vocabulary()
    expected = sorted((score for score, _ in _all_segmentations(f" {text}", vocabulary)), reverse=True)[:4]
    ids, score, others = next(iter(pieces.Encoder(vocabulary, 4).encode([text])))
    assert [score, *(x["score"] for x in others)] == pytest.approx(expected)
    for other in others:
        changed = ids.tolist()
        for change in sorted(other["changes"], key=lambda x: -x["at"]):
            changed[change["at"] : change["at"] + change["length"]] = change["ids"]
        assert pieces.decode_ids(pa.array([changed], pa.list_(pa.int32())), pieces.spelling(vocabulary)).to_pylist() == [text]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no SentencePiece model")
def test_parts_of_a_large_batch_are_searched_once(monkeypatch):
    encoder, searched = pieces.Encoder(_small_vocabulary(), 2), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda parts: (searched.append(len(parts)), learn(parts)))
    text = " ".join(f"{i:b}".translate({48: "a", 49: "b"}) for i in range(60_000))
    assert len({tuple(ids.tolist()) for _ in range(2) for ids, _, _ in encoder.encode([text])}) == 1
    assert searched == [60_000, 0]


def test_round_trip(spark):
    vocabulary = pieces.load_vocabulary(MODEL)
    texts = [None, "", " ", "  two  spaces ", "line\n\nend\n", "tab\t\x00 öäü 😀 漢字", "x" * 5000, "word " * 30_000, "▁"]
    frame = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    encoded = pieces.encode(frame, vocabulary).select("id", "text", "encoded.ids")
    found = pieces.decode(encoded, vocabulary, into="decoded").collect()
    assert all(r.decoded == (r.text or "") for r in found) and len(found) == len(texts)
