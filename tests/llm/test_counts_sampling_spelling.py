"""Token counts, importance resampling and spelling variants against plain versions, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marktide.llm import importance, queries, spelling, token_counts

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


# --- token counts ---------------------------------------------------------------

# contractions, runs of blanks, several scripts, special strings, long runs
ODD_TEXTS = [
    "it's we're I'll '' ' 's !'s a's", "'s's're'r", "a  b\n\n c \t\td   ", "  ", "\n", " 's", "'", "l'll", "a'l",
    "x　y  z 日本語テキスト  한국어 😀😀", "<|endoftext|>a<|endoftext|><|endoftext|> b", "<|endoftext", "",
    None, "1234567 12,3", "=====" * 40 + " " * 200 + "a", "ab" * 30_000, " " * 5_000, "é\x00\x1c\x85 z",
]


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(queries.byte_tokenizer())


def library_counts(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.byte_tokenizer())
    return [len(e.ids) for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_counts_equal_the_library(counter):
    draw = random.Random(3)
    letters = " \n\t'srevlmdtaébcABC12.!?-_<|> 　中😀"
    texts = ODD_TEXTS + ["".join(draw.choice(letters) for _ in range(draw.randrange(80))) for _ in range(3_000)]
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_token_counts_survive_dropped_states(counter, monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_STATES", 50)
    texts = ["internationalisation of the neighbourhoods " * 20, "qwxzj" * 300]
    assert counter.count(pa.array(texts)).tolist() == library_counts(texts)


def test_state_maps_of_chunks_compose(counter, monkeypatch):
    texts = ["can't  stop   \n the 's 123's' ", "", "we'll"] * 7
    whole = counter.count(pa.array(texts)).tolist()
    for size in (1, 2, 7):
        monkeypatch.setattr(token_counts, "CHUNK", size)
        assert counter.count(pa.array(texts)).tolist() == whole


def test_counting_keeps_rows_and_columns(spark):
    texts = spark.createDataFrame(
        [(1, "a b", 9), (1, "a b", 9), (2, None, None), (None, "", 1)], "doc_id int, text string, n_tokens int"
    )
    counted = token_counts.count_tokens(texts, queries.byte_tokenizer())
    assert counted.columns == ["doc_id", "text", "n_tokens"]
    assert sorted(r["n_tokens"] for r in counted.collect()) == [0, 0, 2, 2]
    assert token_counts.count_tokens(texts.limit(0), queries.byte_tokenizer()).count() == 0


def test_document_token_counts(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, "word " * 600])]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.document_token_counts(spark, str(tmp_path)).orderBy("doc_id").collect()
    counts = library_counts([t for _, t in rows])
    expected = [(i, len((t or "").encode()), n, n > 512) for (i, t), n in zip(rows, counts)]
    assert [tuple(r) for r in found] == expected


# --- importance resampling --------------------------------------------------------


def features(text):
    found = WORD.findall((text or "").translate(LETTERS))
    return found, [zlib.crc32(f.encode()) % 10_000 for f in [*found, *map(" ".join, zip(found, found[1:]))]]


def test_buckets_of_odd_texts():
    texts = ["Über-Maß 12a A", None, "", "...", "x" * 5_000 + " " + "Y" * 64 + " " + "z" * 65, "ÀB c"]
    owner, bucket = importance.feature_buckets(pa.array(texts))
    for row, text in enumerate(texts):
        assert sorted(bucket[owner == row].tolist()) == sorted(features(text)[1])


def test_resampling_equals_a_full_sort(spark, tmp_path):
    draw = random.Random(5)
    words = ["alpha", "Beta", "gamma", "delta", "été", "x1", "why", "not"]
    documents = [(i, " ".join(draw.choices(words, k=draw.choice([0, 5, 19, 20, 40])))) for i in range(400)]
    documents += [(400, None), (401, "")]
    target = [("alpha gamma gamma x1",), ("gamma alpha",), (None,)]
    spark.createDataFrame(documents, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(target, "text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    corpus = collections.Counter(b for _, t in documents for b in features(t)[1])
    wanted = collections.Counter(b for (t,) in target for b in features(t)[1])
    s, t = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in range(10_000)]
    expected = {}
    for i, text in documents:
        buckets = features(text)[1]
        weight = sum(gains[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [i, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, text in documents if len(features(text)[0]) >= 20), key=lambda i: (-expected[i][3], i))
    for rank, i in enumerate(able[: len(able) * 25 // 100], 1):
        expected[i][4] = rank
    found = queries.resampled_documents(spark, str(tmp_path)).collect()
    assert sorted(map(list, found)) == sorted(expected.values())


def test_a_bracket_that_misses_is_widened(spark):
    rows = spark.createDataFrame([(i % 7, i) for i in range(1_000)], "score long, doc_id long")
    order = sorted(((i % 7, i) for i in range(1_000)), key=lambda r: (-r[0], r[1]))
    for place in (1, 250, 999, 1_000):
        assert tuple(importance.find_place(rows, place, "score", "doc_id", margin=0.0)) == order[place - 1]


def test_resampling_of_repeats_missing_ids_and_empty_tables(spark):
    text = "one two three " * 10
    rows = [(1, text, "a")] * 4 + [(None, text, "b"), (2, "short", "c")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score string")
    target = spark.createDataFrame([("one",)], "text string")
    found = importance.resample(documents, target, percent=50).collect()
    assert len(found) == 6
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2]
    assert {r["score"] for r in found if r["doc_id"] is None} == {None}
    empty = importance.resample(documents.limit(0), target.limit(0), percent=50)
    assert empty.count() == 0 and "rank" in empty.columns


# --- spelling variants --------------------------------------------------------------


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_forms(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(11)
    made = collections.Counter()
    for _ in range(60):
        word = "".join(draw.choices("abé", k=draw.choice([7, 8, 9, 12])))
        made[word] += draw.choice([2, 30, 400])
        for _ in range(6):
            at = draw.randrange(len(word))
            changed = word[:at] + draw.choice(["", "a", "b" + word[at : at + 1], "ÿ"]) + word[at + 1 :]
            if len(changed) >= 7:
                made[changed] += draw.choice([1, 2, 3, 35])
    # a chain of forms, and words of one repeated letter
    made.update({"chained": 2, "chainedx": 20, "chainedxy": 200, "a" * 7: 2, "a" * 8: 50, "a" * 3_000: 2, "a" * 3_001: 20})
    rows = spark.createDataFrame([(w, n) for w, n in made.items()], "word string, n int")
    occurrences = rows.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    found = spelling.spelling_forms(occurrences.unionByName(spark.createDataFrame([(None,)], "word string")))
    assert {tuple(r) for r in found.collect()} == plain_forms({w: n for w, n in made.items() if n >= 2})


def test_words_are_runs_of_letters(spark):
    texts = [("Straßen-Bahnhof, ÉCOLIERS2 kürzest", 1), (None, 2), ("", 3), ("ABCDEFG", 4), ("abcdef", 5)]
    rows = spark.createDataFrame(texts, "text string, word int").withColumn("id", F.col("word"))
    found = sorted((r["id"], r["word"]) for r in spelling.words(rows).collect())
    assert found == [(1, "bahnhof"), (1, "kürzest"), (1, "straßen"), (1, "Écoliers"), (4, "abcdefg")]


def test_no_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
