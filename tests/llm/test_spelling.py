import random
import re
import zlib
from collections import Counter

import pytest

from routerank.llm import spelling


def _near(a, b):
    short, long = sorted((a, b), key=len)
    if len(long) == len(short):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v for w, v in best.items() if v and counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 15])
def test_variants_equal_brute_force(spark, monkeypatch, group_words):
    """Few letters make many near words; small groups split the common halves."""
    rng = random.Random(group_words)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 9))): 5 ** rng.randint(1, 6) for _ in range(300)}
    monkeypatch.setattr(spelling.near_words, "__defaults__", (group_words,))
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(row) for row in spelling.group_variants(vocabulary).collect()} == _expected(counts)


def test_words_are_counted_with_their_slips(spark):
    # Made-up texts: repeats, missing values, letters beyond A to Z, and a very long run.
    rng = random.Random(5)
    words = ["Receive", "RECIEVE", "naïveté", "ÉCOLES", "short", "x" * 5000, "snake_case_words", "don't", "Straße×÷"]
    rows = [(i, " ".join(rng.choices(words, k=200)), "x") for i in range(60)] + [(60, None, "x"), (61, "", None), (3, "receive", "x")]
    counts = Counter()
    for doc_id, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            if check % 199 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    found = {row.word: row.n for row in spelling.count_words(docs).collect()}
    assert found == {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert len(found) > 5


def test_empty_vocabulary(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.group_variants(spelling.count_words(docs)).count() == 0
