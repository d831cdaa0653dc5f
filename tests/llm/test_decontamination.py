import hashlib
import re

import pytest

from routerank.llm import decontamination
from routerank.llm.decontamination import benchmark_passages, mark_passages, without_passages

# Made-up documents and benchmark items; the columns items and spans clash with the results' names.
ITEM = "one two three four five six seven eight nine ten eleven twelve"
DOCS = [
    (1, f"Start. {ITEM.upper()}! End", 1, "x"),
    (2, f"é {ITEM[:-7]} é, then again {ITEM}", 2, "x"),
    (3, "one two three four five six seven eight nine", 3, "x"),  # one word short
    (4, "The short-item, twice: SHORT item", 4, None),
    (5, "", 5, "x"),
    (6, None, 6, "x"),
    (7, "word " * 5000 + ITEM + " word" * 5000, 7, "x"),
    (7, "word " * 5000 + ITEM + " word" * 5000, 7, "x"),
    (None, ITEM, 8, "x"),
    (8, f"three four {ITEM.replace('five', 'fünf')}", 9, "x"),
]
ITEMS = [(10, ITEM), (9, ITEM), (11, "short item"), (12, ""), (13, None), (None, "twice"), (11, "short item")]


def _words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def _expected(text):
    words, hit, items = _words(text), set(), set()
    for item_id, item in ITEMS:
        parts = _words(item)
        for i in range(max(1, len(parts) - 9) if parts else 0):
            window = parts[i : i + 10]
            for at in range(len(words)):
                if words[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    items |= {str(item_id)} - {"None"}
    digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
    return len(words), len(hit), len(items), digest, bool(hit)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string, items int, spans string")


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(ITEMS, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [decontamination.ITEM_BLOCK_BYTES, 40])
def test_marks_equal_brute_force(spark, docs, items, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = [tuple(row) for row in benchmark_passages(spark, str(tmp_path)).collect()]
    expected = [(doc_id, *_expected(text)) for doc_id, text, *_ in DOCS]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_small_shards_find_the_same(docs, items, monkeypatch):
    whole = mark_passages(docs, items).collect()
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 5)
    assert sorted(mark_passages(docs, items).collect(), key=str) == sorted(whole, key=str)


def test_passages_are_cut_out(docs, items):
    rows = without_passages(docs, items).collect()
    assert sorted((row.items, row.spans) for row in rows if row.spans) == [(i, "x") for i in (1, 2, 3, 5, 6, 7, 7, 8, 9)]
    cut = {row.doc_id: row.text for row in rows}
    assert cut[1] == "Start. ! End"
    assert cut[2] == "é  é, then again "
    assert cut[4] == "The "
    assert (cut[3], cut[5], cut[6]) == (DOCS[2][1], "", None)


def test_empty_tables(docs, items):
    assert mark_passages(docs.limit(0), items).count() == 0
    assert {tuple(row.spans) for row in mark_passages(docs, items.limit(0)).collect()} == {()}
