"""Find benchmark passages in training documents, so that they can be cut out.

A passage is ten consecutive words of a benchmark item (a shorter item is one passage). Documents
are indexed where they lie: each task packs the documents it reads into shards, builds an FM-index
of each shard's words and searches it for all passages. Overlapping finds are merged into spans.
Words are runs of letters and digits, without regard to the case of A to Z; every character beyond
ASCII belongs to a word. NULL has no words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.fm_index import FmIndex, spread
from routerank.llm.tables import write_table
from routerank.sources.tables import read_table

PASSAGE_WORDS = 10
SHARD_WORDS = 1 << 20
ITEM_BLOCK_BYTES = 32 << 20
SPAN = "struct<first: bigint, end: bigint, start_char: bigint, end_char: bigint>"
FOUND = f"struct<n_words: bigint, items: array<string>, spans: array<{SPAN}>>"

_WORD_BYTES = bytes(b if chr(b).isdigit() or b >= 0x80 else b | 32 if chr(b).isalpha() else 32 for b in range(256))
_SPANS = pa.list_(pa.struct([(name, pa.int64()) for name in ("first", "end", "start_char", "end_char")]))


def split_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A to Z in lower case."""
    return (text or b"").translate(_WORD_BYTES).split()


class Passages:
    """The distinct passages of benchmark items, as word codes, and the items that hold each."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], length: int):
        self.codes: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item_id, text in items:
            words = [self.codes.setdefault(word, len(self.codes) + 1) for word in split_words(text)]
            for start in range(max(1, len(words) - length + 1) if words else 0):
                holders[tuple(words[start : start + length])].update([item_id] if item_id is not None else [])
        by_length = defaultdict(list)
        for passage in holders:
            by_length[len(passage)].append(passage)
        self.groups = [(np.array(same), [holders[p] for p in same]) for same in by_length.values()]

    def find(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, int, list[set[str]]]]:
        """Starts, length and items of all occurrences, passages of one length at a time."""
        index = FmIndex(symbols)
        for patterns, holders in self.groups:
            known = (patterns <= symbols.max()).all(axis=1).nonzero()[0]
            rows, owner = spread(*index.search(patterns[known]))
            yield index.locate(rows), patterns.shape[1], [holders[i] for i in known[owner]]


def _char_span(text: bytes, words: list[re.Match], first: int, end: int) -> dict[str, int]:
    start, stop = words[first].start(), words[end - 1].end()
    before = len(text[:start].decode())
    return {"first": first, "end": end, "start_char": before, "end_char": before + len(text[start:stop].decode())}


def _mark_shard(passages: Passages, texts: list[bytes | None], coded: list[np.ndarray], earlier: list) -> pa.RecordBatch:
    """``n_words, items, spans`` of each document of a shard, with what was found before."""
    sizes = np.array([len(words) for words in coded])
    starts = np.cumsum(sizes + 1) - sizes  # a separator stands before each document
    gap = np.zeros(1, np.int64)
    symbols = np.concatenate([part for words in coded for part in (gap, words)] + [gap])
    change = np.zeros(len(symbols) + 1, np.int64)
    items = [set(row["items"]) for row in earlier]
    for start, row in zip(starts, earlier):
        for span in row["spans"]:
            change[start + span["first"]] += 1
            change[start + span["end"]] -= 1
    if symbols.any():
        for found, length, holders in passages.find(symbols):
            np.add.at(change, found, 1)
            np.add.at(change, found + length, -1)
            for document, names in zip((np.searchsorted(starts, found, "right") - 1).tolist(), holders):
                items[document] |= names
    hit = np.cumsum(change) > 0
    edges = np.flatnonzero(np.diff(hit, prepend=False)).reshape(-1, 2)
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    owners = np.searchsorted(starts, edges[:, 0], "right") - 1
    words, matched = [], -1
    for document, (first, end) in zip(owners.tolist(), (edges - starts[owners, None]).tolist()):
        if document != matched:
            words, matched = list(re.finditer(rb"[^ ]+", texts[document].translate(_WORD_BYTES))), document
        spans[document].append(_char_span(texts[document], words, first, end))
    return pa.record_batch(
        [pa.array(sizes, pa.int64()), pa.array(map(sorted, items), pa.list_(pa.string())), pa.array(spans, _SPANS)],
        ["n_words", "items", "spans"],
    )


def _search(docs: DataFrame, items: list, length: int, keep: list[str]) -> DataFrame:
    """Add or extend the found columns of ``docs`` by the passages of ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(Passages(items, length))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = shared.value
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            earlier = [row or {"items": [], "spans": []} for row in batch["_found"].to_pylist()]
            coded, start, held = [], 0, 0
            for end, text in enumerate(texts, 1):
                words = split_words(text)
                coded.append(np.fromiter(map(passages.codes.get, words, repeat(0)), np.int64, len(words)))
                held += len(words)
                if held >= SHARD_WORDS or end == len(texts):
                    marked = _mark_shard(passages, texts[start:end], coded, earlier[start:end])
                    same = batch.slice(start, end - start)
                    found = pa.StructArray.from_arrays(marked.columns, marked.schema.names)
                    yield pa.record_batch([same[c] for c in keep] + [found], [*keep, "_found"])
                    coded, start, held = [], end, 0

    kept = docs.select(*keep, "_found").schema
    return docs.mapInArrow(run, kept)


def _marked(docs: DataFrame, items: DataFrame, length: int, keep: list[str]) -> DataFrame:
    """Columns ``keep`` of ``docs``, and what was found as the struct ``_found``."""
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    held = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-held // ITEM_BLOCK_BYTES) or 1
    needed = list(dict.fromkeys([*keep, "text"]))
    found = docs.select(*needed, F.lit(None).cast(FOUND).alias("_found"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        last = block == blocks - 1
        found = _search(found, [tuple(row) for row in part.collect()], length, keep if last else needed)
        found = found if last else write_table(found, "marked")
    return found


def mark_passages(
    docs: DataFrame, items: DataFrame, length: int = PASSAGE_WORDS, keep: list[str] | None = None
) -> DataFrame:
    """Documents with ``n_words``, the ``items`` whose passages they hold, and the merged ``spans``.

    ``docs`` has ``text`` and ``items`` has ``item_id, text``. ``keep`` names the columns of ``docs`` to
    return (all by default); columns named like new ones are replaced. A span has its first word and
    the word after its last, and the same in characters. An item without an id marks text but isn't
    listed. Every row of ``docs`` comes back once, also NULL and repeated ones.

    Benchmark items go to every task. Where they exceed ``ITEM_BLOCK_BYTES`` they are searched in
    blocks of about that size, one after the other, and the marked documents are written in between.
    """
    new = {"n_words", "items", "spans"}
    keep = [c for c in (docs.columns if keep is None else keep) if c not in new]
    return _marked(docs, items, length, keep).select(*keep, "_found.*")


def without_passages(docs: DataFrame, items: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """The same documents with all benchmark passages cut out of ``text``."""
    cut = F.aggregate(
        F.reverse("_found.spans"),
        F.col("text"),
        lambda text, span: F.concat(
            text.substr(F.lit(1), span["start_char"].cast("int")),
            text.substr((span["end_char"] + 1).cast("int"), F.length(text)),
        ),
    )
    return _marked(docs, items, length, docs.columns).withColumn("text", cut).drop("_found")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it is from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = mark_passages(docs, read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
