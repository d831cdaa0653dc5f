"""Document fingerprints and shared passages from closed syncmers.

A k-mer of characters is kept if the smallest hash among its inner s-mers lies at its first or last
place. That depends on the k-mer alone, so a passage keeps the same anchors wherever it moves.
A fingerprint is all anchor hashes of the text. With their places, anchors show which passages two
texts share, and where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routerank.sources.tables import read_table

KMER = 10
SMER = 5
ROWS_PER_BLOCK = 2000
_CHARACTERS_AT_ONCE = 1 << 20
_ROWS_AT_ONCE = 1 << 18
_MULTIPLIERS = (np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread close values over the whole 64-bit range."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _window_hashes(characters: np.ndarray, width: int) -> np.ndarray:
    """A hash of every stretch of ``width`` characters."""
    places = len(characters) - width + 1
    sums = np.zeros(places, np.uint64)
    for i in range(width):
        sums += characters[i : i + places] * _MULTIPLIERS[i]
    return _mixed(sums)


def syncmers(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of a text's closed syncmers, in order.

    A text shorter than a k-mer is one anchor; the empty text has none.
    """
    characters = _mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64))
    if len(characters) < KMER:
        whole = np.zeros(min(len(characters), 1), np.int64)
        return whole, _window_hashes(characters, len(characters)) if len(characters) else whole.astype(np.uint64)
    places, hashes = [], []
    inner = KMER - SMER
    for at in range(0, len(characters) - KMER + 1, _CHARACTERS_AT_ONCE):
        part = characters[at : at + _CHARACTERS_AT_ONCE + KMER - 1]
        small = _window_hashes(part, SMER)
        count = len(small) - inner
        lowest = small[:count]
        for i in range(1, inner + 1):
            lowest = np.minimum(lowest, small[i : i + count])
        edge = np.flatnonzero((lowest == small[:count]) | (lowest == small[inner:]))
        places.append(edge + at)
        # Its two outer s-mers cover the whole k-mer.
        hashes.append(_mixed(small[edge] * _MULTIPLIERS[0] + small[edge + inner]))
    return np.concatenate(places), np.concatenate(hashes)


def fingerprint(text: str) -> str:
    """All different anchors of a text, 8 hexadecimal digits each, ascending."""
    return np.unique((syncmers(text)[1] >> np.uint64(32)).astype(np.uint32)).astype(">u4").tobytes().hex()


def likeness(a: str, b: str) -> float:
    """The share of common anchors among all anchors of both texts, from 0 to 1.

    Two empty fingerprints are alike.
    """
    one, two = (np.frombuffer(bytes.fromhex(x), ">u4").astype(np.uint32) for x in (a, b))
    if not len(one) or not len(two):
        return float(len(one) == len(two))
    common = len(np.intersect1d(one, two, assume_unique=True))
    return common / (len(one) + len(two) - common)


def anchors(docs: DataFrame) -> DataFrame:
    """``doc_id, place, hash``: every anchor of every document. NULL and empty texts have none."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                places, hashes = syncmers(text or "")
                for at in range(0, len(places), _ROWS_AT_ONCE):
                    some = slice(at, at + _ROWS_AT_ONCE)
                    ids = batch["doc_id"].iloc[np.full(len(places[some]), row)].reset_index(drop=True)
                    yield pd.DataFrame({"doc_id": ids, "place": places[some], "hash": hashes[some].view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(find, f"doc_id {id_type}, place long, hash long")


def shared_passages(found: DataFrame, others: DataFrame) -> DataFrame:
    """``doc_id, other_id, place, other_place, length``: passages that two tables' documents share.

    Both tables hold :func:`anchors`. Common anchors at the same distance from each other in both
    texts, with no gap between their k-mers, are one passage. Characters beyond a passage's outer
    anchors don't count, and a text shorter than a k-mer counts as one k-mer.
    """
    pairs = found.join(others.select(F.col("doc_id").alias("other_id"), F.col("place").alias("other_place"), "hash"), "hash")
    pairs = pairs.withColumn("shift", F.col("other_place") - F.col("place"))
    along = Window.partitionBy("doc_id", "other_id", "shift").orderBy("place")
    gap = F.coalesce(F.col("place") - F.lag("place").over(along) > KMER, F.lit(True))
    return (
        pairs.withColumn("begins", gap.cast("int"))
        .withColumn("passage", F.sum("begins").over(along))
        .groupBy("doc_id", "other_id", "shift", "passage")
        .agg(F.min("place").alias("place"), F.min("other_place").alias("other_place"), F.max("place").alias("last"))
        .select("doc_id", "other_id", "place", "other_place", (F.col("last") - F.col("place") + KMER).alias("length"))
    )


def with_successors(docs: DataFrame) -> DataFrame:
    """``block, doc_id, text, guard``: ordered blocks of documents, each followed by its successor.

    Blocks hold about ``ROWS_PER_BLOCK`` documents in ascending order. A document that starts a
    block also goes, as ``guard``, to the end of the one before; the first one of all goes to the
    end of the last block.
    """
    spark = docs.sparkSession
    ids = docs.select("doc_id").where("doc_id IS NOT NULL")
    blocks = max(1, ids.count() // ROWS_PER_BLOCK)
    shares = [i / blocks for i in range(1, blocks)]
    first, cuts = ids.agg(
        F.min("doc_id"), F.percentile_approx("doc_id", shares or [0.5], 10 * blocks + 10000)
    ).first()
    # The cuts are ids that exist, so no block is empty. NULL ids come first.
    starts = np.unique(np.array([first, *(cuts if shares else [])], np.int64)) if cuts else np.zeros(1, np.int64)
    has_null = docs.where("doc_id IS NULL").limit(1).count() > 0
    shared = spark.sparkContext.broadcast((starts, has_null))

    @F.pandas_udf("array<int>")
    def blocks_of(doc_id: pd.Series) -> pd.Series:
        starts, has_null = shared.value
        missing = doc_id.isna().to_numpy()
        values = doc_id.fillna(0).astype("int64").to_numpy()
        own = np.where(missing, 0, np.maximum(np.searchsorted(starts, values, "right") - 1, 0))
        starting = ~missing & (starts[own] == values)
        before = np.where(own == 0, len(starts) - 1, own - 1)
        if has_null:  # then a NULL id is the first of all, and the smallest id starts no block
            starting &= own > 0
            starting |= missing
            before = np.where(missing, len(starts) - 1, before)
        return pd.Series([[o, -b - 1] if s else [o] for o, b, s in zip(own.tolist(), before.tolist(), starting)])

    dealt = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(blocks_of("doc_id")).alias("_to")
    )
    guard = F.col("_to") < 0
    return (
        dealt.select(F.when(guard, -F.col("_to") - 1).otherwise(F.col("_to")).alias("block"), "doc_id", "text", guard.alias("guard"))
        .repartitionById(len(starts), F.col("block"))
        .sortWithinPartitions("block", "guard", "doc_id", "text")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of the document after half of it has been replaced.

    The last half of the characters gives way to the first as many (or all) of the next document
    in ascending order; the last document is followed by the first. ``near_edited`` and
    ``near_next`` tell how alike the document is to its edited text and to the next document. Rows
    that repeat a ``doc_id`` follow each other by text; a single document is its own successor.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = held = mark = None  # the row that waits for its successor, and its fingerprint
        for batch in batches:
            rows, size = [], 0
            for now, doc_id, text, guard in zip(batch["block"], batch["doc_id"], batch["text"], batch["guard"]):
                found = fingerprint(text)
                if held is not None and now == block:
                    old_id, old = held
                    half = len(old) // 2
                    edited = old[: len(old) - half] + text[:half]
                    after = fingerprint(edited)
                    rows.append(
                        (
                            old_id, len(old), hashlib.sha256(edited.encode()).hexdigest(), mark, after,
                            likeness(mark, after), likeness(mark, found),
                        )
                    )
                    size += len(mark) + len(after)
                held, block, mark = None if guard else (doc_id, text), now, found
                if size > _CHARACTERS_AT_ONCE * 8:  # fingerprints are longer than their texts
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return with_successors(docs).mapInPandas(
        compare,
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document of ``documents``, before and after an edit."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
