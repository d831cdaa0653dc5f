"""Near-duplicate documents by SimHash, searched with BK-trees.

A document's 64-bit fingerprint takes each bit by majority over its shingles' hashes. Fingerprints
that differ in at most ``MAX_BITS`` bits are linked, and linked groups are components.

Search: cut the 64 bits into ``MAX_BITS + 2`` blocks. Two linked fingerprints agree in at least two
blocks, so they meet in the shard of those two blocks' values. Each shard is a BK-tree: a node's
children are keyed by their distance to it, and a query follows only the edges within the radius.
Trees live where their shard lies. Broadcasting them would need memory that grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.components import connected_components
from routerank.llm.tables import write_table
from routerank.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCK_WIDTHS = (13, 13, 13, 13, 12)
# Larger shards are dealt out: each pair of their parts forms a tree of its own.
SHARD_ROWS = 8192
_SHINGLES_AT_ONCE = 1 << 16
_STEPS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number.

    Words are separated by ASCII white space and lower-cased in A-Z. Repeated shingles count each
    time. Fewer words than a shingle form one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    wide = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - wide], ends[wide:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, len(starts), _SHINGLES_AT_ONCE):
        some = slice(at, at + _SHINGLES_AT_ONCE)
        spans = zip(starts[some].tolist(), ends[some].tolist())
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits``: every document's fingerprint as a signed long."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": bits.view(np.int64)})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {id_type}, bits long")


def _join_sets(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union-find over arrays: afterwards linked items share their smallest item as parent."""
    while True:
        apart = parent[a] != parent[b]
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b]))
        while not np.array_equal(above := parent[parent], parent):
            parent[:] = above


def linked_to(shard: np.ndarray, bits: np.ndarray, radius: int = MAX_BITS) -> np.ndarray:
    """For each row, the first row that it is linked with, directly or through others of its shard.

    ``bits`` holds different fingerprints within a shard. All shards' BK-trees are built and
    searched together, a level at a time.
    """
    rows = len(bits)
    up = np.full(rows, -1)
    edge = np.zeros(rows, np.int64)
    order = np.lexsort((np.arange(rows), shard))
    first = np.concatenate([[True], shard[order][1:] != shard[order][:-1]])
    root_of = np.empty(rows, np.int64)
    root_of[order] = order[first][np.cumsum(first) - 1]
    waiting = np.flatnonzero(root_of != np.arange(rows))
    node = root_of[waiting]
    while len(waiting):  # the first row at a node's edge becomes its child, the rest go below it
        distance = np.bitwise_count(bits[waiting] ^ bits[node]).astype(np.int64)
        place = node * 65 + distance
        order = np.argsort(place, kind="stable")
        waiting, node, distance, place = waiting[order], node[order], distance[order], place[order]
        first = np.concatenate([[True], place[1:] != place[:-1]])
        up[waiting[first]], edge[waiting[first]] = node[first], distance[first]
        node = waiting[first][np.cumsum(first) - 1]
        waiting, node = waiting[~first], node[~first]
    children = np.flatnonzero(up >= 0)
    place = up[children] * 65 + edge[children]
    order = np.argsort(place)
    children, place = children[order], place[order]

    parent = np.arange(rows)
    stack = [(np.arange(rows), root_of)]
    while stack:
        query, node = stack.pop()
        if len(query) > _STEPS_AT_ONCE:
            half = len(query) // 2
            stack += [(query[half:], node[half:]), (query[:half], node[:half])]
            continue
        distance = np.bitwise_count(bits[query] ^ bits[node]).astype(np.int64)
        near = distance <= radius
        _join_sets(parent, query[near], node[near])
        low = np.searchsorted(place, node * 65 + np.maximum(distance - radius, 0))
        high = np.searchsorted(place, node * 65 + np.minimum(distance + radius, 64), "right")
        fan = high - low
        if fan.any():
            within = np.arange(fan.sum()) - np.repeat(np.cumsum(fan) - fan, fan)
            stack.append((np.repeat(query, fan), children[np.repeat(low, fan) + within]))
    return parent


def near_links(bits: DataFrame) -> DataFrame:
    """Pairs of the different fingerprints in column ``bits`` that connect all within reach."""
    ends = np.cumsum(BLOCK_WIDTHS).tolist()
    blocks = [
        F.shiftrightunsigned("bits", 64 - end).bitwiseAND(F.lit((1 << width) - 1))
        for end, width in zip(ends, BLOCK_WIDTHS)
    ]
    shards = [
        (F.lit(i).cast("long") * (1 << 26) + a * (1 << 13) + b).alias("s")
        for i, (a, b) in enumerate(combinations(blocks, 2))
    ]
    members = bits.select("bits", F.explode(F.array(*shards)).alias("shard"))
    sizes = members.groupBy("shard").count().where("count > 1")
    parts = F.ceil(F.col("count") * 2 / SHARD_ROWS).cast("int")
    cells = F.expr(
        "transform(sequence(0, parts - 1), p -> least(p, part) * parts + greatest(p, part))"
    )
    dealt = (
        members.join(sizes, "shard")
        .withColumn("parts", F.when(F.col("count") > SHARD_ROWS, parts).otherwise(1))
        .withColumn("part", F.pmod(F.xxhash64("bits"), "parts").cast("int"))
        .select("shard", "bits", F.explode(cells).alias("cell"))
    )

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            rows = pd.concat([*held, batch], ignore_index=True)
            key = rows["shard"].to_numpy(), rows["cell"].to_numpy()
            last = (key[0] == key[0][-1]) & (key[1] == key[1][-1])
            held = [rows[last]]  # its shard may go on in the next batch
            if not last.all():
                yield links(rows[~last])
        for rows in held:
            yield links(rows)

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        shard = rows.groupby(["shard", "cell"], sort=False).ngroup().to_numpy()
        values = rows["bits"].to_numpy()
        to = linked_to(shard, values.view(np.uint64))
        apart = to != np.arange(len(to))
        return pd.DataFrame({"bits": values[apart], "other": values[to[apart]]})

    return (
        dealt.repartition("shard", "cell")
        .sortWithinPartitions("shard", "cell")
        .mapInPandas(search, "bits long, other long")
    )


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits, component_id``: the smallest ``doc_id`` reachable over near fingerprints.

    Documents without words share fingerprint 0. A NULL ``doc_id`` is never the smallest unless its
    whole component has no other.
    """
    scored = write_table(fingerprints(docs, shingle_words), "fingerprints")
    different = write_table(
        scored.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "different"
    )
    groups = connected_components(near_links(different.select("bits")))
    grouped = different.join(groups.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = write_table(grouped.join(smallest, "component").select("bits", "component_id"), "labels")
    return scored.join(labels, "bits").select("doc_id", "bits", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near duplicates: of each component the row with the smallest ``doc_id``.

    Rows are told apart by a written number, so missing and repeated ids don't matter. A NULL id
    stays only if its component has no other.
    """
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))
    numbered = write_table(numbered, "numbered")
    groups = simhash_components(numbered.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words)
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc.doc_id").isNull().alias("missing"), "doc.doc_id", "row").alias("place")
    first = groups.join(numbered.select("row", order), "row").groupBy("component_id").agg(F.min("place").alias("place"))
    extra = groups.select("row").join(first.select("place.row"), "row", "left_anti")
    return numbered.join(write_table(extra, "near-copies"), "row", "left_anti").select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    return simhash_components(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
