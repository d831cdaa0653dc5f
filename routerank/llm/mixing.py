"""Mix sources to target weights by repeating or thinning their documents.

A source's rate is its target share of words divided by its own words. Each document is emitted
``floor(rate)`` times, plus once more if its hash-seeded draw falls below the rate's fraction. That
limit is then moved to where the words drawn come closest to the target, which matters for sources
with few documents.
Everything is DataFrame expressions: words are summed per source before the shuffle, so a source
with a third of the corpus is no heavier than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routerank.llm.tables import place_in_order, write_table
from routerank.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CYCLE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
DRAW_BITS = 16
DRAWS = 1 << DRAW_BITS


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; NULL text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def cycle_weights(source_sizes: DataFrame, weights: Sequence[int] = CYCLE_WEIGHTS) -> DataFrame:
    """Weigh sources by their place in code-point order, NULL last: the weights repeat in turn."""
    placed = place_in_order(source_sizes, [F.col("source").asc_nulls_last()], "_place")
    cycle = F.array(*[F.lit(w) for w in weights])
    turn = (F.col("_place") % len(weights)).cast("int")
    return placed.withColumn("weight", F.get(cycle, turn)).drop("_place")


def share_targets(weighted: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add each source's ``target`` words, given ``source_size`` and a positive ``weight``.

    The targets share all words of the corpus by weight. None exceeds ``max_repeats`` times its
    source's size: the excess goes to the other sources by weight, again and again until no target
    is above. Each pass is one aggregate over the sources and only moves the common level (words
    per unit of weight) up, so it ends after at most one pass per source, and usually after a few.
    Without any words all targets are 0.
    """
    sources = write_table(weighted, "sources")
    ceiling = F.col("source_size") * float(max_repeats)
    level = 0.0
    while True:
        capped = ceiling <= F.col("weight") * F.lit(level)
        total, taken, weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, ceiling).otherwise(0.0)),
            F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))),
        ).first()
        raised = (total - taken) / weight if weight else level
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(ceiling, F.col("weight") * F.lit(level)))


def _draw(seed: int) -> Column:
    """A document's hash-seeded draw, a whole number below ``DRAWS``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source"), 64 - DRAW_BITS)


def source_targets(
    sized: DataFrame, weights: Sequence[int] = CYCLE_WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0
) -> DataFrame:
    """Per source of documents with ``doc_id, source, size``: its words, target and draw limit.

    Words are summed per source and draw, so the limits need no second look at the documents. A
    source has at most as many different draws as ``DRAWS``, however many documents it holds.
    """
    drawn = sized.groupBy("source", _draw(seed).alias("draw")).agg(F.sum("size").alias("words"))
    drawn = write_table(drawn, "draws")
    sizes = drawn.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = write_table(share_targets(cycle_weights(sizes, weights), max_repeats), "targets")
    once = F.floor(F.col("target") / F.col("source_size"))
    left = F.when(F.col("source_size") > 0, F.col("target") - once * F.col("source_size")).otherwise(0.0)
    per_source = targets.select(F.col("source").alias("_source"), left.alias("left"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("draw"))
    missed = F.abs(F.col("upto") - F.col("left"))
    limits = (
        drawn.withColumn("upto", upto)
        .join(per_source, F.col("source").eqNullSafe(F.col("_source")))
        .where(missed < F.col("left"))
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min(F.struct(missed.alias("missed"), "draw"))["draw"].alias("_limit"))
    )
    limited = targets.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", "target", F.coalesce("_limit", F.lit(-1)).alias("draw_limit")
    )
    # Written, so that Spark knows how small it is and needn't shuffle the documents to join it.
    return write_table(limited, "limits")


def with_copies(sized: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to documents with ``doc_id, source``.

    The draw depends on ``doc_id``, ``source`` and ``seed`` alone, so reruns take the same
    documents, and rows that repeat a document share its fate. NULL is a source like any other.
    """
    per_source = targets.withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        sized.join(per_source, sized["source"].eqNullSafe(per_source["_source"]), "left")
        .withColumn("copies", F.floor(rate) + (_draw(seed) <= F.col("draw_limit")).cast("long"))
        .drop("_source", "draw_limit")
    )


def mix_documents(
    docs: DataFrame,
    weights: Sequence[int] = CYCLE_WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: every document as often as its source's rate asks, columns unchanged.

    Documents without words are kept once: they weigh nothing in any mix.
    """
    size = word_count(F.col("text"))
    targets = source_targets(docs.select("doc_id", "source", size.alias("size")), weights, max_repeats, seed)
    packed = docs.select("doc_id", "source", size.alias("size"), F.struct("*").alias("row"))
    copies = F.when(F.col("size") == 0, F.lit(1)).otherwise(F.col("copies")).cast("int")
    return (
        with_copies(packed, targets, seed)
        .select("row", F.explode(F.array_repeat(F.lit(1), copies)))
        .select("row.*")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document of ``documents``.

    One row per document: its words (``size``), its source's words and target, and ``taken``, the
    document's words times its copies in the mix.
    """
    docs = read_table(spark, tables_dir, "documents")
    sized = write_table(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes"
    )
    mixed = with_copies(sized, source_targets(sized))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )
