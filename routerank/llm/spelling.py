"""Group spelling variants: which words differ by one character, and which form is the usual one.

If one character is inserted, deleted or replaced, the first or the last half of the word stays as it
is. Words that share a half therefore meet in one group, where an FM-index over the delimited words
matches that half exactly and goes on through the other half with one error. The search runs
backwards from the word's end; for shared first halves all words are reversed.
"""

from __future__ import annotations

import math
import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.fm_index import FmIndex, spread
from routerank.llm.tables import write_table
from routerank.sources.tables import read_table

MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE = 5
SLIP_ONE_IN = 199
GROUP_WORDS = 20_000
_NEAR = "word string, n_near long, form string, form_n long"


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: words of Latin letters, A to Z in lower case, that occur ``min_count`` times or more.

    One word in 199, picked by a checksum of document and word, loses a character first, so that the
    variants hold slips whose right form is known. NULL text has no words; rows without a ``doc_id``
    count without slips.
    """
    # A shorter run can't reach the length by losing a character.
    letters = f"[A-Za-zÀ-ÿ]{{{min_length},}}"
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(letters), F.lit(0))).alias("run"))
    run = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    check = F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), "run").cast("binary"))
    runs = runs.withColumn("run", run).withColumn("check", check)
    at = (F.col("check") % F.length("run")).cast("int")
    slip = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    word = F.when(F.col("check") % SLIP_ONE_IN == 0, slip).otherwise(F.col("run"))
    counts = runs.select(word.alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where((F.col("n") >= min_count) & (F.length("word") >= min_length))


def _one_error(index: FmIndex, queries: np.ndarray, lengths: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and the start of an indexed word that is one edit away.

    ``queries`` holds one word a line, aligned right; its last ``exact`` symbols must match.
    """
    width = queries.shape[1]
    query = np.arange(len(queries))
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), index.starts[1])
    open_query, open_left = np.empty(0, np.int64), np.empty(0, np.int64)
    open_low, open_high = open_query, open_left
    found = []
    for step in range(width + 1):
        left = lengths[query] - step  # symbols still to match where no error was made
        keep = (left >= 0) & (low < high)
        query, left, low, high = query[keep], left[keep], low[keep], high[keep]
        new = [(open_query, open_left, open_low, open_high)]
        if step >= exact:
            more = np.flatnonzero(left > 0)
            new.append((query[more], left[more] - 1, low[more], high[more]))  # the other word lacks this symbol
            # What can stand here instead is the same for all queries with one interval.
            spans, which = np.unique(low * (index.size + 1) + high, return_inverse=True)
            span_low, span_high = np.divmod(spans, index.size + 1)
            rows, owner = spread(span_low, span_high)
            child = np.unique(owner * (index.top + 1) + index.before(rows)[0])
            owner, symbol = np.divmod(child, index.top + 1)
            owner, symbol = owner[symbol > 0], symbol[symbol > 0]
            child_low, child_high = index.extend(symbol, span_low[owner], span_high[owner])
            first = np.searchsorted(owner, np.arange(len(spans) + 1))
            pick, state = spread(first[which], first[which + 1])
            new.append((query[state], left[state], child_low[pick], child_high[pick]))  # it has one more
            other = (left[state] > 0) & (symbol[pick] != queries[query[state], width - 1 - step])
            pick, state = pick[other], state[other]
            new.append((query[state], left[state] - 1, child_low[pick], child_high[pick]))  # it has another
        open_query, open_left, open_low, open_high = (np.concatenate(part) for part in zip(*new))
        done = open_left == 0
        rows, owner = spread(open_low[done], open_high[done])
        whole = index.before(rows)[0] == 0
        found.append((open_query[done][owner[whole]], rows[whole]))
        open_query, open_left, open_low, open_high = (
            part[~done] for part in (open_query, open_left, open_low, open_high)
        )
        # Before the next step, states with their error behind them match one more symbol.
        at = width - lengths[open_query] + open_left - 1
        open_low, open_high = index.extend(queries[open_query, at], open_low, open_high)
        keep = open_low < open_high
        open_query, open_left = open_query[keep], open_left[keep] - 1
        open_low, open_high = open_low[keep], open_high[keep]
        more = np.flatnonzero(left > 0)
        query, low, high = query[more], low[more], high[more]
        low, high = index.extend(queries[query, width - 1 - step], low, high)
    query, rows = (np.concatenate(part) for part in zip(*found))
    return query, index.locate(rows)


def near_in_group(words: pd.DataFrame, shorter: int, last: bool) -> pd.DataFrame:
    """Near words of a group whose shorter partner has ``shorter`` characters; see ``near_words``."""
    half = shorter // 2
    turned = words["word"] if last else words["word"].str[::-1]
    lengths = turned.str.len().to_numpy()
    letters = np.frombuffer("".join(turned).encode("utf-32-le"), np.uint32)
    codes = np.unique(letters, return_inverse=True)[1] + 1
    queries = np.zeros((len(words), lengths.max()), np.int64)
    queries[np.arange(queries.shape[1]) >= queries.shape[1] - lengths[:, None]] = codes
    held = np.flatnonzero(words["held"].to_numpy())
    framed = np.concatenate([np.zeros((len(held), 1), np.int64), queries[held]], axis=1)
    used = np.arange(framed.shape[1]) >= framed.shape[1] - lengths[held, None]
    used[:, 0] = True
    symbols = np.append(framed[used], 0)
    query, start = _one_error(FmIndex(symbols), queries, lengths, half)
    near = held[np.searchsorted(np.flatnonzero(symbols == 0), start, "left") - 1]
    query, near = np.divmod(np.unique(query * len(words) + near), len(words))
    keep = np.minimum(lengths[query], lengths[near]) == shorter
    if last:  # partners that share both halves meet in the group of the first half
        front = pd.factorize(words["word"].str[:half])[0]
        keep &= front[query] != front[near]
    names, counts = words["word"].to_numpy(), words["n"].to_numpy()
    pairs = pd.DataFrame({"word": names[query[keep]], "form": names[near[keep]], "form_n": counts[near[keep]]})
    pairs["n_near"] = pairs.groupby("word")["form"].transform("size")
    return pairs.sort_values(["form_n", "form"], ascending=[False, True]).drop_duplicates("word")


def near_words(vocabulary: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """``word, n_near, form, form_n``: how many words are near each word, and the most frequent one.

    ``vocabulary`` has distinct words of four characters or more, with ``n``. Two words are near if they
    differ by exactly one inserted, deleted or replaced character. Of equally frequent words the
    smallest by code point counts. Words without near words are left out. Where more than
    ``group_words`` words share a half, they are indexed in several groups, and each is asked about
    all words of that half.
    """
    length = F.length("word")
    roles = F.explode(F.array(*(
        F.struct((length - less).alias("shorter"), F.lit(last).alias("last")) for less in (0, 1) for last in (False, True)
    )))
    half = F.floor(F.col("shorter") / 2).cast("int")
    shared = F.when(F.col("last"), F.expr("right(word, int(shorter / 2))")).otherwise(F.substring("word", F.lit(1), half))
    rows = vocabulary.select("word", "n", roles.alias("role")).select("word", "n", "role.*").withColumn("half", shared)
    sizes = rows.groupBy("shorter", "last", "half").agg(F.count("*").alias("size"))
    # Small halves share a group; a large one is dealt over as many as it needs.
    total = write_table(sizes, "halves")
    buckets = -(-(total.agg(F.sum("size")).first()[0] or 0) // group_words) or 1
    large = total.where(F.col("size") > group_words).withColumn("parts", F.ceil(F.col("size") / group_words).cast("int"))
    rows = rows.join(large.drop("size"), ["shorter", "last", "half"], "left").fillna(1, ["parts"])
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("held", F.pmod(F.xxhash64("word"), "parts") == F.col("part"))
    bucket = F.pmod(F.xxhash64("half"), F.lit(buckets))
    rows = rows.withColumn("bucket", F.when(F.col("parts") == 1, bucket).otherwise(F.xxhash64("half")))

    def run(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
        return near_in_group(words, int(key[0]), bool(key[1]))

    found = rows.groupBy("shorter", "last", "bucket", "part").applyInPandas(run, _NEAR)
    first = F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("first")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first)
    return best.select("word", "n_near", "first.form", "first.form_n")


def group_variants(vocabulary: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``vocabulary`` (``word, n``).

    A word's form is its most frequent near word, if that is ``dominance`` times as frequent or more.
    The root is where forms lead in the end, or the word itself.
    """
    is_form = F.col("form_n") >= dominance * F.col("n")
    words = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    words = write_table(words, "variants")
    roots = words.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Counts grow by the factor of dominance along a chain, which bounds its length.
    most = words.agg(F.max("n")).first()[0] or 1
    for _ in range(math.ceil(math.log2(1 + math.log(most, dominance)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
        roots = write_table(roots, "roots")
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return group_variants(write_table(count_words(read_table(spark, tables_dir, "documents")), "words"))
