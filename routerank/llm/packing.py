"""Pack documents into as few fixed-size token sequences as possible, by minimum bin slack.

Only a document's length matters for packing, and there are at most as many lengths as tokens in a
sequence. So the corpus is reduced to a count per length, the packing is planned on those counts,
and every piece then looks up its place by its number among the pieces of its length. Tasks number
their pieces while they encode, so pieces are never sorted or shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from routerank.llm.tables import write_table
from routerank.llm.token_codec import piece_encoder, tokenizer_json
from routerank.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
_NUMBER_BITS = 40  # enough to number the pieces of one length


@dataclass(frozen=True)
class Slot:
    """Pieces of one length, numbered from ``first``, that fill the same place in alike sequences."""

    length: int
    first: int
    per_sequence: int
    first_sequence: int
    offset: int


def fullest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best; a length can be used ``counts`` times.

    Bit s of the dynamic programme's integer is set if some pieces have s tokens together. Longer
    pieces are tried first and the search ends at a full fit, which saves short pieces for later.
    """
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left:
            times = min(times, left)
            steps.append((sums, length, times))
            sums |= (sums << (length * times)) & within
            left, times = left - times, times * 2
        if sums >> room & 1:
            break
    target, chosen = sums.bit_length() - 1, {}
    for before, length, times in reversed(steps):
        if not before >> target & 1:
            chosen[length] = chosen.get(length, 0) + times
            target -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slot]:
    """Place all pieces of the given lengths, longest first, each with its fullest companions.

    A combination is repeated for as long as its lengths last, so each one uses up a length or
    nearly so: the plan has a few thousand combinations at most, however many pieces there are.
    """
    counts = {length: n for length, n in counts.items() if n}
    used = dict.fromkeys(counts, 0)
    slots: list[Slot] = []
    sequence = 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest_fill({n: c for n, c in rest.items() if c}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats = min(counts[length] // times for length, times in chosen.items())
        offset = 0
        for length, times in sorted(chosen.items(), reverse=True):
            slots.append(Slot(length, used[length], times, sequence, offset))
            offset += length * times
            used[length] += repeats * times
            counts[length] -= repeats * times
            if not counts[length]:
                del counts[length]
        sequence += repeats
    return slots


def _numbers(lengths: np.ndarray) -> np.ndarray:
    """Each piece's number, from 0, among those of its length."""
    order = np.argsort(lengths, kind="stable")
    ordered = lengths[order]
    numbers = np.empty(len(lengths), np.int64)
    numbers[order] = np.arange(len(lengths)) - np.searchsorted(ordered, ordered)
    return numbers


def token_pieces(
    docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, tokenizer_dir: str | None = None,
    end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS, with_ids: bool = True, keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Token ids of every document, ``end_id`` last, cut only where they exceed ``capacity``.

    Returns ``piece, start, length, ids_crc32`` after the columns ``keep``, and ``ids`` if asked for. NULL and empty
    texts have one piece with the end id. Rows that repeat a ``doc_id`` are documents of their own. ``part`` is the
    task that made a piece, and ``number`` counts its pieces of that length.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_dir, tokenizer_file))
    names = [*keep, "piece", "start", "length", "ids_crc32", "part", "number"] + ["ids"] * with_ids

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(content.value)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            done = 0
            for ids, stops in encoder.encode(batch.column("text"), end_id):
                sizes = np.diff(stops, prepend=0)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                lengths = np.minimum(sizes[row] - start, capacity)
                bounds = np.append(0, np.cumsum(lengths))
                columns = [
                    *(batch.column(name).take(pa.array(done + row)) for name in keep),
                    pa.array(piece, pa.int32()),
                    pa.array(start),
                    pa.array(lengths),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64()),
                    pa.repeat(pa.scalar(part, pa.int32()), len(row)),
                    pa.array(seen[lengths] + _numbers(lengths)),
                ]
                seen += np.bincount(lengths, minlength=capacity + 1)
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names)
                done += len(sizes)

    kept = "".join(f"{name} {docs.schema[name].dataType.simpleString()}, " for name in keep)
    schema = f"{kept}piece int, start long, length long, ids_crc32 long, part int, number long"
    return docs.select(*keep, "text").mapInArrow(encode, schema + ", ids array<int>" * with_ids)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Replace ``part, number`` of written :func:`token_pieces` by ``sequence_id`` and ``offset``.

    Sequences have no gaps. The driver sees one count per length and the plan made from them, both
    bounded by ``capacity``, never the pieces.
    """
    tallies = write_table(pieces.groupBy("part", "length").agg(F.count("*").alias("pieces")), "lengths")
    counts = dict(tallies.groupBy("length").agg(F.sum("pieces")).collect())
    plan = np.array(
        sorted(
            ((s.length << _NUMBER_BITS) + s.first, s.length, s.per_sequence, s.first_sequence, s.offset)
            for s in plan_sequences(counts, capacity)
        ),
        np.int64,
    ).reshape(-1, 5)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.pandas_udf("sequence_id long, offset long")
    def look_up(place: pd.Series) -> pd.DataFrame:
        at = place.to_numpy()
        slot = shared.value[np.searchsorted(shared.value[:, 0], at, "right") - 1]
        first, length, per_sequence, sequence, offset = slot.T
        number = at - first
        return pd.DataFrame(
            {
                "sequence_id": sequence + number // per_sequence,
                "offset": offset + number % per_sequence * length,
            }
        )

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = tallies.select("part", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("_before"))
    place = F.shiftleft("length", _NUMBER_BITS) + F.col("_before") + F.col("number")
    columns = [c for c in pieces.columns if c not in ("part", "number")]
    return (
        pieces.join(before, ["part", "length"])
        .select(*columns, look_up(place).alias("_slot"))
        .select(*columns, "_slot.sequence_id", "_slot.offset")
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """The packed sequences themselves: every piece with its token ``ids``, ``sequence_id`` and ``offset``.

    Rows of ``docs`` that repeat a document are told apart by ``copy``. A sequence is the ids of its
    pieces by ``offset``; a document is the ids of its pieces by ``start``.
    """
    copies = docs.withColumn("copy", F.monotonically_increasing_id())
    return pack_pieces(write_table(token_pieces(copies, keep=["doc_id", "copy"]), "pieces"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_pieces(write_table(token_pieces(docs, with_ids=False), "pieces"))
