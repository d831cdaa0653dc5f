"""Licence scan: an Aho-Corasick pass finds notices and tags, and tag expressions are evaluated.

One automaton holds all notice phrases and the licence identifier tag. What follows a tag is an
expression such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``; a
shunting-yard parser evaluates it to how freely the text may be reused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from routerank.sources.tables import read_table

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "boost software license": "boost",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "proprietary",
}
TAG_WORDS = "spdx license identifier"
# How freely text under a licence may be reused: 1 without conditions beyond credit, 0 not at all.
FREEDOM = {
    "mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "boost": 1.0, "cc0": 1.0,
    "public-domain": 1.0, "cc-by": 0.9, "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.4,
    "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.2, "cc-by-nc": 0.1, "proprietary": 0.0,
    "0bsd": 1.0, "bsl": 1.0, "ncsa": 1.0, "postgresql": 1.0, "psf": 1.0, "python": 1.0, "unlicense": 1.0,
    "wtfpl": 1.0, "x11": 1.0, "zlib": 1.0, "artistic": 0.6, "cddl": 0.6, "lppl": 0.6, "ms-pl": 0.6,
    "ofl": 0.6, "epl": 0.6, "eupl": 0.4,
}
UNKNOWN_FREEDOM = 0.0
# An exception lifts part of a licence's conditions.
EXCEPTION_LIFT = 0.5
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Everything but ASCII letters, digits and non-ASCII characters separates words.
_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256)
)
_TAG = re.compile(rb"spdx-license-identifier[ \t]*:?[ \t]*([^\r\n]*)", re.IGNORECASE)
_TERM = re.compile(r"[()]|[a-z0-9][a-z0-9.+\-]*")


def licence_label(identifier: str) -> str | None:
    """The family of a licence identifier: ``gpl-2.0-only`` is ``gpl``, ``bsd-3-clause`` is ``bsd``.

    None for anything else, such as the next words of a sentence.
    """
    name = identifier.strip("+.-")
    families = [f for f in FREEDOM if name == f or name.startswith(f"{f}-")]
    return max(families, key=len, default=None)


def evaluate_expression(text: str) -> tuple[set[str], float]:
    """Licence labels of an and/or/with expression, and how freely it allows reuse.

    ``or`` leaves the choice, so the freer side counts; ``and`` binds to both, so the stricter side
    does; ``with`` adds an exception to a licence. Parsing ends where the text stops being an
    expression of known licences. A broken expression gives what its whole part gives; an empty one gives no label.
    """
    values: list[float] = []
    waiting: list[str] = []
    labels: set[str] = set()
    operand_next, exception_next = True, False

    def reduce() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        values.append(
            {"or": max(left, right), "and": min(left, right), "with": min(1.0, left + (1 - left) * right)}[operator]
        )

    for match in _TERM.finditer(text.lower()):
        term = match[0]
        if operand_next:
            if term == "(":
                waiting.append(term)
            elif exception_next and "exception" in term:
                values.append(EXCEPTION_LIFT)
                operand_next = exception_next = False
            elif not exception_next and (label := licence_label(term)):
                labels.add(label)
                values.append(FREEDOM[label])
                operand_next = False
            else:
                break
        elif term in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[term]:
                reduce()
            waiting.append(term)
            operand_next, exception_next = True, term == "with"
        elif term == ")" and "(" in waiting:
            while waiting[-1] != "(":
                reduce()
            waiting.pop()
        else:
            break
    if operand_next and waiting and waiting[-1] in _PRECEDENCE:
        waiting.pop()
    while waiting:
        if waiting[-1] == "(" or len(values) < 2:
            waiting.pop()
        else:
            reduce()
    return labels, values[-1] if values else UNKNOWN_FREEDOM


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | MORE_PHRASES | {TAG_WORDS: ""}).items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base notices, their first and last word, base labels, all labels, and the score.

    The score is the strictest of all notices and expressions in the text, 0 if there is none:
    without a licence nothing is granted.
    """
    raw = (text or "").encode()
    words = raw.translate(_TO_WORDS).split()
    # One character per byte keeps the automaton's positions those of the bytes.
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, freedom = [], set(), set(), []
    tagged = False
    for end, (phrase, label) in _automaton().iter(joined):
        if not label:
            tagged = True
            continue
        labels.add(label)
        freedom.append(FREEDOM[label])
        if phrase in BASE_PHRASES:
            base.add(label)
            starts.append(end - len(phrase) - 1)
    for found in _TAG.finditer(raw) if tagged else ():
        named, value = evaluate_expression(found[1].decode("utf-8", "replace"))
        labels |= named
        freedom += [value] if named else []
    first, last = (joined.count(" ", 0, at) for at in (min(starts), max(starts))) if starts else (None, None)
    return (
        len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)),
        min(freedom, default=UNKNOWN_FREEDOM),
    )


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document with what :func:`scan_text` finds in its whole text."""
    found = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = pd.DataFrame([scan_text(t) for t in batch["text"]], columns=found)
            rows = rows.astype({"first_word": "Int64", "last_word": "Int64"})
            rows.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield rows

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        scan,
        f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and identifier expressions of every document in ``documents``."""
    return scan_licences(read_table(spark, tables_dir, "documents"))
