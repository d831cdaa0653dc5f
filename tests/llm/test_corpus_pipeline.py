import os

from tokenizers import Tokenizer

import corpus_pipeline
from routerank.llm import packing

# Made-up documents and labels: copies, missing values and a very long text.
DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def _encode(text):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    return own.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]


def _documents(pieces):
    """The ids of every document, rebuilt from the sequences alone."""
    sequences = {}
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        ids = sequences.setdefault(row.sequence_id, [])
        assert len(ids) == row.offset
        ids += row.ids
    assert max(map(len, sequences.values())) <= packing.SEQUENCE_TOKENS
    documents = {}
    for row in sorted(pieces, key=lambda r: r.start):
        found = sequences[row.sequence_id][row.offset : row.offset + row.length]
        documents.setdefault((row.doc_id, row.copy), []).extend(found)
    return documents


def test_texts_come_back_from_the_sequences(spark):
    long = " ".join(f"w{i % 997}" for i in range(9_000))
    rows = [(1, "Alpha beta"), (1, "Alpha beta"), (2, None), (3, ""), (None, "no id"), (4, long), (4, long + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = _documents(packing.training_sequences(docs).collect())
    assert sorted((d or 0, ids) for (d, _), ids in found.items()) == sorted((d or 0, _encode(t)) for d, t in rows)


def test_every_stage_feeds_the_next(spark, tmp_path):
    words = [f"wort{i}" for i in range(300)]
    rows = [
        (i, " ".join(words[(i * 7 + k * k) % 300] for k in range(60)) + (" grobl" * 20 if i % 10 == 0 else ""), "de", "ab"[i % 2], 0)
        for i in range(300)
    ]
    rows += [(300 + i, rows[1][1], "de", "a", 0) for i in range(5)] + [(400, None, None, None, None), (401, "", "de", "a", 0)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    texts = {doc_id: text for doc_id, text, *_ in rows}
    found = _documents(corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert len(found) > 200
    assert all(ids == _encode(texts[doc_id]) for (doc_id, _), ids in found.items())
    kept = {doc_id for doc_id, _ in found}
    assert not any("grobl" in (texts[i] or "") for i in kept) and not kept & set(range(300, 305))


def test_empty_tables_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
