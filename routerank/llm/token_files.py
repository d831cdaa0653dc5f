"""Token-id files: ORC with integer run-length encoding, row indexes and Bloom filters on doc_id.

Documents lie in ascending ``doc_id`` order over the files, so the stripes' minimum and maximum ids
let a reader skip stripes for a range of documents, and the Bloom filters do so for single ids.
Stripes are the unit of parallel reading.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.tables import total_before, write_table
from routerank.llm.token_codec import ID_TYPE, piece_encoder, tokenizer_json
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str = TOKENIZER_FILE,
    tokenizer_dir: str | None = None, end_id: int = END_ID,
) -> None:
    """Write every document's token ids, and ``end_id`` after them, as ``doc_id, ids``.

    NULL and empty texts hold the end id alone. Documents with a NULL ``doc_id`` come first.
    Rows that repeat a ``doc_id`` are all kept, ordered by a hash of their text.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_dir, tokenizer_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(content.value)
        for batch in batches:
            done = 0
            for ids, stops in encoder.encode(batch.column("text"), end_id):
                bounds = pa.array(np.append(0, stops), pa.int32())
                column = pa.ListArray.from_arrays(bounds, pa.array(ids.view(np.int32)))
                doc_ids = batch.column("doc_id").slice(done, len(stops))
                yield pa.RecordBatch.from_arrays([doc_ids, column], ["doc_id", "ids"])
                done += len(stops)

    # The texts are ordered before they are encoded: they are smaller than their ids. Spark samples what
    # it cuts ranges by, so that is the id and a hash, never a text.
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "_hash"]
    ordered = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("_hash")).repartitionByRange(*order)
    id_type = ordered.schema["doc_id"].dataType.simpleString()
    ordered.sortWithinPartitions(*order).drop("_hash").mapInArrow(
        encode, f"doc_id {id_type}, ids array<int>"
    ).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token-id files: ``doc_id, ids``. Filters on ``doc_id`` skip stripes."""
    return spark.read.orc(path)


def token_digests(token_rows: DataFrame) -> DataFrame:
    """Per document: ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.values.to_numpy(zero_copy_only=False).astype(ID_TYPE, copy=False)
            bounds = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "n_tokens", "ids_crc32"],
            )

    id_type = token_rows.schema["doc_id"].dataType.simpleString()
    digests = token_rows.select("doc_id", "ids").mapInArrow(
        digest, f"doc_id {id_type}, n_tokens long, ids_crc32 long"
    )
    order = [F.col(c) for c in ("doc_id", "n_tokens", "ids_crc32")]
    return total_before(write_table(digests, "digests"), order, "n_tokens", "start").select(
        "doc_id", F.col("start").cast("long"), "n_tokens", "ids_crc32"
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token-id files and index what the files hold."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return token_digests(read_token_files(spark, path))
