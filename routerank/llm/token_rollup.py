"""Running token totals by source, language and tokenizer version, kept up by signed changes.

Each batch adds rows of ``documents`` and ``tokens`` with a sign: an insert counts up, a delete
takes back what the document counted, and a revision does both. Totals are sums of such rows, so
no batch rereads the corpus. A batch counts once, however often it is retried: its rows go to a
fresh folder, and a commit file with the batch's name, which only one attempt can create, makes
that folder count.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routerank.llm.token_codec import piece_encoder, tokenizer_json
from routerank.llm.tables import write_table
from routerank.sources.tables import read_table
from routerank.workspace import new_run_dir

TOKENIZER_FILE = "byte_bpe_50k.json"
KEYS = ["source", "lang", "tokenizer"]
LEDGER_SCHEMA = "doc_id long, source string, lang string, tokenizer string, documents long, tokens long"
TOTALS_SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"


def count_tokens(docs: DataFrame, tokenizer_file: str = TOKENIZER_FILE, tokenizer_dir: str | None = None) -> DataFrame:
    """One ledger row per document, counted up. NULL and empty texts have no tokens."""
    content = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_dir, tokenizer_file))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = piece_encoder(content.value)
        for batch in batches:
            texts = pa.array(batch.pop("text"), pa.string(), from_pandas=True)
            # Every text has an end id, which doesn't count.
            counts = [np.diff(stops, prepend=0) - 1 for _, stops in encoder.encode(texts, 0)]
            tokens = np.concatenate(counts) if counts else []
            yield batch.assign(tokenizer=tokenizer_file, documents=1, tokens=tokens)

    columns = [F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text"]
    return docs.select(*columns).mapInPandas(count, LEDGER_SCHEMA)


class TokenRollup:
    """Token totals in a shared folder. Batches are committed one after the other."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _commits(self) -> dict[str, str]:
        """The folder of each committed batch."""
        jvm = self.spark._jvm
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits")
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return {}
        rows = self.spark.read.text(f"{self.path}/commits").collect()
        return dict(row.value.split("\t") for row in rows)

    def _commit(self, batch: str, attempt: str) -> None:
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path
        draft, final = path(f"{self.path}/drafts/{attempt}"), path(f"{self.path}/commits/{batch}")
        files = final.getFileSystem(conf)
        out = files.create(draft, False)
        out.write(bytearray(f"{batch}\t{attempt}\n".encode()))
        out.close()
        files.mkdirs(final.getParent())
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf)
        no_overwrite = self.spark._sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(files.makeQualified(draft), files.makeQualified(final), no_overwrite)

    def _read(self, part: str, schema: str) -> DataFrame:
        folders = [f"{self.path}/batches/{attempt}/{part}" for attempt in self._commits().values()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def counted(self) -> DataFrame:
        """What every present document counts: the ledger's rows, summed per document."""
        ledger = self._read("ledger", LEDGER_SCHEMA)
        sums = ledger.groupBy("doc_id", *KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return sums.where("documents != 0 OR tokens != 0")

    def apply(self, batch: str, counts: DataFrame | None = None, deleted: DataFrame | None = None) -> bool:
        """Commit a batch of new or revised documents (ledger rows) and of deleted ``doc_id``.

        Returns False, and changes nothing, if the batch was committed before. Unknown deletions
        change nothing; a document both revised and deleted is deleted. Documents with a NULL id
        are counted, but can't be revised or deleted.
        """
        if batch in self._commits():
            return False
        empty = self.spark.createDataFrame([], LEDGER_SCHEMA)
        counts = empty if counts is None else counts
        deleted = (empty if deleted is None else deleted).select(F.col("doc_id").cast("long").alias("doc_id"))
        attempt = uuid.uuid4().hex
        folder = f"{self.path}/batches/{attempt}"
        counts.write.parquet(f"{folder}/counts")
        counts = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/counts")
        touched = counts.select("doc_id").union(deleted).distinct()
        taken_back = self.counted().join(touched, "doc_id", "left_semi").withColumns(
            {"documents": -F.col("documents"), "tokens": -F.col("tokens")}
        )
        added = counts.join(deleted.distinct(), "doc_id", "left_anti")
        added.unionByName(taken_back).write.parquet(f"{folder}/ledger")
        ledger = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{folder}/ledger")
        sums = ledger.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.write.parquet(f"{folder}/totals")
        self._commit(batch, attempt)
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens by source, language and tokenizer version, over all batches."""
        sums = self._read("totals", TOTALS_SCHEMA).groupBy(*KEYS)
        return sums.agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where(
            "documents != 0 OR tokens != 0"
        )


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all ``documents``, after some have been withdrawn, put back and revised.

    Documents labelled toxic are withdrawn. A review of all labelled documents then counts them
    anew: the withdrawn ones come back, and the others' counts are revised.
    """
    rollup = TokenRollup(spark, new_run_dir(spark, "token-rollup"))
    labels = read_table(spark, tables_dir, "labels")
    counts = write_table(count_tokens(read_table(spark, tables_dir, "documents")), "token-counts")
    rollup.apply("load", counts=counts)
    rollup.apply("withdraw-toxic", deleted=labels.where("toxic = 1"))
    rollup.apply("review-labelled", counts=counts.join(labels, "doc_id", "left_semi"))
    return rollup.totals()
