"""What a stream's last micro-batch left, for the next one to compare with."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class BatchMemory:
    """One table per micro-batch, of which the last two are kept, in two folders by turns.

    A retried batch replaces its own table and still finds that of the batch before. The folder
    belongs to one checkpoint: start a new one with a new folder.
    """

    folder: str

    def _path(self, batch_id: int) -> str:
        return f"{self.folder.rstrip('/')}/{'odd' if batch_id % 2 else 'even'}"

    def keep(self, table: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's table and return it as written."""
        table.write.mode("overwrite").parquet(self._path(batch_id))
        return table.sparkSession.read.schema(table.schema).parquet(self._path(batch_id))

    def earlier(self, like: DataFrame, batch_id: int) -> DataFrame:
        """The table of the batch before, with the columns of ``like``; empty for the first batch."""
        if batch_id == 0:
            return like.limit(0)
        return like.sparkSession.read.schema(like.schema).parquet(self._path(batch_id - 1))
