"""Several tables that grow together, one commit at a time.

A store is a folder. Every batch of rows is written to a folder of its own,
with a part for each table, and counts only once its line in the list of
commits is written. So all tables of a batch appear at once or not at all, and
adding rows never rewrites those that are there. A batch that was interrupted
is never read; the next attempt writes a new one.

One writer at a time may add batches; readers may come at any time.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.session import path_exists

COMMIT = "turn long, batch string, tables array<string>"


@dataclass(frozen=True)
class BatchStore:
    """Tables under ``location``; ``schemas`` names them and their columns."""

    spark: SparkSession
    location: str
    schemas: dict[str, T.StructType]

    def commits(self) -> list[tuple[int, str, list[str]]]:
        """(turn, batch, its tables), oldest first; one entry for each batch ever added."""
        path = os.path.join(self.location, "commits")
        if not path_exists(self.spark, path):
            return []
        return sorted(tuple(row) for row in self.spark.read.schema(COMMIT).parquet(path).collect())

    def read(self, table: str) -> DataFrame:
        """All committed rows of a table."""
        paths = [self._path(batch, table) for _, batch, tables in self.commits() if table in tables]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def latest(self, table: str) -> DataFrame | None:
        """The rows of the last batch that holds ``table``, for tables of which each batch has a whole version."""
        batches = [batch for _, batch, tables in self.commits() if table in tables]
        return self.spark.read.schema(self.schemas[table]).parquet(self._path(batches[-1], table)) if batches else None

    def add(self, rows: dict[str, DataFrame]) -> None:
        """Write the rows of one batch, then commit them all at once."""
        batch, turn = uuid.uuid4().hex, len(self.commits()) + 1
        for table, df in rows.items():
            columns = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[table].fields]
            df.select(*columns).write.parquet(self._path(batch, table))
        self.spark.createDataFrame([(turn, batch, sorted(rows))], COMMIT).coalesce(1) \
            .write.mode("append").parquet(os.path.join(self.location, "commits"))

    def _path(self, batch: str, table: str) -> str:
        return os.path.join(self.location, "batches", batch, table)
