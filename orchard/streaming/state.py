"""Versioned Parquet state for micro-batch jobs.

A state folder holds numbered versions ``v000001/<table>/`` and an
append-only commit log ``_log`` of (version, batch_id). A version counts
only once its log row is written, after all of its tables; a batch whose id
is already in the log was applied before and is skipped. This gives
exactly-once results on top of a replayable stream source without any
table format beyond Parquet.

A table with a merge function is kept in parts: each version adds only what
its batch brought, and every 16 parts of one size are merged into a larger
one. A row is thus written again a number of times that grows with the
logarithm of the number of batches. Other tables are written whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([T.StructField("version", T.IntegerType()),
                           T.StructField("batch_id", T.StringType())])
#: Parts of one size that are merged into one.
FAN = 16


def live_parts(version: int) -> list[tuple[int, int]]:
    """(version, level) of the parts that make up a table: one of level n holds
    what ``FAN ** n`` versions up to its own have added."""
    parts, at, level = [], 0, 0
    while FAN ** (level + 1) <= version:
        level += 1
    for n in range(level, -1, -1):
        while at + FAN ** n <= version:
            at += FAN ** n
            parts.append((at, n))
    return parts


class VersionedState:
    """One writer at a time: the log is read once and then followed."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                 merges: dict[str, Callable[[DataFrame], DataFrame]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self.merges = merges or {}
        self._known: dict[str, int] | None = None

    def _log(self) -> dict[str, int]:
        if self._known is None:
            try:
                rows = self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_log").collect()
            except AnalysisException:
                rows = []
            self._known = {r.batch_id: r.version for r in rows}
        return self._known

    def version(self) -> int:
        return max(self._log().values(), default=0)

    def batches(self) -> list[str]:
        return list(self._log())

    def applied(self, batch_id: str) -> bool:
        return batch_id in self._log()

    def _read(self, name: str, parts: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self.schemas[name]).parquet(
            *[f"{self.root}/v{v:06d}/{name}-{level}" for v, level in parts])

    def table(self, name: str, version: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The table as of a version, by default the last. ``among`` picks rows
        by the key columns that it has, before parts are merged."""
        v = self.version() if version is None else version
        schema = self.schemas[name]
        if v == 0:
            return self.spark.createDataFrame([], schema)
        if name in self.merges:
            rows = self._read(name, live_parts(v))
        else:
            rows = self.spark.read.schema(schema).parquet(f"{self.root}/v{v:06d}/{name}")
        if among is not None:
            rows = rows.join(among, among.columns, "left_semi")
        return self.merges[name](rows).select(*schema.fieldNames()) if name in self.merges else rows

    def commit(self, batch_id: str, tables: dict[str, DataFrame]) -> int:
        """Write the next version: the new rows of tables with a merge
        function, and the others whole."""
        v = self.version() + 1
        for name, df in tables.items():
            path = f"{self.root}/v{v:06d}/{name}"
            fields = self.schemas[name].fieldNames()
            if name not in self.merges:
                df.select(*fields).write.mode("overwrite").parquet(path)
                continue
            df.select(*fields).write.mode("overwrite").parquet(f"{path}-0")
            level = 1
            while v % FAN ** level == 0:
                step = FAN ** (level - 1)
                parts = [(v - i * step, level - 1) for i in range(FAN)]
                self.merges[name](self._read(name, parts)).select(*fields).write.mode("overwrite").parquet(f"{path}-{level}")
                level += 1
        (self.spark.range(1, numPartitions=1).select(F.lit(v).alias("version"), F.lit(batch_id).alias("batch_id"))
         .write.mode("append").parquet(f"{self.root}/_log"))
        self._log()[batch_id] = v
        return v
