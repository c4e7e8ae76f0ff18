"""A folder of stored tables that change together, crash-safely.

Each update writes to new ``<name>/attempt=<id>`` folders, then records
``(version, attempt)`` in ``commits/attempt-<id>``. Readers only use attempts that
are recorded, so an update that stopped half way, even while it was writing this
record, is invisible and is simply redone; nothing is ever deleted or overwritten.
One job at a time may update a store.

A table is kept in one of three ways, so that an update writes no more than it has to:

- replaced as a whole: the attempt of the highest version holds it (small results)
- added to: every attempt holds the rows that it added (lists of loaded files)
- replaced by part: of each value of one column, such as a year, the latest attempt
  that wrote it holds the rows (large tables of which an update touches some parts)
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None when there is nothing at its path."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return _if_exists(lambda: self.spark.read.schema("attempt string, version int")
                          .option("recursiveFileLookup", True).json(f"{self.root}/commits"))

    def head(self) -> tuple[int, str | None]:
        """``(version, attempt)`` of the latest committed update, ``(0, None)`` if none."""
        commits = self._commits()
        if commits is None:
            return 0, None
        latest = commits.orderBy(F.desc("version"), F.desc("attempt")).select("version", "attempt").first()
        return (0, None) if latest is None else (latest["version"], latest["attempt"])

    def read(self, name: str, schema: str) -> DataFrame:
        """Table ``name`` as of the latest committed update (empty before any)."""
        _, attempt = self.head()
        if attempt is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/attempt={attempt}")

    def read_added(self, name: str, schema: str) -> DataFrame:
        """All rows that committed updates added to table ``name``."""
        commits = self._commits()
        rows = commits and _if_exists(
            lambda: self.spark.read.schema(f"{schema}, attempt string").parquet(f"{self.root}/{name}"))
        if rows is None:
            return self.spark.createDataFrame([], schema)
        return rows.join(commits.select("attempt"), "attempt", "left_semi").drop("attempt")

    def read_parts(self, name: str, schema: str, column: str, only: list | None = None) -> DataFrame:
        """The latest rows of each part of table ``name``, a part being one value of
        ``column``; of the parts in ``only`` when given. Just their folders are read.
        One path for each part goes through the driver, so parts have to be few."""
        parts = (self.read_added(f"{name}_parts", "part string, owner string, version int")
                 .groupBy("part").agg(F.max_by("owner", "version").alias("owner")))
        if only is not None:
            parts = parts.where(F.col("part").isin([str(part) for part in only]))
        # A part that was emptied has no owner.
        parts = parts.where(F.col("owner").isNotNull())
        folders = [f"{self.root}/{name}/attempt={row.owner}/{column}={row.part}" for row in parts.collect()]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(f"{schema}, attempt string").option("basePath", f"{self.root}/{name}")
                .parquet(*folders).drop("attempt"))

    def commit(self, tables: dict[str, DataFrame], added: dict[str, DataFrame] | None = None,
               parts: dict[str, tuple[DataFrame, str]] | None = None, replaced: list | None = None) -> int:
        """Write the next version and commit it; returns the version.

        ``tables`` are replaced as a whole, the rows of ``added`` are added, and
        ``parts`` gives tables with their part column: the parts that have rows are
        replaced, the others stay. Parts in ``replaced`` are emptied if they have no rows.
        """
        version, _ = self.head()
        attempt = uuid.uuid4().hex
        for name, df in {**tables, **(added or {})}.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/attempt={attempt}")
        for name, (df, column) in (parts or {}).items():
            folder = f"{self.root}/{name}/attempt={attempt}"
            df.hint("rebalance", column).write.mode("errorifexists").partitionBy(column).parquet(folder)
            written = self.spark.read.schema(df.schema).parquet(folder).select(F.col(column).cast("string").alias("part"))
            named = self.spark.createDataFrame([(str(part),) for part in replaced or []], "part string")
            (written.distinct().withColumn("owner", F.lit(attempt)).join(named, "part", "full")
             .withColumn("version", F.lit(version + 1))
             .coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/{name}_parts/attempt={attempt}"))
        marker = self.spark.createDataFrame([(attempt, version + 1)], "attempt string, version int")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/commits/attempt-{attempt}")
        return version + 1
