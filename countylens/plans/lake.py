"""Layered Parquet tables under one root: bronze, silver and gold.

A table is either replaced whole or gathered from many sources, such as loan
files and archives. Each source has a partition of its own, and loading it
again overwrites just that partition, so a load writes only the rows it brings
and one that stops is mended by running it again. Rows of different sources
that share a key are resolved on read. One writer at a time is assumed for
each table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countylens.session import materialise

BRONZE, SILVER, GOLD, META = "bronze", "silver", "gold", "meta"

# Partition columns of a gathered table: what brought the rows, and which part of it.
SOURCE, PART = "_source", "_part"
# Starts every partition value, so that Spark does not take file names for numbers or dates.
_PREFIX = "from-"


class Lake:
    """Paths, reads and writes of the layered tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(layer, name))
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    def read(self, layer: str, name: str, schema: T.StructType | None = None,
             sources: Sequence[str] | None = None) -> DataFrame:
        """The table, columns as in ``schema`` when given; an absent table then reads as empty.

        Without a schema the columns of all files count. ``sources`` limits a
        gathered table to the partitions of these sources; no others are read.
        """
        if schema is None:
            df = self.spark.read.option("mergeSchema", True).parquet(self.path(layer, name))
        elif self.exists(layer, name):
            df = self.spark.read.schema(schema).parquet(self.path(layer, name))
        else:
            return self.spark.createDataFrame([], schema)
        if sources is not None:
            df = df.where(F.col(SOURCE).isin([_PREFIX + s for s in sources]))
        return df.select(*schema.names) if schema is not None else df.drop(SOURCE, PART)

    def replace(self, df: DataFrame, layer: str, name: str) -> None:
        """Replace the whole table with ``df``, and name it ``<layer>.<name>`` in the catalog."""
        path = self.path(layer, name)
        if any(path in file for file in df.inputFiles()):
            df = materialise(df)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        df.write.mode("overwrite").option("path", path).saveAsTable(f"`{layer}`.`{name}`")

    def append(self, df: DataFrame, layer: str, name: str) -> None:
        df.write.mode("append").parquet(self.path(layer, name))

    def load(self, df: DataFrame, layer: str, name: str, source: Column,
             part: Column | None = None, together: bool = False) -> None:
        """Store rows under the source that brought them, in place of what it brought before.

        ``part`` names the part of a source that comes in several, such as the
        landed file that holds it; loading a part again replaces that part alone.
        ``together`` tells that each task reads rows of few sources, as it does from
        files that are sources themselves, so that rows are stored without a shuffle.
        """
        rows = df.withColumns({SOURCE: F.concat(F.lit(_PREFIX), source),
                               PART: F.concat(F.lit(_PREFIX), part) if part is not None else F.lit("whole")})
        if part is None and not together:
            # Rows of a part are read together already, so only those of whole sources are gathered.
            rows = rows.hint("rebalance", F.col(SOURCE), F.col(PART))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(SOURCE, PART).parquet(self.path(layer, name)))

    def publish_latest(self, layer: str, name: str, keys: Sequence[str], order: Sequence[str]
                       ) -> None:
        """Name a gathered table in the catalog: a view with the row greatest in ``order`` per key.

        Publish it again after a load, so that the catalog knows the new partitions and columns.
        """
        rows, stored = f"`{layer}`.`{name}_rows`", self.read(layer, name)
        columns = ", ".join(f"`{c}`" for c in stored.columns)
        types = ", ".join(f"`{c}` {kind}" for c, kind in [*stored.dtypes, (SOURCE, "string"), (PART, "string")])
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"DROP TABLE IF EXISTS {rows}")
        self.spark.sql(f"CREATE TABLE {rows} ({types}) USING parquet PARTITIONED BY ({SOURCE}, {PART}) "
                       f"LOCATION '{self.path(layer, name)}'")
        self.spark.catalog.recoverPartitions(rows)
        ranked = (f"SELECT *, row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY "
                  f"{', '.join(f'{c} DESC NULLS LAST' for c in order)}) AS _nth FROM {rows}")
        self.publish_view(f"SELECT {columns} FROM ({ranked}) WHERE _nth = 1", layer, name)

    def publish_view(self, query: str, layer: str, name: str) -> DataFrame:
        """Publish a query over catalog tables as the view ``<layer>.<name>``, evaluated on read.

        Every session that uses the same catalog finds it.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
        return self.spark.table(f"`{layer}`.`{name}`")
