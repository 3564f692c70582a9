"""Reading and writing warehouse tables.

Inputs are Parquet tables named ``<folder>/<name>.parquet`` read with their
declared schemas. Outputs go to a ``TableStore``: one Parquet directory per
layer and table under a root folder that the caller chooses (a shared
file system or object store on a cluster). Writes go through Spark's file
committer, so a lost executor only re-runs its own tasks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowmart.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` ranges of a key."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append") -> None:
    """Write a DataFrame to a database table in batched inserts per partition."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in properties.items():
        writer = writer.option(key, value)
    writer.mode(mode).save()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir``. Only a local session without it gets a
    fresh temporary folder, which is then also set as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            # The session names the folder but its context has not adopted it.
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="glowmart-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared scratch root."""
    return f"{scratch_root(spark)}/glowmart/{label}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Layered Parquet tables (bronze, silver, gold, ...) under one root.

    Each table is the folder ``<root>/<layer>/<name>``. ``replace`` overwrites
    that folder only, ``replace_partitions`` only the partitions it writes and
    ``append`` adds files; nothing else under the root is touched.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "TableStore":
        return cls(spark, new_run_folder(spark, label))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def _written(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """A scan of what was just written, with ``df``'s schema and column order.

        Giving the schema keeps an empty partitioned table readable.
        """
        return self.spark.read.schema(df.schema).parquet(self.path(layer, name)).select(*df.columns)

    def exists(self, layer: str, name: str) -> bool:
        """Whether the table has been written (asks storage for its files)."""
        try:
            self.read(layer, name).schema
        except AnalysisException:
            return False
        return True

    def seeded(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """The stored table, first written from ``df`` when the store has none yet."""
        if not self.exists(layer, name):
            return self.replace(df, layer, name)
        return self.read(layer, name)

    def replace(self, df: DataFrame, layer: str, name: str, partition_by: str | None = None) -> DataFrame:
        """Full refresh of a table; returns a scan of what was written."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(layer, name))
        return self._written(df, layer, name)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, partition_by: str) -> DataFrame:
        """Rewrite only the partitions present in ``df``; other partitions stay as they are.

        Writing the same rows again gives the same table, so a rerun is safe.
        """
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(self.path(layer, name))
        )
        return self._written(df, layer, name)

    def add_load(self, df: DataFrame, layer: str, name: str, loaded_at: str = "created_at") -> DataFrame:
        """Add one load's rows as partitions of their own; returns them, without reading earlier loads.

        Nothing stored before is read or copied. Adding the same load again replaces it.
        """
        rows = self.replace(df, "staging", f"{name}_load")
        self.replace_partitions(rows.withColumn("load", F.col(loaded_at)), layer, name, "load")
        return rows

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to a table, keeping every earlier row; returns a scan of it."""
        df.write.mode("append").parquet(self.path(layer, name))
        return self._written(df, layer, name)
