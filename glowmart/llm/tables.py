"""Small shared pieces of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glowmart.sources.tables import new_run_folder

# White space that separates words: space and the six ASCII controls \t to \r.
SPACE = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    Cuts lineage: a lost executor costs a re-read of shared files instead of a
    recomputation, and several consumers share one computation.
    """
    return _written(df, new_run_folder(df.sparkSession, label))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that one computation writes for itself and gives up as soon as they are used."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[str, list[str]] = {}

    def stored(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written once and read back, until ``release`` names its ``label``."""
        path = new_run_folder(self._spark, label)
        self._folders.setdefault(label, []).append(path)
        return _written(df, path)

    def release(self, *labels: str) -> None:
        """Remove the tables stored under ``labels``, and the shuffle files of all finished steps."""
        jvm = self._spark._jvm
        for label in labels:
            for folder in self._folders.pop(label, []):
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        jvm.System.gc()  # Spark deletes shuffle files once their plans are collected


def fold(column: str, parts: int) -> Column:
    """``crc32(column as text) mod parts``: a split of rows that never changes; NULL for a NULL value."""
    return F.crc32(F.col(column).cast("string")) % parts


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key`` so that reruns agree."""
    total = df.count()
    if total <= rows:
        return df
    buckets = 1_000_000
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(buckets)) < int(buckets * rows / total))


def sample_per_group(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most of every value of ``group``, chosen by a hash of ``key``; rare values keep all.

    Reads the column ``group`` once more to count its values, which must be
    few enough to broadcast, such as language codes. NULL groups are left out.
    """
    buckets = 1 << 50
    shares = df.groupBy(group).agg((buckets * F.lit(float(rows)) / F.count(F.lit(1))).alias("__below"))
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(buckets))
    return df.join(F.broadcast(shares), group).where(place < F.col("__below")).select(*df.columns)
