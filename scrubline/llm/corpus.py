"""Reading the corpus tables and staging intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.session import fresh_path
from scrubline.sources.files import write_and_read_back
from scrubline.sources.tables import table_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, benchmark, labels) of a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    repeats the steps after this one only.
    """
    return _written(df, fresh_path(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` and read it back; the shuffle files of the write go as soon as it ends.

    Nothing reads them again once the rows are files, and without this setting they fill the
    executors' disks until the driver happens to collect its garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return write_and_read_back(df, path)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text of a table, under fixed names; other columns can't clash."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))


class Scratch:
    """A staged table that can be dropped as soon as nothing reads it any more.

    ``rows`` are the rows as written. :meth:`drop` deletes the folder that this object made.
    """

    def __init__(self, df: DataFrame, name: str):
        self._spark, self._path = df.sparkSession, fresh_path(df.sparkSession, name)
        self.rows = _written(df, self._path)

    def drop(self) -> None:
        folder = self._spark._jvm.org.apache.hadoop.fs.Path(self._path)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
