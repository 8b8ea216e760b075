"""The lasting store of feature tables.

Every table has one folder under the store's root and one partition per
business date, which a later run for the same date replaces. The rows of a
partition are dealt into buckets by customer, so that grouping a table by
customer, or joining tables on it, reads the buckets as they are and needs no
shuffle.
"""

from __future__ import annotations

import uuid
import zlib
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.session import shared_dir

ROOT_SETTING = "spark.fundlens.warehouse"   # folder of the store
BUCKETS_SETTING = "spark.fundlens.buckets"  # of each partition; a large cluster wants some for each core
DEFAULT_BUCKETS = 16


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """The folder that ``spark.fundlens.warehouse`` names.

    Without it, a folder in the shared folder that belongs to the source
    folder, so that features of different sources never mix.
    """
    named = spark.conf.get(ROOT_SETTING, None)
    return named.rstrip("/") if named else f"{shared_dir(spark)}/features-{zlib.crc32(source_dir.rstrip('/').encode()):08x}"


class FeatureStore:
    """Tables with a customer column ``uid``, kept by date under ``root``.

    The number of buckets is part of a table's folder name: tables written
    with different numbers stay apart.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.by-uid-{self.buckets}"

    def _registered(self, name: str, rows: DataFrame, date_col: str) -> str:
        """The session's name for the table, made known to the catalog when this session first uses it."""
        table = f"{name}_{zlib.crc32(self.path(name).encode()):08x}"
        if not self.spark.catalog.tableExists(table):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != date_col)
            self.spark.sql(f"CREATE TABLE {table} ({columns}, `{date_col}` date) USING parquet "
                           f"PARTITIONED BY (`{date_col}`) CLUSTERED BY (uid) SORTED BY (uid) "
                           f"INTO {self.buckets} BUCKETS LOCATION '{self.path(name)}'")
            context = self.spark.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(self.path(name))
            if folder.getFileSystem(context._jsc.hadoopConfiguration()).exists(folder):
                self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        return table

    def replace(self, rows: DataFrame, name: str, as_of: date, date_col: str = "init_date") -> DataFrame:
        """Write the rows of ``as_of`` in place of those stored for it, and return them as stored.

        Rows without a date column all belong to ``as_of``. Other dates stay as they are.
        """
        table = self._registered(name, rows, date_col)
        fresh = rows.where(F.col(date_col) == F.lit(as_of)).drop(date_col) if date_col in rows.columns else rows
        view = f"rows_{uuid.uuid4().hex}"
        fresh.repartition(self.buckets, "uid").createOrReplaceTempView(view)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{date_col}` = DATE'{as_of}') SELECT * FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)
        return self.spark.table(table).where(F.col(date_col) == F.lit(as_of)).select(*rows.columns)

    def read(self, name: str, like: DataFrame, as_of: date, date_col: str = "init_date") -> DataFrame:
        """The stored rows of ``as_of`` with the columns of ``like``; none if nothing was stored."""
        table = self._registered(name, like, date_col)
        return self.spark.table(table).where(F.col(date_col) == F.lit(as_of)).select(*like.columns)
