"""Registry storage: the four registry tables in a table format or a database.

``RegistryStore`` saves and loads ``ads``, ``ad_groups``, ``ads_archive`` and
``process_log`` as Parquet (default), ORC or JSON folders, or through JDBC when
``fmt`` is ``"jdbc"`` and a URL is given.  ``RunLedger`` keeps the run ledger
as append-only start and end events, so no row is ever updated in place.
``AdsTable`` keeps the live ads in hash buckets, so that a run writes only the
buckets it changes.
"""

from __future__ import annotations

import datetime as dt
import getpass
import os
import socket
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail import schemas
from adtrail.sources import sinks

ADS_BUCKETS = 64
REGISTRY_TABLES = ["ads", "ad_groups", "ads_archive", "process_log"]
KEYS = {"ads": "ads_id", "ad_groups": "ad_group_id", "ads_archive": "row_id", "process_log": "process_log_id"}


class RegistryStore:
    def __init__(self, spark: SparkSession, location: str, fmt: str = "parquet", jdbc_properties: dict | None = None):
        self.spark = spark
        self.location = location
        self.fmt = fmt
        self.jdbc_properties = jdbc_properties or {}

    def save(self, frames: dict[str, DataFrame], mode: str = "overwrite") -> None:
        for name, df in frames.items():
            if self.fmt == "jdbc":
                df.write.mode(mode).jdbc(self.location, name, properties=self.jdbc_properties)
            else:
                sinks.write_table(df, os.path.join(self.location, name), fmt=self.fmt, mode=mode)

    def load(self, name: str, schema: T.StructType | None = None, partitions: int = 1) -> DataFrame:
        """Load one table.  Over JDBC, ``partitions`` > 1 splits the read into
        parallel range queries on the table's key (its first column)."""
        if self.fmt != "jdbc":
            return sinks.read_table(self.spark, os.path.join(self.location, name), fmt=self.fmt, schema=schema)
        if partitions <= 1:
            return self.spark.read.jdbc(self.location, name, properties=self.jdbc_properties)
        key = KEYS[name]
        dialect = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.location)
        quoted = dialect.quoteIdentifier(key)
        bounds = self.spark.read.jdbc(
            self.location, f"(SELECT MIN({quoted}) AS lo, MAX({quoted}) AS hi FROM {name}) b",
            properties=self.jdbc_properties,
        ).first()
        if bounds is None or bounds[0] is None:
            return self.spark.read.jdbc(self.location, name, properties=self.jdbc_properties)
        return self.spark.read.jdbc(
            self.location, name, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
            numPartitions=partitions, properties=self.jdbc_properties,
        )


LEDGER_EVENT = T.StructType(
    [
        T.StructField("process_log_id", T.LongType()),
        T.StructField("process_desc", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
    ]
)


class RunLedger:
    """Start and end events of runs; the ledger view folds them per run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _event(self, run_id: int, desc: str, start: dt.datetime, end: dt.datetime | None, kind: str) -> None:
        try:
            user = getpass.getuser()
        except (KeyError, OSError):
            user = None
        row = [(int(run_id), desc, user, socket.gethostname(), start, end)]
        df = self.spark.createDataFrame(row, LEDGER_EVENT)
        sinks.write_table(df, os.path.join(self.path, f"run={run_id}", f"event={kind}"))

    def open(self, run_id: int, desc: str, start: dt.datetime) -> None:
        self._event(run_id, desc, start, None, "start")

    def close(self, run_id: int, desc: str, start: dt.datetime, end: dt.datetime) -> None:
        self._event(run_id, desc, start, end, "end")

    def view(self) -> DataFrame:
        events = sinks.read_table(self.spark, self.path, schema=LEDGER_EVENT)
        return events.groupBy("process_log_id").agg(
            F.first("process_desc").alias("process_desc"),
            F.first("user").alias("user"),
            F.first("host").alias("host"),
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
        )
