"""Archives with few files per day, although their rows arrive in many small files.

Rows that arrive for a day are merged with what the archive holds of it, and the
whole day is written anew into the folder of a new version.  A day is read from its
newest finished version, so a run that stops half-way changes nothing for readers,
and nothing is ever deleted: old versions can be removed by the storage's own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamforge.functions.orders import utc_date
from streamforge.sources.paths import exists, names, write_once

DAY = "message_date"

#: Text and numbers that go into one file, before compression.  It usually leaves well under 128 MB.
FILE_BYTES = 256 << 20


class DailyArchive:
    """Rows of ``schema`` at ``path``, one per ``key``, by the UTC day of ``time``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: list[str], time: str = "timestamp", file_bytes: int = FILE_BYTES):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.time = time
        self.file_bytes = file_bytes

    def _finished(self) -> list[int]:
        return sorted(map(int, names(self.spark, f"{self.path}/_finished")))

    def _newest(self) -> dict[str, str]:
        """The newest finished folder of every day, by the folder's name."""
        found = {}
        for version in self._finished():
            folder = f"{self.path}/version={version}"
            found |= {name: f"{folder}/{name}" for name in names(self.spark, folder) if name.startswith(f"{DAY}=")}
        return found

    def _read(self, folders: list[str]) -> DataFrame:
        schema = T.StructType([*self.schema.fields, T.StructField(DAY, T.DateType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("version")

    def read(self) -> DataFrame:
        """All rows with their day."""
        return self._read(list(self._newest().values()))

    def take_in(self, rows: DataFrame, version: int) -> None:
        """Merge ``rows`` into their days; a version that is finished is not written again.

        Versions are numbered upwards, as the batches of a stream are.  A row whose key
        the day already holds changes nothing.
        """
        if exists(self.spark, f"{self.path}/_finished/{version}"):
            return
        new = rows.select(*self.schema.names, utc_date(self.time).alias(DAY))
        days = {f"{DAY}={row[0] or '__HIVE_DEFAULT_PARTITION__'}" for row in new.select(DAY).distinct().collect()}
        if days:
            held = self._read([folder for name, folder in self._newest().items() if name in days])
            whole = held.unionByName(new).dropDuplicates([DAY, *self.key])
            self._write(whole, version)
        write_once(self.spark, f"{self.path}/_finished/{version}", "finished")

    def _write(self, rows: DataFrame, version: int) -> None:
        width = sum((F.coalesce(F.octet_length(F.col(name).cast("string")), F.lit(0)) for name in self.schema.names), F.lit(0))
        # one row per day, so small enough for every task
        sizes = rows.groupBy(F.col(DAY).alias("_day")).agg(F.ceil(F.sum(width) / self.file_bytes).alias("_files"))
        placed = rows.join(F.broadcast(sizes), F.col(DAY).eqNullSafe(F.col("_day")))
        part = F.pmod(F.xxhash64(*self.key), F.greatest("_files", F.lit(1)))
        spread = placed.repartition(DAY, part).drop("_day", "_files").sortWithinPartitions(DAY, self.time)
        spread.write.mode("overwrite").partitionBy(DAY).parquet(f"{self.path}/version={version}")
