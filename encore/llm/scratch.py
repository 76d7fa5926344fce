"""Tables that a job keeps for itself in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.session import scratch_path


class Scratch:
    """Writes intermediate tables, and removes those that nothing will read again.

    A stored table cuts the lineage: what comes before it is not run again
    when an executor is lost.  Tables that a lazy result still reads must stay.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[str, list[str]] = {}

    def store(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written and read back."""
        path = scratch_path(self.spark, label)
        df.write.parquet(path)
        self._paths.setdefault(label, []).append(path)
        return self.spark.read.parquet(path)

    def drop(self, *labels: str) -> None:
        """Remove all tables that this object stored under these labels."""
        for path in [path for label in labels for path in self._paths.pop(label, [])]:
            place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
