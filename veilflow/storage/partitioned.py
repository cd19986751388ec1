"""A Parquet table partitioned by one column, with support for overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from veilflow.storage import files

# Spark's placeholder for null in partition folder names.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_WRITERS_PER_PARTITION = 8


@dataclass(frozen=True)
class PartitionedTable:
    spark: SparkSession
    path: str
    column: str
    column_type: str

    def exists(self) -> bool:
        return files.matches_any(self.spark, self._folder("*"))

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(
                f"No table with {self.column} folders at {self.path}"
            )
        df = self.spark.read.option("mergeSchema", True).parquet(self.path)
        return df.withColumn(self.column, col(self.column).cast(self.column_type))

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the partitions for ``values``, which must exist, without listing any others."""
        df = self.spark.read.option("basePath", self.path).parquet(
            *map(self._folder, values)
        )
        return df.withColumn(self.column, col(self.column).cast(self.column_type))

    def balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column so each partition gets a few large files instead of one per task.

        Salting spreads skewed partitions across several writers, and Spark splits any that are still too large.
        """
        salted_df = df.withColumn(
            "_salt", spark_partition_id() % _WRITERS_PER_PARTITION
        )
        return salted_df.hint("rebalance", self.column, "_salt").drop("_salt")

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_all(self, df: DataFrame) -> None:
        self._write(df, "overwrite")

    def replace_partitions(self, df: DataFrame, values: Collection) -> None:
        """Overwrite the partitions for ``values`` with the matching rows of ``df``, leaving the others unchanged.

        Spark replaces partitions only after every task has finished, so ``df`` may read from this
        table, and a job that fails before then changes nothing.
        """
        if not values:
            return
        old_files = {
            value: files.first_match(self.spark, f"{self._folder(value)}/*.parquet")
            for value in values
        }
        self._write(
            df.where(col(self.column).isin(list(values))), "overwrite", "dynamic"
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear any that still have an old file.
        for value, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._write_schema_only(df, value)

    def _write(self, df: DataFrame, mode: str, overwrite_mode: str = "static") -> None:
        if files.has_content(self.spark, self.path) and not self.exists():
            raise ValueError(
                f"{self.path} holds something other than a table with {self.column} folders"
            )
        writer = df.write.mode(mode).option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(self.column).parquet(self.path)
        if not self.exists():
            self._write_schema_only(df, _NULL_PARTITION_VALUE)

    def _write_schema_only(self, df: DataFrame, value: object) -> None:
        empty_df = self.spark.createDataFrame([], df.drop(self.column).schema).limit(0)
        empty_df.write.mode("overwrite").parquet(self._folder(value))

    def _folder(self, value: object) -> str:
        return f"{self.path.rstrip('/')}/{self.column}={value}"
