"""A table of masked records that supports in-place corrections.

The table is partitioned by hash bucket of ``patient_id``, so erasing a few patients rewrites only their buckets.
Spark overwrites partitions one at a time, so the new data is first staged next to the table and the next
correction completes any interrupted overwrite. Both erasure and region remapping are idempotent.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from veilflow import patients
from veilflow.operators.chain import TransformChain
from veilflow.operators.joins import lookup_join
from veilflow.storage import files
from veilflow.storage.partitioned import PartitionedTable
from veilflow.storage.plain import replace_table
from veilflow.storage.versioned import VersionedTable
from veilflow.storage.workspace import (
    materialize,
    materialize_with_stats,
    scratch_scope,
)

log = logging.getLogger(__name__)

_BUCKET_COLUMN = "patient_bucket"


class StoredRecords:
    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _BUCKET_COLUMN, "int")
        self._saved_rows = f"{path.rstrip('/')}_correction"
        self._saved_buckets = f"{self._saved_rows}/_buckets.json"

    def write(self, masked_records: DataFrame, n_buckets: int = 16) -> None:
        """Overwrite the table. More buckets make small erasures cheaper but fragment small tables."""
        self._complete_correction()
        bucket = pmod(xxhash64("patient_id"), lit(n_buckets)).cast("int")
        self._table.replace_all(
            self._table.balanced(masked_records.withColumn(_BUCKET_COLUMN, bucket))
        )

    def read(self) -> DataFrame:
        return self._table.read().drop(_BUCKET_COLUMN)

    def erase(self, opt_outs: DataFrame, log_path: str) -> None:
        """Hard-delete all rows for the patients in ``opt_outs`` or in the erasure log.

        The log holds a cumulative ``n_rows_erased`` for every ``patient_id`` ever requested, including zero counts.
        Counts are logged before the delete and tracked in ``n_pending`` until it completes, so the next run
        can finish an interrupted one without double counting.
        """
        self._complete_correction()
        records = self._table.read()
        erasure_log = VersionedTable(self._table.spark, log_path)
        n_erased = col("n_rows_erased")
        n_pending = col("n_pending")
        n_found = col("n_found")
        zero_counts = dict.fromkeys(["n_rows_erased", "n_pending"], lit(0).cast("long"))
        entries = opt_outs.select("patient_id").dropna().withColumns(zero_counts)
        if erasure_log.exists():
            entries = entries.unionByName(erasure_log.read(), allowMissingColumns=True)

        with scratch_scope(self._table.spark):
            requests = materialize_with_stats(
                entries.groupBy("patient_id").agg(
                    *(F.max(name).alias(name) for name in zero_counts)
                )
            )
            metrics = Observation()
            match_counts = materialize(
                lookup_join(records, requests, ["patient_id"], "semi")
                .groupBy("patient_id", _BUCKET_COLUMN)
                .agg(count("*").alias("n_found"))
                .observe(
                    metrics,
                    collect_set(_BUCKET_COLUMN).alias("buckets"),
                    F.sum(n_found).alias("rows"),
                )
            )
            patient_counts = requests.rows.join(
                match_counts, "patient_id", "left"
            ).fillna(0, ["n_pending", "n_found"])
            n_new = greatest(n_found - n_pending, lit(0))
            totals = (n_erased + n_new).alias("n_rows_erased"), (
                n_pending + n_new
            ).alias("n_pending")
            erasure_log.replace(patient_counts.select("patient_id", *totals))
            self._correct(
                lookup_join(records, requests, ["patient_id"], "anti"),
                metrics.get["buckets"],
            )
        erasure_log.replace(erasure_log.read().drop("n_pending"))
        log.info(
            "Erased %d rows for %d requested patients",
            metrics.get["rows"] or 0,
            requests.n_rows,
        )

    def remap_regions(self, chain: TransformChain) -> DataFrame:
        """Recompute ``region`` from the stored city using only the chain's Region step.

        Returns ``n_rows`` and ``n_patients`` for each pair of ``old_region`` and ``new_region``.
        """
        region_chain = chain.only("Region")
        if not region_chain.steps:
            raise ValueError("The transform list has no entry for Region")
        self._complete_correction()
        remapped = patients.apply_chain(
            self._table.read().withColumn("old_region", col("region")), region_chain
        )
        changed_bucket = when(
            ~col("new_region").eqNullSafe(col("old_region")), col(_BUCKET_COLUMN)
        )
        metrics = Observation()
        bucket_counts = materialize(
            remapped.groupBy(
                "old_region", col("region").alias("new_region"), _BUCKET_COLUMN
            )
            .agg(
                count("*").alias("n_rows"),
                count_distinct("patient_id").alias("n_patients"),
            )
            .observe(metrics, collect_set(changed_bucket).alias("buckets"))
        )
        self._correct(remapped.drop("old_region"), metrics.get["buckets"])
        # Each patient is in exactly one bucket, so the per-bucket distinct counts can be summed.
        return bucket_counts.groupBy("old_region", "new_region").agg(
            F.sum("n_rows").alias("n_rows"), F.sum("n_patients").alias("n_patients")
        )

    def _correct(self, df: DataFrame, buckets: list[int]) -> None:
        if buckets:
            replace_table(df.where(col(_BUCKET_COLUMN).isin(buckets)), self._saved_rows)
            files.write_text(
                self._table.spark, self._saved_buckets, json.dumps(buckets)
            )
            self._complete_correction()

    def _complete_correction(self) -> None:
        spark = self._table.spark
        if files.exists(spark, self._saved_buckets):
            staged_df = spark.read.parquet(self._saved_rows)
            self._table.replace_partitions(
                staged_df, json.loads(files.read_text(spark, self._saved_buckets))
            )
            replace_table(staged_df.limit(0), self._saved_rows)
