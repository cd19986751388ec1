"""Enforce k-anonymity on location by buffering masked records until enough patients share it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from veilflow.operators.joins import lookup_join
from veilflow.operators.latest import top_n_per_key
from veilflow.operators.skew import shuffle_partitions
from veilflow.policy import Policy
from veilflow.sinks.output_table import OutputTable
from veilflow.storage.partitioned import PartitionedTable
from veilflow.storage.versioned import VersionedTable
from veilflow.storage.workspace import materialize, materialize_with_stats
from veilflow.streaming.batches import load_or_compute_batch

_QUASI_IDENTIFIERS = ["City", "PostCode"]
_BUCKET_COLUMN = "class_bucket"


def start_threshold_release(
    messages: DataFrame,
    policy: Policy,
    output: OutputTable,
    drain: bool = False,
    k: int = 5,
    n_buckets: int | None = None,
) -> StreamingQuery:
    """Append the buffered and future records of an equivalence class (city and postcode) once it has ``k`` patients.

    Two tables next to the output persist state between micro-batches: one stores up to ``k`` patients per class,
    the other the pending records. Records are buffered in a table rather than in per-class state because one
    patient can have any number of them. That table has ``n_buckets`` partitions, defaulting to the shuffle
    partition count on the first run. Each micro-batch appends its pending records and rewrites only the
    partitions it releases records from.
    """
    spark = messages.sparkSession
    output.require_parquet()
    class_table = VersionedTable(
        spark,
        output.companion(spark, output.beside("classes")).path,
        _QUASI_IDENTIFIERS,
    )
    pending_table = PartitionedTable(
        spark,
        output.companion(spark, output.beside("held")).path,
        _BUCKET_COLUMN,
        "int",
    )
    n_buckets = output.fixed_setting(
        spark, "class_buckets", n_buckets or shuffle_partitions(spark)
    )
    bucket = pmod(xxhash64(*_QUASI_IDENTIFIERS), lit(n_buckets)).cast("int")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch)
        observation = Observation()
        affected_classes = _get_affected_classes(
            incoming, class_table.read(batch_id - 1) if batch_id else None, k
        )
        affected_classes = materialize_with_stats(
            affected_classes.observe(
                observation,
                collect_set(when(col("frees_held"), bucket)).alias("buckets"),
            )
        )
        class_table.merge(
            affected_classes.rows.where(~col("was_open")).select(
                *_QUASI_IDENTIFIERS, "patients"
            ),
            batch_id,
        )
        buckets_to_rewrite = observation.get["buckets"]
        in_rewritten_bucket = col(_BUCKET_COLUMN).isin(buckets_to_rewrite)

        def add_release_flag(records: DataFrame) -> DataFrame:
            flagged = lookup_join(
                records,
                affected_classes.where("is_open", *_QUASI_IDENTIFIERS, "is_open"),
                _QUASI_IDENTIFIERS,
                nulls_match=True,
            )
            return flagged.fillna({"is_open": False})

        def compute_changes() -> DataFrame:
            # A replayed batch may append to the pending table twice, so ``arrival`` serves as the deduplication key.
            arrival_id = struct(
                lit(batch_id).cast("long").alias("batch"),
                monotonically_increasing_id().alias("row"),
            )
            pending = (
                add_release_flag(incoming)
                .where("NOT is_open")
                .withColumns({"arrival": arrival_id, _BUCKET_COLUMN: bucket})
            )
            if not buckets_to_rewrite:
                return pending
            return pending.unionByName(
                add_release_flag(
                    pending_table.read_partitions(buckets_to_rewrite).dropDuplicates(
                        ["arrival"]
                    )
                )
            )

        changes = load_or_compute_batch(spark, output, batch_id, compute_changes)
        released = (
            add_release_flag(incoming)
            .unionByName(changes.drop("arrival", _BUCKET_COLUMN))
            .where("is_open")
        )
        output.append_batch(released.drop("is_open"), batch_id)
        still_pending = changes.where("NOT is_open").drop("is_open")
        pending_table.replace_partitions(still_pending, buckets_to_rewrite)
        pending_table.append(
            pending_table.balanced(still_pending.where(~in_rewritten_bucket))
        )

    return output.write_batches(
        policy.deidentify(messages, "message_id"), write_batch, "append", drain
    )


def _get_affected_classes(
    incoming: DataFrame, stored_classes: DataFrame | None, k: int
) -> DataFrame:
    """Return the equivalence classes in ``incoming``, each with up to ``k`` ``patients``, including stored ones."""
    members = top_n_per_key(
        incoming.select(*_QUASI_IDENTIFIERS, "PatientId").distinct(),
        _QUASI_IDENTIFIERS,
        ["PatientId"],
        k,
    )
    affected_classes = members.groupBy(*_QUASI_IDENTIFIERS).agg(
        collect_list("PatientId").alias("patients")
    )
    if stored_classes is None:
        affected_classes = affected_classes.withColumn(
            "earlier", F.slice("patients", 1, 0)
        )
    else:
        # Spark applies the semi-join while scanning the stored classes, so only the affected ones are shuffled.
        batch_classes = materialize_with_stats(affected_classes)
        previous_state = lookup_join(
            stored_classes.withColumnRenamed("patients", "earlier"),
            batch_classes,
            _QUASI_IDENTIFIERS,
            "semi",
            nulls_match=True,
        )
        affected_classes = lookup_join(
            batch_classes.rows, previous_state, _QUASI_IDENTIFIERS, nulls_match=True
        )
        affected_classes = affected_classes.withColumn(
            "earlier", coalesce("earlier", array())
        )
    patients = F.slice(array_union("earlier", "patients"), 1, k)
    n_previous_patients = size("earlier")
    return affected_classes.select(
        *_QUASI_IDENTIFIERS,
        patients.alias("patients"),
        (n_previous_patients >= k).alias("was_open"),
        (size(patients) >= k).alias("is_open"),
        ((size(patients) >= k) & n_previous_patients.between(1, k - 1)).alias(
            "frees_held"
        ),
    )
