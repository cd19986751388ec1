"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Spark settings required to read and write Delta tables. The connector must be on the classpath.
_DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(name: str, with_delta: bool = False) -> SparkSession:
    """Start or join a session. Master, memory and ``spark.checkpoint.dir`` come from spark-submit."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        return active_session
    settings = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
    if with_delta:
        settings |= _DELTA_SETTINGS
    return (
        SparkSession.builder.appName(f"veilflow {name}")
        .config(map=settings)
        .getOrCreate()
    )


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def register_pickle_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they need not be installed on the executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
