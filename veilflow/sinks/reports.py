"""Error reports for files and documents that a job could not process."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count

from veilflow.storage.plain import replace_table

log = logging.getLogger(__name__)


def report_problems(sources_df: DataFrame, path: str) -> int:
    """Overwrite the report with the rows whose ``outcome`` is not ``ok`` and return their count.

    There may be millions, so only the count is logged. Neither the report nor the log includes record contents.
    """
    observation = Observation()
    failed_df = sources_df.where(col("outcome") != "ok").drop("elements", "wrap_depth")
    replace_table(failed_df.observe(observation, count("*").alias("problems")), path)
    if observation.get["problems"]:
        log.error(
            "%d sources could not be used; each is listed in %s",
            observation.get["problems"],
            path,
        )
    return observation.get["problems"]
