"""Check that stateful streaming jobs match their SQL equivalents regardless of arrival order, batch size or crashes."""

from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tests.helpers import START, assert_equals_sql, make_messages_df, record
from veilflow.queries.equivalents import get_query_sql
from veilflow.sinks.output_table import CheckpointMismatch, OutputTable
from veilflow.sources.dataset import SCHEMAS, Dataset
from veilflow.sources.tables import read_table
from veilflow.sources.topic import FolderTopic, stream_parquet
from veilflow.storage import files
from veilflow.streaming import monitoring, opt_outs, quarantine, records, threshold

N_BATCHES = 4

JOBS = {
    "stream_distinct_records": records.start_distinct_records,
    "stream_current_patients": records.start_current_patients,
    "stream_daily_region_counts": monitoring.start_daily_counts,
    "stream_reject_alerts": monitoring.start_reject_alerts,
    "stream_publish_bursts": monitoring.start_bursts,
    "stream_threshold_release": threshold.start_threshold_release,
}


class StreamHarness:
    """Run a streaming job from an input topic to an output table, with optional crash injection."""

    def __init__(self, spark, policy, base_dir):
        self.spark, self.policy = spark, policy
        self.topic = FolderTopic(f"{base_dir}/topic", {"maxFilesPerTrigger": 1})
        self.output = OutputTable.local(str(base_dir))

    def send(self, messages_df):
        messages_df.coalesce(1).write.mode("append").parquet(self.topic.name)

    def run(self, start, **kwargs):
        messages_df = self.topic.stream(self.spark)
        start(
            messages_df, policy=self.policy, output=self.output, drain=True, **kwargs
        ).awaitTermination()

    def crash(self, start, after_commit: bool, **kwargs):
        """Run the job and crash it just before or after its next commit to the output table or its journal."""
        output_paths = (f"{self.output.path}/", f"{self.output.checkpoint}/journal/")

        def inject_crash(commit):
            def commit_and_crash(spark, *args):
                is_output = any(path in arg for path in output_paths for arg in args)
                if after_commit or not is_output:
                    commit(spark, *args)
                if is_output:
                    raise OSError("made-up crash")

            return commit_and_crash

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for name in ("write_text", "rename"):
                patch.setattr(files, name, inject_crash(getattr(files, name)))
            self.run(start, **kwargs)

    def run_with_crashes(self, start, messages_df, **kwargs):
        """Send the messages in out-of-order batches, crashing before a commit, after it, and after all of a batch's writes."""
        batches = [
            select_batch(messages_df, "message_id", batch_id)
            for batch_id in range(N_BATCHES)
        ]
        self.send(batches[0])
        self.run(start, **kwargs)
        self.send(batches[1])
        self.crash(start, after_commit=False, **kwargs)
        self.crash(start, after_commit=True, **kwargs)
        for batch_df in batches[2:]:
            self.send(batch_df)
        with after_each_batch(fail), pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            self.run(start, **kwargs)
        self.run(start, **kwargs)


def fail(*_):
    raise OSError("made-up crash")


@contextmanager
def after_each_batch(action):
    """Call ``action(output, batch_id)`` after each batch is written, before Spark commits it to the checkpoint."""
    original_write_batches = OutputTable.write_batches

    def patched_write_batches(output, df, write, *args):
        def write_and_run_action(batch_df, batch_id):
            write(batch_df, batch_id)
            action(output, batch_id)

        return original_write_batches(output, df, write_and_run_action, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(OutputTable, "write_batches", patched_write_batches)
        yield


def select_batch(df, key, batch_id):
    return df.where(pmod(F.hash(key), lit(N_BATCHES)) == batch_id)


@pytest.fixture
def rig(spark, policy, tmp_path):
    return StreamHarness(spark, policy, tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_output_matches_sql_despite_out_of_order_arrival_and_crashes(
    spark, rig, awkward_dir, name
):
    rig.run_with_crashes(
        JOBS[name], Dataset(spark, awkward_dir).table("topic_messages")
    )
    readers = {
        "stream_reject_alerts": monitoring.read_alerts,
        "stream_publish_bursts": monitoring.read_bursts,
    }
    result_df = (
        readers[name](spark, rig.output) if name in readers else rig.output.read(spark)
    )
    assert not result_df.isEmpty()
    assert_equals_sql(result_df, get_query_sql(name), awkward_dir)


def test_new_stream_cannot_reuse_non_empty_quarantine(spark, policy, rig, tmp_path):
    rig.send(make_messages_df(spark, [None]))
    rig.run(
        quarantine.start_quarantining_consumer, quarantine_path=f"{tmp_path}/rejected"
    )
    other_output = OutputTable.local(f"{tmp_path}/other")
    with pytest.raises(CheckpointMismatch):
        quarantine.start_quarantining_consumer(
            rig.topic.stream(spark), policy, other_output, f"{tmp_path}/rejected"
        )


def test_opt_outs_match_regardless_of_arrival_order(spark, rig, awkward_dir, tmp_path):
    dataset = Dataset(spark, awkward_dir)
    requests_dir = f"{tmp_path}/requests"
    for batch_id in range(N_BATCHES):
        rig.send(select_batch(dataset.table("topic_messages"), "message_id", batch_id))
        new_df, duplicates_df = (
            select_batch(dataset.table("opt_outs"), "request_id", i)
            for i in (batch_id, 0)
        )
        new_df.union(duplicates_df).write.mode("append").parquet(requests_dir)
        rig.run(
            opt_outs.start_opt_out_matches,
            opt_outs=stream_parquet(spark, requests_dir, SCHEMAS["opt_outs"]),
        )
    assert not rig.output.read(spark).isEmpty()
    assert_equals_sql(
        rig.output.read(spark), get_query_sql("stream_opt_out_matches"), awkward_dir
    )


def test_equivalence_class_is_held_until_fifth_distinct_patient(spark, rig):
    batches = [[1, 1, 1, 1, 1, 2], [2, 3, 4], [5], [1]]
    first_id = 0
    counts = []
    for patient_ids in batches:
        rig.send(
            make_messages_df(
                spark,
                [record(patient_id, city=None) for patient_id in patient_ids],
                first_id,
            )
        )
        rig.run(threshold.start_threshold_release)
        first_id += len(patient_ids)
        counts.append(
            tuple(
                spark.read.parquet(path).count()
                for path in (rig.output.path, rig.output.beside("held"))
            )
        )
    assert counts == [(0, 6), (0, 9), (10, 0), (11, 0)]


def test_rows_written_per_batch_do_not_grow_with_history(spark, policy, rig, tmp_path):
    """Each daily batch adds ten equivalence classes that never reach the threshold and releases one held from the previous day."""
    n_batches = 20
    seen_files = set()
    rows_written = Counter()
    for day in range(n_batches):
        patient_cities = [
            *((1, f"lonely {day} {i}") for i in range(10)),
            (5, f"open {day - 1}"),
        ]
        patient_cities += [(patient_id, f"open {day}") for patient_id in range(1, 5)]
        rig.send(
            make_messages_df(
                spark,
                [record(patient_id, city=city) for patient_id, city in patient_cities],
                1_440 * day + 600,
            )
        )

    def count_new_rows(output, batch_id):
        new_files = (
            set(Path(output.path).parent.glob("patients*/**/*.parquet")) - seen_files
        )
        seen_files.update(new_files)
        for file in new_files:
            table = "/".join(file.relative_to(tmp_path).parts[:2])
            rows_written[table, batch_id >= n_batches / 2] += pq.read_metadata(
                file
            ).num_rows

    jobs = {
        "release": partial(threshold.start_threshold_release, n_buckets=256),
        "bursts": monitoring.start_bursts,
        "counts": monitoring.start_daily_counts,
    }
    with after_each_batch(count_new_rows):
        outputs = {name: OutputTable.local(f"{tmp_path}/{name}") for name in jobs}
        for query in [
            start(rig.topic.stream(spark), policy, outputs[name], True)
            for name, start in jobs.items()
        ]:
            query.awaitTermination()
    for table in ("release/patients", "release/patients_held", "bursts/patients"):
        assert 0 < rows_written[table, True] <= 1.25 * rows_written[table, False], table
    assert (
        spark.read.parquet(outputs["release"].beside("held")).count()
        == 10 * n_batches + 5
    )
    assert (
        outputs["bursts"].read(spark).count()
        == outputs["counts"].read(spark).count()
        == n_batches
    )


def test_late_message_merges_two_bursts(spark, rig):
    def send_and_get_burst_sizes(*minutes):
        rows = [
            (minute, 0, minute, START + timedelta(minutes=minute), None)
            for minute in minutes
        ]
        rig.send(spark.createDataFrame(rows, SCHEMAS["topic_messages"]))
        rig.run(monitoring.start_bursts)
        return sorted(row.n_messages for row in rig.output.read(spark).collect())

    assert send_and_get_burst_sizes(0, 20) == [1, 1]
    assert send_and_get_burst_sizes(10) == [3]


def test_late_messages_can_retract_alerts(spark, rig):
    def send_and_count_alerts(payloads):
        rig.send(
            make_messages_df(spark, payloads).withColumn(
                "sent_at", lit(START.isoformat()).cast("timestamp_ntz")
            )
        )
        rig.run(monitoring.start_reject_alerts)
        return monitoring.read_alerts(spark, rig.output).count()

    assert send_and_count_alerts([None] * 3 + [record()] * 7) == 4
    assert send_and_count_alerts([record()] * 5) == 0
