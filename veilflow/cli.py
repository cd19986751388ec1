"""Command-line interface: ``python -m veilflow COMMAND`` or ``spark-submit veilflow/__main__.py COMMAND``.

The exit code is 0 on success, 1 if the job failed, 2 if it was rejected, and 3 if it finished but some files,
documents or uploads could not be processed, or a replica differs from its source table.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from veilflow import patients
from veilflow.config import ConfigError
from veilflow.learning import zones
from veilflow.operators.chain import TransformChain
from veilflow.plans import (
    loading,
    maintenance,
    patient_tables,
    publishing,
    purging,
    synthetic,
    uploading,
)
from veilflow.plans.stored_records import StoredRecords
from veilflow.policy import Policy
from veilflow.privacy import statistics
from veilflow.queries.catalog import all_queries
from veilflow.session import build_session
from veilflow.settings import Settings
from veilflow.sinks.json_files import write_array_files, write_json_lines
from veilflow.sinks.output_table import TABLE_FORMATS, CheckpointMismatch, OutputTable
from veilflow.sources import tables
from veilflow.sources.array_files import load_files
from veilflow.sources.dataset import SCHEMAS
from veilflow.sources.locations import parse_eligible_locations, request_lookups
from veilflow.sources.topic import stream_parquet
from veilflow.sources.transports import HttpTransport
from veilflow.storage import files
from veilflow.storage.plain import replace_table
from veilflow.storage.versioned import VersionedTable
from veilflow.streaming import (
    consumer,
    monitoring,
    opt_outs,
    quarantine,
    records,
    threshold,
)

log = logging.getLogger("veilflow")

EXIT_REJECTED = 2
EXIT_INCOMPLETE = 3

STREAM_JOBS = {
    "quarantine": quarantine.start_quarantining_consumer,
    "fill-city": consumer.start_city_filling_consumer,
    "distinct-records": records.start_distinct_records,
    "current-patients": records.start_current_patients,
    "threshold-release": threshold.start_threshold_release,
    "opt-out-matches": opt_outs.start_opt_out_matches,
    "without-opt-outs": opt_outs.start_consumer_without_opt_outs,
    "daily-counts": monitoring.start_daily_counts,
    "reject-alerts": monitoring.start_reject_alerts,
    "bursts": monitoring.start_bursts,
}


class Invocation(argparse.Namespace):
    """Parsed CLI arguments, with lazily initialized settings, policy and Spark session."""

    @cached_property
    def settings(self) -> Settings:
        return Settings(self.config)

    @cached_property
    def policy(self) -> Policy:
        policy = self.settings.policy if "config" in self else Policy.load()
        return (
            replace(policy, mask=TransformChain.load(self.transforms))
            if vars(self).get("transforms")
            else policy
        )

    @cached_property
    def spark(self) -> SparkSession:
        table_format = (
            self.settings.output.format
            if "config" in self
            else vars(self).get("format")
        )
        return build_session(self.command, with_delta=table_format == "delta")

    def read(self, path: str) -> DataFrame:
        return tables.read_table(self.spark, path, vars(self).get("format", "parquet"))


Argument = tuple[str, dict]
_commands: list[tuple[Callable[[Invocation], object], tuple[Argument, ...]]] = []


def argument(name: str, description: str, **options) -> Argument:
    return name, {"help": description, **options}


def command(*arguments: Argument):
    """Register a function as a subcommand of the same name. The function may return a count of failed inputs."""

    def register(handler):
        _commands.append((handler, arguments))
        return handler

    return register


CONFIG_ARG = argument("--config", "folder of JSON settings", required=True)
TABLE_ARG = argument("table", "path of the table")
DESTINATION_ARG = argument("destination", "path whose content is replaced")
REPORT_ARG = argument("report", "table for the findings, whose content is replaced")
RECORDS_ARG = argument("records", "table of exported records")
LOOKUPS_ARG = argument("lookups", "table of postcode lookup answers")
FORMAT_ARG = argument(
    "--format", "format of the table", choices=TABLE_FORMATS, default="parquet"
)
TRANSFORMS_ARG = argument(
    "--transforms", "transform list to use instead of the usual one"
)
DRAIN_ARG = argument("--drain", "stop once the topic is drained", action="store_true")
LOAD_RUN_ARG = argument(
    "--load-run", "number to store with the rows of this run", type=int
)


@command(CONFIG_ARG, DRAIN_ARG, LOAD_RUN_ARG)
def consume(call: Invocation) -> None:
    """Mask the topic's records and append them to the output table."""
    policy = call.policy
    topic = call.settings.topic
    output = call.settings.output
    consumer.start_consumer(
        topic.stream(call.spark), policy, output, call.drain, call.load_run
    ).awaitTermination()


@command(
    argument("job", "which job", choices=STREAM_JOBS),
    CONFIG_ARG,
    DRAIN_ARG,
    argument(
        "--side-input",
        "the table of lookups for fill-city, or of requests for the opt-out jobs",
    ),
    argument(
        "--busy-ids",
        "ids with very many messages",
        type=int,
        nargs="*",
        default=[opt_outs.PLACEHOLDER_ID],
    ),
)
def stream(call: Invocation) -> None:
    """Run the selected streaming job on the topic, writing to a separate table next to the output table."""
    policy, topic = call.policy, call.settings.topic
    main_output = call.settings.output
    output = OutputTable.remote(
        main_output.beside(call.job.replace("-", "_")), main_output.format
    )
    output = replace(output, interval=main_output.interval)

    def require_side_input() -> str:
        if not call.side_input:
            raise ConfigError(f"{call.job} needs --side-input")
        return call.side_input

    providers = {
        "locations": lambda: parse_eligible_locations(call.read(require_side_input())),
        "opt_outs": lambda: stream_parquet(
            call.spark, require_side_input(), SCHEMAS["opt_outs"]
        ),
        "excluded": lambda: call.read(require_side_input()),
        "quarantine_path": lambda: output.beside("rejected"),
        "busy_ids": lambda: call.busy_ids,
    }
    start_job = STREAM_JOBS[call.job]
    inputs = {
        name: providers[name]()
        for name in inspect.signature(start_job).parameters
        if name in providers
    }
    start_job(
        topic.stream(call.spark),
        policy=policy,
        output=output,
        drain=call.drain,
        **inputs,
    ).awaitTermination()


@command(CONFIG_ARG)
def publish_files(call: Invocation) -> int:
    """Publish the elements of the configured JSON array files."""
    settings = call.settings
    files_df = load_files(call.spark, settings.data_files)
    return publishing.publish_files(
        files_df, settings.topic, settings.output.beside("unusable_files")
    ).n_unusable


@command(CONFIG_ARG)
def publish_documents(call: Invocation) -> int:
    """Fetch the configured documents and publish their records."""
    settings = call.settings
    doc_ids = settings.document_ids(call.spark)
    report_path = settings.output.beside("unusable_documents")
    return publishing.publish_documents(
        doc_ids, settings.store, settings.topic, report_path
    ).n_unusable


@command(RECORDS_ARG, CONFIG_ARG)
def publish_records(call: Invocation) -> None:
    """Publish each row of an export."""
    publishing.publish_records(call.read(call.records), call.settings.topic)


@command(
    CONFIG_ARG,
    LOAD_RUN_ARG,
    argument("--load-only", "skip fetching and publishing", action="store_true"),
)
def scheduled_load(call: Invocation) -> int:
    """Run the daily incremental load: publish the documents, load new messages from the topic and exit."""
    settings = call.settings
    load_args = (settings.topic, call.policy, settings.output, call.load_run)
    if call.load_only:
        consumer.load_new_messages(call.spark, *load_args)
        return 0
    return loading.fetch_publish_and_load(
        settings.document_ids(call.spark), settings.store, *load_args
    ).n_unusable


@command(CONFIG_ARG)
def upload(call: Invocation) -> int:
    """Upload the configured files, skipping content already in the document store."""
    settings = call.settings
    paths = settings.output.beside("receipts"), settings.output.beside("unusable_files")
    return uploading.upload_files(
        load_files(call.spark, settings.data_files), settings.store, *paths
    ).n_unusable


@command(DESTINATION_ARG, CONFIG_ARG)
def files_to_replica(call: Invocation) -> int:
    """Upload the files, publish the documents, load the topic and replicate the table."""
    settings = call.settings
    pipeline_args = (
        settings.store,
        settings.topic,
        call.policy,
        settings.output,
        call.destination,
    )
    report = loading.files_to_replica(
        load_files(call.spark, settings.data_files), *pipeline_args
    )
    return report.upload.n_unusable + report.publication.n_unusable


@command(
    argument("url", "address that answers with a random postcode"),
    argument("table", "new table for the answers"),
    argument("-n", "number of requests", type=int, default=synthetic.DEFAULT_PATIENTS),
)
def fetch_lookups(call: Invocation) -> None:
    """Fetch postcode lookup responses for the generate command to sample locations from."""
    request_lookups(call.spark, call.url, call.n, HttpTransport()).write.parquet(
        call.table
    )


@command(
    LOOKUPS_ARG,
    DESTINATION_ARG,
    argument("-n", "number of patients", type=int, default=synthetic.DEFAULT_PATIENTS),
    argument("--seed", "seed of the random draws", type=int, default=0),
)
def generate(call: Invocation) -> None:
    """Generate synthetic patients and write them as JSON array files."""
    files.require_disjoint_paths(call.spark, call.lookups, call.destination)
    synthetic.generate_files(
        parse_eligible_locations(call.read(call.lookups)),
        call.destination,
        call.n,
        call.seed,
    )


@command(
    TABLE_ARG,
    FORMAT_ARG,
    argument("--rows", "number of rows", type=int, default=20),
    argument("--sort", "columns such as PatientId:desc City", nargs="+", default=[]),
    argument(
        "--all-columns",
        "open every file to find the columns that were added later",
        action="store_true",
    ),
    argument(
        "--uncommitted",
        "show the rows that failed writes left behind instead",
        action="store_true",
    ),
)
def preview(call: Invocation) -> None:
    """Show the first rows of a table."""
    if call.uncommitted:
        df = tables.scan_data_files(call.spark, call.table, call.format).where(
            "NOT is_committed"
        )
    else:
        df = tables.read_table(
            call.spark, call.table, call.format, call.all_columns or bool(call.sort)
        )
    tables.preview(df, call.rows, call.sort).show(call.rows, truncate=False)


@command(TABLE_ARG, DESTINATION_ARG, FORMAT_ARG)
def replicate(call: Invocation) -> None:
    """Copy a table's committed rows."""
    maintenance.replicate(call.spark, call.table, call.destination, call.format)


@command(TABLE_ARG, argument("copy", "path of its copy"), REPORT_ARG, FORMAT_ARG)
def verify(call: Invocation) -> int:
    """Report rows whose occurrence counts differ between a table and its replica."""
    for path in (call.table, call.copy):
        files.require_disjoint_paths(call.spark, path, call.report)
    replace_table(
        maintenance.diff_tables(call.spark, call.table, call.copy, call.format),
        call.report,
    )
    return call.spark.read.parquet(call.report).count()


@command(
    TABLE_ARG,
    DESTINATION_ARG,
    FORMAT_ARG,
    argument(
        "--file-bytes",
        "target size of a file",
        type=int,
        default=maintenance.DEFAULT_FILE_BYTES,
    ),
)
def compact(call: Invocation) -> None:
    """Write a compacted copy of a table, collapsing duplicate rows."""
    maintenance.compact(
        call.spark, call.table, call.destination, call.format, call.file_bytes
    )


@command(
    TABLE_ARG,
    DESTINATION_ARG,
    FORMAT_ARG,
    argument("--split-by", "column whose values each get a folder of array files"),
    argument(
        "--lines", "write one object per line instead of arrays", action="store_true"
    ),
)
def export(call: Invocation) -> None:
    """Export a table as JSON files."""
    df = call.read(call.table)
    files.require_disjoint_paths(call.spark, call.table, call.destination)
    if call.lines:
        write_json_lines(df, call.destination)
    else:
        write_array_files(df, call.destination, split_by=call.split_by)


@command(
    TABLE_ARG,
    CONFIG_ARG,
    TRANSFORMS_ARG,
    argument(
        "--days",
        "rebuild only these days",
        nargs=2,
        type=date.fromisoformat,
        metavar=("FIRST", "LAST"),
    ),
)
def backfill(call: Invocation) -> None:
    """Replay the topic in batch into a table partitioned by day."""
    policy = call.policy
    maintenance.backfill(
        call.settings.topic.replay(call.spark), policy, call.table, call.days
    )


@command(
    argument("rejected", "table of quarantined messages"),
    argument("table", "table of the result"),
    CONFIG_ARG,
)
def recover(call: Invocation) -> None:
    """Recover and mask records that were quarantined only because of a quoted id."""
    replace_table(
        quarantine.recover_quoted_ids(call.read(call.rejected), call.policy), call.table
    )


@command(RECORDS_ARG, DESTINATION_ARG, TRANSFORMS_ARG)
def store_records(call: Invocation) -> None:
    """Mask an export and store it in a table that the erase and remap commands can update."""
    masked_df = patients.masked(call.read(call.records), call.policy.mask)
    files.require_disjoint_paths(call.spark, call.records, call.destination)
    StoredRecords(call.spark, call.destination).write(masked_df)


@command(RECORDS_ARG, TABLE_ARG, TRANSFORMS_ARG)
def upsert(call: Invocation) -> None:
    """Mask an export and upsert it into a table with one row per patient."""
    patient_tables.upsert_patients(
        patients.masked(call.read(call.records), call.policy.mask), call.table
    )


@command(
    TABLE_ARG,
    argument("opt_outs", "table of requests"),
    argument("log", "table of rows erased per patient"),
)
def erase(call: Invocation) -> None:
    """Erase opted-out patients from stored records."""
    StoredRecords(call.spark, call.table).erase(call.read(call.opt_outs), call.log)


@command(
    argument("files", "an array file or a folder of them"),
    argument("opt_outs", "table of requests"),
    REPORT_ARG,
)
def purge(call: Invocation) -> int:
    """Remove opted-out patients from the raw JSON array files."""
    for path in (call.files, call.opt_outs):
        files.require_disjoint_paths(call.spark, path, call.report)
    replace_table(
        purging.purge_files(call.files, call.read(call.opt_outs)), call.report
    )
    return call.spark.read.parquet(call.report).where("n_kept IS NULL").count()


@command(
    TABLE_ARG, argument("transforms", "transform list with the corrected Region entry")
)
def remap(call: Invocation) -> None:
    """Recompute the regions of stored records and show the changes."""
    changes_df = StoredRecords(call.spark, call.table).remap_regions(call.policy.mask)
    changes_df.show(changes_df.count(), truncate=False)


@command(
    LOOKUPS_ARG,
    DESTINATION_ARG,
    argument("--zones", "number of zones", type=int, default=8),
)
def learn_zones(call: Invocation) -> None:
    """Learn geographic zones from the lookups, and save them as a mapping table for a Rollup."""
    files.require_disjoint_paths(call.spark, call.lookups, call.destination)
    locations_df = parse_eligible_locations(
        call.read(call.lookups), with_coordinates=True
    )
    zones.write_zone_mapping(
        zones.learn_zones(locations_df, call.zones), call.destination
    )


@command(
    RECORDS_ARG,
    LOOKUPS_ARG,
    argument(
        "release",
        "table of the counts; one that exists is kept, as fresh noise could be averaged away",
    ),
    argument("--epsilon", "privacy budget", type=float, default=1.0),
)
def release_counts(call: Invocation) -> None:
    """Publish differentially private counts of current patients per city and common disease."""
    current_df = patients.current(
        patients.masked(call.read(call.records)), "city", "disease"
    )
    statistics.release_noisy_counts(
        current_df,
        parse_eligible_locations(call.read(call.lookups)),
        call.release,
        call.epsilon,
    )


@command(
    argument(
        "query",
        "a name that the command queries lists",
        choices=all_queries(),
        metavar="query",
    ),
    argument("data", "folder of raw tables"),
    argument(
        "--output", "new table for the result; without it the first rows are shown"
    ),
)
def run(call: Invocation) -> None:
    """Run a report or other query on a directory of raw tables."""
    result_df = all_queries()[call.query](call.spark, call.data)
    if call.output:
        result_df.write.parquet(call.output)
    else:
        result_df.show(truncate=False)


@command(TABLE_ARG)
def superseded(call: Invocation) -> None:
    """List the directories that a versioned table no longer needs."""
    for folder in VersionedTable(call.spark, call.table).superseded_folders():
        print(folder)


@command()
def queries(call: Invocation) -> None:
    """List the available queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{inspect.getdoc(query)}")


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(
        prog="veilflow", description="Take in, mask and store patient records."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, arguments in _commands:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(function=handler)
        for name, options in arguments:
            subparser.add_argument(name, **options)
    call = parser.parse_args(argv, Invocation())

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return EXIT_INCOMPLETE if call.function(call) else 0
    except (ValueError, FileNotFoundError, CheckpointMismatch) as error:
        log.error("%s", error)
        return EXIT_REJECTED
