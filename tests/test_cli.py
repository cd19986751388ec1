import json

import pytest

from tests.folder_store import make_folder_transport
from tests.helpers import assert_equals_sql, row_multiset
from veilflow.cli import EXIT_INCOMPLETE, EXIT_REJECTED, STREAM_JOBS, main
from veilflow.policy import POLICY_FOLDER
from veilflow.queries.equivalents import get_query_sql
from veilflow.settings import Settings
from veilflow.sources import document_store
from veilflow.sources.tables import read_table


def write_config_files(folder, **files) -> list[str]:
    for name, content in files.items():
        (folder / f"{name}.json").write_text(json.dumps(content))
    return ["--config", str(folder)]


@pytest.fixture
def config(spark, tmp_path, monkeypatch):
    transport = make_folder_transport(tmp_path / "store")
    monkeypatch.setattr(document_store, "HttpTransport", lambda: transport)
    # Dummy access key, used only in tests.
    store_config = {
        "url": "https://store.invalid",
        "access_key": "made-up",
        "record_paths": ["record.record"],
    }
    return write_config_files(
        tmp_path,
        topic={
            "format": "parquet",
            "topic": f"{tmp_path}/topic",
            "data_file": f"{tmp_path}/incoming",
        },
        output={"base_dir": str(tmp_path)},
        store=store_config | {"document_ids": f"{tmp_path}/patients_receipts"},
    )


@pytest.fixture
def generated(config, tmp_path, awkward_dir):
    assert (
        main(
            [
                "generate",
                f"{awkward_dir}/location_responses.parquet",
                f"{tmp_path}/incoming",
                "-n",
                "30",
            ]
        )
        == 0
    )


def test_end_to_end_from_generated_files_to_compacted_replica(
    spark, config, generated, tmp_path, capsys
):
    table_path = f"{tmp_path}/patients"
    for args in (
        ["publish-files", *config],
        ["consume", "--drain", *config],
        ["upload", *config],
        ["scheduled-load", *config],
        ["publish-documents", *config],
        ["scheduled-load", "--load-only", *config],
        ["replicate", table_path, f"{tmp_path}/replica"],
        ["verify", table_path, f"{tmp_path}/replica", f"{tmp_path}/differences"],
        *[["compact", f"{tmp_path}/replica", f"{tmp_path}/compacted"]] * 3,
        [
            "export",
            f"{tmp_path}/compacted",
            f"{tmp_path}/export",
            "--split-by",
            "Region",
        ],
        [
            "backfill",
            f"{tmp_path}/days",
            "--transforms",
            str(POLICY_FOLDER / "coarse.json"),
            *config,
        ],
        ["preview", table_path, "--rows", "4", "--sort", "PatientId:desc"],
    ):
        assert main(args) == 0, args
    exported_records = [
        record
        for file in tmp_path.glob("export/*/part-*")
        for record in json.loads(file.read_bytes())
    ]
    assert row_multiset(
        (record["PatientId"], record["n_copies"]) for record in exported_records
    ) == row_multiset((patient_id, 3) for patient_id in range(1, 31))
    assert row_multiset(read_table(spark, f"{tmp_path}/days").select("City")) == {
        ("XXXXX",): 90
    }
    assert capsys.readouterr().out.count("|30 ") == 3
    assert main(["superseded", f"{tmp_path}/compacted"]) == 0
    assert capsys.readouterr().out.split() == [f"{tmp_path}/compacted/table_version=0"]


def test_malformed_file_sets_exit_code_without_aborting(
    spark, config, generated, tmp_path
):
    (tmp_path / "incoming" / "cut.json").write_text("[{")
    assert main(["files-to-replica", f"{tmp_path}/replica", *config]) == EXIT_INCOMPLETE
    assert read_table(spark, f"{tmp_path}/replica").count() == 30

    spark.range(1, 4).toDF("patient_id").write.parquet(f"{tmp_path}/requests")
    assert (
        main(
            [
                "purge",
                f"{tmp_path}/incoming",
                f"{tmp_path}/requests",
                f"{tmp_path}/purged",
            ]
        )
        == EXIT_INCOMPLETE
    )
    assert read_table(spark, f"{tmp_path}/purged").groupBy().sum(
        "n_removed", "n_kept"
    ).first() == (3, 27)


@pytest.mark.parametrize(
    "files",
    [
        {"schema": {"fields": [{"name": "PatientId", "type": "DateType"}]}},
        {"transforms": {"transforms": [{"name": "City", "type": "Scramble"}]}},
        {"output": {"target": "moon"}},
        {"topic": {"format": "pigeon", "topic": "patients"}},
        {"topic": {"format": "parquet", "topic": "/no/such/folder"}},
    ],
)
def test_rejects_invalid_config_before_writing(config, tmp_path, awkward_dir, files):
    write_config_files(
        tmp_path,
        topic={"format": "parquet", "topic": f"{awkward_dir}/topic_messages.parquet"},
    )
    assert (
        main(["consume", "--drain", *write_config_files(tmp_path, **files)])
        == EXIT_REJECTED
    )
    assert all(
        path.suffix == ".json" for path in tmp_path.rglob("*") if path.name != "store"
    )


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_each_streaming_job_writes_to_separate_table(
    spark, config, tmp_path, awkward_dir, job
):
    write_config_files(
        tmp_path,
        topic={"format": "parquet", "topic": f"{awkward_dir}/topic_messages.parquet"},
    )
    side_input = f"{awkward_dir}/{'opt_outs' if 'opt-out' in job else 'location_responses'}.parquet"
    assert main(["stream", job, "--drain", "--side-input", side_input, *config]) == 0
    assert not read_table(
        spark, f"{tmp_path}/patients_{job.replace('-', '_')}"
    ).isEmpty()


def test_streaming_job_rejects_unsupported_output_format(config, tmp_path, awkward_dir):
    topic = {"format": "parquet", "topic": f"{awkward_dir}/topic_messages.parquet"}
    write_config_files(
        tmp_path, topic=topic, output={"base_dir": str(tmp_path), "format": "delta"}
    )
    assert main(["stream", "daily-counts", "--drain", *config]) == EXIT_REJECTED
    assert not list(tmp_path.glob("patients*"))


def test_zones_and_noisy_counts_are_persisted_to_given_paths(
    spark, tmp_path, awkward_dir
):
    records_path, lookups_path = (
        f"{awkward_dir}/{name}.parquet"
        for name in ("patient_records", "location_responses")
    )
    assert main(["learn-zones", lookups_path, f"{tmp_path}/zones", "--zones", "2"]) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/zones").select("list_label").distinct().count()
        == 2
    )
    releases = []
    for _ in range(2):
        assert (
            main(["release-counts", records_path, lookups_path, f"{tmp_path}/counts"])
            == 0
        )
        releases.append(row_multiset(spark.read.parquet(f"{tmp_path}/counts")))
    assert releases[0] and releases[0] == releases[1]


def test_recovers_quoted_ids_from_quarantine(spark, config, tmp_path, awkward_dir):
    write_config_files(
        tmp_path,
        topic={"format": "parquet", "topic": f"{awkward_dir}/topic_messages.parquet"},
    )
    recovered_path = f"{tmp_path}/recovered"
    assert main(["stream", "quarantine", "--drain", *config]) == 0
    for _ in range(2):
        assert (
            main(
                [
                    "recover",
                    f"{tmp_path}/patients_quarantine_rejected",
                    recovered_path,
                    *config,
                ]
            )
            == 0
        )
    assert_equals_sql(
        spark.read.parquet(recovered_path),
        get_query_sql("recover_quoted_ids"),
        awkward_dir,
    )


def test_store_erase_remap_and_upsert_commands(spark, tmp_path, awkward_dir, capsys):
    records_path = f"{awkward_dir}/patient_records.parquet"
    table_path = f"{tmp_path}/stored"
    assert main(["store-records", records_path, table_path]) == 0
    assert (
        main(
            ["erase", table_path, f"{awkward_dir}/opt_outs.parquet", f"{tmp_path}/log"]
        )
        == 0
    )
    remaining_df = read_table(spark, table_path).drop("batch_id", "patient_bucket")
    assert_equals_sql(
        remaining_df, get_query_sql("erase_opted_out_patients"), awkward_dir
    )
    assert (
        main(["remap", table_path, str(POLICY_FOLDER / "corrected_regions.json")]) == 0
    )
    assert "old_region" in capsys.readouterr().out

    assert main(["upsert", records_path, f"{tmp_path}/current"]) == 0
    assert_equals_sql(
        read_table(spark, f"{tmp_path}/current"),
        get_query_sql("upsert_current_patients"),
        awkward_dir,
    )


def test_lists_and_runs_query(spark, tmp_path, awkward_dir, capsys):
    assert main(["queries"]) == 0
    assert "daily_intake_report" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "daily_intake_report",
                awkward_dir,
                "--output",
                f"{tmp_path}/report",
            ]
        )
        == 0
    )
    assert_equals_sql(
        read_table(spark, f"{tmp_path}/report"),
        get_query_sql("daily_intake_report"),
        awkward_dir,
    )


def test_hosted_store_reads_access_key_from_environment(spark, tmp_path, monkeypatch):
    # Dummy access key, used only in tests.
    monkeypatch.setenv("STORE_KEY", "made-up")
    write_config_files(
        tmp_path,
        store={
            "url": "https://store.invalid",
            "access_key": {"env": "STORE_KEY"},
            "document_ids": ["a"],
            "retries": 5,
        },
    )
    settings = Settings(tmp_path)
    assert (settings.store.access_key, settings.store.transport.retries) == (
        "made-up",
        5,
    )
    assert row_multiset(settings.document_ids(spark)) == row_multiset([("a",)])
