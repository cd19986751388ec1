"""Tests for file, document store and topic I/O. All records, keys and store responses are synthetic."""

import io
import json
import logging
import pickle
import tracemalloc
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import requests
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf, when

from tests.folder_store import make_folder_transport
from tests.helpers import row_multiset, physical_plan, record, session_settings
from tests.plain_python import same_json, parse_strict_json
from veilflow.operators.envelopes import explode_elements, unwrap_envelopes
from veilflow.operators.skew import TASK_BYTES_CONF
from veilflow.plans import loading, publishing, purging, unpacking, uploading
from veilflow.sinks.json_files import write_array_files
from veilflow.sinks.output_table import OutputTable
from veilflow.sources.array_files import load_files, read_exported_arrays
from veilflow.sources.dataset import SCHEMAS, Dataset
from veilflow.sources.document_store import DocumentStore
from veilflow.sources.folders import FileListing
from veilflow.sources.locations import parse_eligible_locations, request_lookups
from veilflow.sources.tables import read_table
from veilflow.sources.topic import FolderTopic
from veilflow.sources.transports import Response, HttpTransport, Request, RequestSender
from veilflow.streaming.consumer import load_new_messages

ACCESS_KEY = "made-up-access-key"
URL = "https://store.invalid/docs"
ELEMENTS = [record(), record("2", Age=1.0), record(), None, "record", [record()], {}]
EXPECTED_MESSAGES = sorted(map(same_json, parse_strict_json(json.dumps(ELEMENTS))))


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(f"{tmp_path}/topic")


@pytest.fixture
def folder(tmp_path):
    contents = {
        "a b+c%41é.json": json.dumps(ELEMENTS, indent=4),
        "sub/none.json": "[]",
        "cut.json": '[{"a": 1}, {',
        "zero.json": "",
    }
    for name, content in contents.items():
        path = tmp_path / "in box" / name
        path.parent.mkdir(exist_ok=True, parents=True)
        path.write_text(content, encoding="utf-8", newline="\r\n")
    return str(tmp_path / "in box")


def read_published_messages(spark, topic):
    return sorted(
        same_json(parse_strict_json(row.value)) for row in topic.replay(spark).collect()
    )


def doc_ids(spark, *ids):
    return spark.createDataFrame(zip(ids), "doc_id string")


def test_publish_skips_record_validation_and_reports_unreadable_files(
    spark, folder, topic, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "veilflow"):
        result = publishing.publish_files(
            load_files(spark, folder), topic, f"{tmp_path}/report"
        )
    assert result == publishing.PublishResult(len(ELEMENTS), 2)
    assert read_published_messages(spark, topic) == EXPECTED_MESSAGES
    assert row_multiset(read_table(spark, f"{tmp_path}/report")) == row_multiset(
        [("cut.json", "unreadable"), ("zero.json", "unreadable")]
    )
    assert "Published 7 messages" in caplog.text and "Ada" not in caplog.text


def test_loads_files_from_manifest_and_reports_missing_files(
    spark, folder, policy, tmp_path
):
    manifest_df = spark.createDataFrame(
        [(1, "a b+c%41é.json"), (2, "gone.json"), (3, "zero.json")],
        "file_id long, file_name string",
    )
    records_df = unpacking.extract_file_records(
        load_files(spark, folder, manifest_df), policy, f"{tmp_path}/report"
    )
    patient_ids = [1, None, 1, None, None, None, None]
    assert row_multiset(
        records_df.select("file_id", "element_no", "PatientId")
    ) == row_multiset((1, *item) for item in enumerate(patient_ids))
    assert row_multiset(read_table(spark, f"{tmp_path}/report")) == row_multiset(
        [(2, "missing"), (3, "unreadable")]
    )


def test_loads_single_file_and_raises_if_missing(spark, folder):
    assert row_multiset(load_files(spark, f"{folder}/sub/none.json")) == row_multiset(
        [("none.json", "[]")]
    )
    with pytest.raises(FileNotFoundError):
        load_files(spark, f"{folder}/gone.json")


def test_load_skips_only_writer_metadata_and_temp_files(spark, tmp_path):
    data_files = ["_export.json", ".export.json", "_old/a:b*.json"]
    for name in [*data_files, "_SUCCESS", ".part-0.json.crc", "_temporary/part-0.json"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("[1]")
    assert dict(load_files(spark, str(tmp_path)).collect()) == dict.fromkeys(
        data_files, "[1]"
    )


def test_reuploads_file_only_when_content_changes(spark, tmp_path):
    file = tmp_path / "records.json"
    paths = (f"{tmp_path}/receipts", f"{tmp_path}/report")
    store = DocumentStore(URL, ACCESS_KEY, make_folder_transport(tmp_path / "store"))
    n_stored = []
    for records in ([record(1)], [record(1)], [record(2)], [record(1)]):
        file.write_text(json.dumps(records))
        n_stored.append(
            uploading.upload_files(
                load_files(spark, str(file)), store, *paths
            ).n_stored_records
        )
    assert n_stored == [1, 0, 1, 1]
    receipts_df = read_table(spark, paths[0])
    assert row_multiset(receipts_df.select("upload_run", "is_current")) == row_multiset(
        [(1, False), (3, False), (4, True)]
    )
    assert uploading.get_current_doc_ids(receipts_df).count() == 1


def test_purge_removes_only_opted_out_patient_records(spark, tmp_path):
    purged = [
        '{"PatientId":7}',
        '{"PatientId":"7"}',
        '{"PatientId":1,"PatientId":-4294967296}',
    ]
    retained = [
        '{"PatientId":7.0}',
        '{"PatientId":"07"}',
        '{"PatientId":7,"PatientId":null}',
        '[{"PatientId":7}]',
        "7",
    ]
    retained += [
        '{"Carer":{"PatientId":7},"Weight":0.12345678901234567890123}',
        "null",
        json.dumps(purged[0]),
    ]
    arrays = {
        "mixed": [retained[0], *purged, *retained[1:]],
        "emptied": purged,
        "other": retained,
        "cut": [*purged, "{"],
    }
    for name, elements in arrays.items():
        (tmp_path / name).write_text(f"[{', '.join(elements)}]")
    opt_outs_df = spark.createDataFrame(zip([7, 7, -(2**32), None]), "patient_id long")

    assert row_multiset(
        purging.purge_files(str(tmp_path), opt_outs_df)
    ) == row_multiset(
        [
            ("mixed", "rewritten", 3, 8),
            ("emptied", "rewritten", 3, 0),
            ("other", "untouched", 0, 8),
        ]
        + [("cut", "unreadable", None, None)]
    )
    after = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert (
        after.keys() == arrays.keys()
        and after["emptied"] == "[]"
        and after["other"] == f"[{', '.join(retained)}]"
    )
    assert same_json(parse_strict_json(after["mixed"])) == same_json(
        parse_strict_json(after["other"])
    )
    assert (
        purging.purge_files(str(tmp_path), opt_outs_df)
        .where("outcome = 'rewritten'")
        .isEmpty()
    )


def test_fetches_documents_with_access_key_and_reports_failures(
    spark, topic, tmp_path, caplog
):
    envelope = json.dumps({"record": ELEMENTS})
    responses = {
        "a%2Fb": (200, envelope),
        "cached": (203, envelope),
        "cut": (200, envelope[:-1]),
        "twice": (200, json.dumps({"record": {"record": ELEMENTS}})),
    }

    def transport(request):
        assert (request.method, request.headers) == (
            "GET",
            {"X-Master-Key": ACCESS_KEY},
        )
        doc_id = request.url.removeprefix(f"{URL}/").removesuffix("/latest")
        if doc_id not in responses:
            raise TimeoutError
        return Response(*responses[doc_id])

    store = DocumentStore(URL, ACCESS_KEY, transport)
    ids_df = doc_ids(spark, "a/b", "a/b", "cached", "cut", "twice", "slow", None)
    with caplog.at_level(logging.INFO, "veilflow"):
        assert publishing.publish_documents(
            ids_df, store, topic, f"{tmp_path}/report"
        ) == publishing.PublishResult(7, 4)
    assert read_published_messages(spark, topic) == EXPECTED_MESSAGES
    assert row_multiset(read_table(spark, f"{tmp_path}/report")) == row_multiset(
        [
            ("cached", 203, "http_error"),
            ("cut", 200, "bad_body"),
            ("twice", 200, "no_array"),
            ("slow", None, "no_answer"),
        ]
    )
    assert ACCESS_KEY not in caplog.text + repr(store) + physical_plan(
        store.fetch(ids_df)
    )


def test_fetch_parallelism_uses_all_cores_and_scales_with_id_count(spark):
    def transport(request):
        return Response(200, str(TaskContext.get().partitionId()))

    store = DocumentStore(URL, ACCESS_KEY, transport, fetches_per_task=100)
    n_cores = spark.sparkContext.defaultParallelism
    for n_ids, n_tasks in ((50 * n_cores, n_cores), (300 * n_cores, 3 * n_cores)):
        responses = store.fetch(
            spark.range(n_ids).select(col("id").cast("string").alias("doc_id"))
        ).collect()
        assert len({response.body for response in responses}) == n_tasks


def test_upload_retries_only_files_without_document_id(spark, tmp_path):
    request_log = tmp_path / "posts.txt"
    paths = (f"{tmp_path}/receipts", f"{tmp_path}/report")
    files_df = spark.createDataFrame(
        [(1, "[1.0, null]"), (2, "[]"), (3, "[]"), (4, "{}")],
        "file_id long, content string",
    )

    def make_store(*accepted_ids):
        def transport(request):
            file_id = request.headers["Idempotency-Key"]
            assert (request.method, request.url) == ("POST", URL)
            assert request.headers["Content-Type"] == "application/json"
            assert request.headers["X-Master-Key"] == ACCESS_KEY
            with request_log.open("a") as log_file:
                log_file.write(f"{file_id} {request.body}\n")
            return Response(
                201 if file_id in accepted_ids else 500,
                json.dumps({"metadata": {"id": f"doc{file_id}"}}),
            )

        return DocumentStore(URL, ACCESS_KEY, transport)

    assert uploading.upload_files(
        files_df, make_store("1"), *paths
    ) == uploading.UploadResult(1, 3, 1, 2)
    assert (
        uploading.upload_files(files_df, make_store("1", "2"), *paths).n_unusable == 2
    )
    receipts_df = read_table(spark, paths[0]).select(
        "file_id", "n_records", "attempts", "status", "doc_id", "is_stored"
    )
    assert row_multiset(receipts_df) == row_multiset(
        [
            (1, 2, 1, 201, "doc1", True),
            (2, 0, 2, 201, "doc2", True),
            (3, 0, 2, 500, None, False),
        ]
    )
    assert sorted(request_log.read_text().splitlines()) == [
        '1 {"record":[1.0, null]}',
        *['2 {"record":[]}'] * 2,
        *['3 {"record":[]}'] * 2,
    ]


def test_scheduled_runs_republish_but_load_retries_are_idempotent(
    spark, policy, topic, tmp_path
):
    body = json.dumps({"record": ELEMENTS})
    output = OutputTable.local(str(tmp_path))
    store = DocumentStore(URL, ACCESS_KEY, lambda request: Response(200, body))
    for load_run in (1, 2):
        loading.fetch_publish_and_load(
            doc_ids(spark, "a"), store, topic, policy, output, load_run
        )
        load_new_messages(spark, topic, policy, output, load_run)
    assert row_multiset(
        output.read(spark).select("PatientId", "load_run")
    ) == row_multiset([(1, 1), (1, 1), (1, 2), (1, 2)])


def test_request_lookups_returns_location_responses_table(spark):
    body = json.dumps(
        {
            "result": {
                "country": "Wales",
                "admin_district": "Cardiff",
                "postcode": "QA1 2BC",
            }
        }
    )
    responses_df = request_lookups(
        spark, "https://lookup.invalid/random", 3, lambda request: Response(200, body)
    )
    assert (
        responses_df.dtypes
        == spark.createDataFrame([], SCHEMAS["location_responses"]).dtypes
    )
    assert row_multiset(parse_eligible_locations(responses_df)) == row_multiset(
        (i, "Wales", "Cardiff", "QA1 2BC") for i in (1, 2, 3)
    )


def test_http_transport_sets_timeout_and_does_not_follow_redirects(monkeypatch):
    calls = []

    def send(adapter, request, timeout, **kwargs):
        calls.append((request.method, request.body, request.headers["X-Key"], timeout))
        assert adapter.max_retries.is_retry(
            "GET", 503
        ) and not adapter.max_retries.is_retry("POST", 503)
        response = requests.Response()
        response.status_code, response.raw, response.request = (
            307,
            io.BytesIO("é".encode()),
            request,
        )
        response.url, response.headers["Location"] = (
            request.url,
            "https://elsewhere.invalid/",
        )
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    transport = pickle.loads(pickle.dumps(HttpTransport(timeout_seconds=3)))
    assert transport(Request("POST", URL, {"X-Key": ACCESS_KEY}, "ü")) == Response(
        307, "é"
    )
    assert calls == [("POST", "ü".encode(), ACCESS_KEY, 3)]


def test_posts_large_body_without_decoding(monkeypatch):
    body = ("𠄇" + "x" * 10_000_000).encode()
    matches = []

    def send(adapter, request, **kwargs):
        matches.append(request.body == body)
        raise TimeoutError

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", send)
    batch = pa.record_batch(
        {
            "url": [URL],
            "request_id": ["1"],
            "request_body": pa.array([body], pa.string()),
        }
    )
    tracemalloc.start()
    try:
        list(RequestSender(HttpTransport(), "POST", {}, 1)([batch]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert matches == [True] and peak_bytes < 1.5 * len(body)


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_each_request_is_sent_with_its_own_body(text_type):
    bodies = [body for i in range(50) for body in (f"é𠄇{i}", None, "")]
    urls = pa.array([URL] * len(bodies), text_type)
    batch = pa.record_batch(
        {"url": urls, "request_id": urls, "request_body": pa.array(bodies, text_type)}
    )
    echo_sender = RequestSender(
        lambda request: Response(200, request.body), "POST", {}, 4
    )
    assert pa.Table.from_batches(echo_sender([batch]))["body"].to_pylist() == bodies


def test_reads_large_file_without_extra_copy(spark, tmp_path, monkeypatch):
    contents = {"small": b"[1]", "large": b" " * 20_000_000, "zero": b"", "gone": None}
    for name in ("small", "large", "zero"):
        (tmp_path / name).write_bytes(contents[name])
    listing = FileListing.of(spark, str(tmp_path))
    monkeypatch.setattr(
        type(listing.entries), "mapInArrow", lambda df, func, schema: func
    )
    read_files = listing.read(listing.entries)

    allocated_before = pa.total_allocated_bytes()
    result = pa.Table.from_batches(
        read_files([pa.record_batch({"file_name": list(contents)})])
    )
    assert pa.total_allocated_bytes() - allocated_before < 1_000_000
    assert dict(zip(*result.to_pydict().values())) == contents


def test_envelope_round_trip_preserves_all_records(spark, awkward_dir, as_if_huge):
    records_df = Dataset(spark, awkward_dir).records()
    responses_df = uploading.build_record_envelopes(records_df, size=7).select(
        "body", lit(200).alias("status")
    )
    unwrapped = (
        json.loads(row.payload).values()
        for row in explode_elements(unwrap_envelopes(responses_df)).collect()
    )
    assert row_multiset(unwrapped) == row_multiset(
        records_df.drop("record_id", "batch_id", "recorded_at")
    )


def test_export_overwrites_with_bounded_files_partitioned_by_region(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", None)
    region = (
        when(col("id") % 10 == 0, None)
        .when(col("id") % 10 < 8, "South & West/Wales")
        .otherwise("North")
    )
    note = lit('"é"\n𠄇\\\x01\x02\x03')
    df = spark.range(250, numPartitions=3).select(
        "id", region.alias("Region"), note.alias("Note")
    )
    write_array_files(
        df.withColumn("Region", lit("Old")), str(tmp_path), split_by="Region"
    )
    write_array_files(df, str(tmp_path), per_file=20, split_by="Region")

    arrays = {
        path: json.loads(path.read_text(encoding="utf-8"))
        for path in Path(tmp_path).glob("*/part-*.json")
    }
    assert all(1 <= len(array) <= 20 for array in arrays.values())
    assert (
        len(
            {
                (path.parent, item["Region"])
                for path, array in arrays.items()
                for item in array
            }
        )
        == 3
    )
    assert row_multiset(
        read_exported_arrays(spark, str(tmp_path), df.schema)
    ) == row_multiset(df)


@pytest.mark.parametrize("split_by", ["Region", None])
def test_export_task_size_stays_bounded_as_input_grows(spark, tmp_path, split_by):
    for n_rows in (1_000, 5_000):
        df = spark.range(n_rows, numPartitions=1).withColumns(
            {"Region": lit("North"), "Note": lit("x" * 150)}
        )
        with session_settings(spark, {TASK_BYTES_CONF: "40000"}):
            write_array_files(df, str(tmp_path), per_file=100, split_by=split_by)

        rows_per_task = Counter()
        for path in tmp_path.rglob("part-*.json"):
            rows_per_task[path.name.split("-")[1]] += len(json.loads(path.read_text()))
        assert max(rows_per_task.values()) <= 300
        assert row_multiset(
            read_exported_arrays(spark, str(tmp_path), df.schema)
        ) == row_multiset(df)


def test_export_writes_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(2_000, numPartitions=4).withColumn("Ward", col("id") % 40)
    with session_settings(spark, {TASK_BYTES_CONF: "4000"}):
        write_array_files(df, str(tmp_path), split_by="Ward")
    assert [
        len(json.loads(path.read_text())) for path in tmp_path.glob("*/part-*.json")
    ] == [50] * 40


def test_export_evaluates_each_record_once_and_leaves_nothing_cached(spark, tmp_path):
    n_computed = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(value):
        n_computed.add(1)
        return str(value)

    write_array_files(
        spark.range(100).select(count_calls("id").alias("Note")), str(tmp_path)
    )
    assert n_computed.value == 100
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_small_unpartitioned_export_writes_single_file(spark, tmp_path):
    write_array_files(spark.range(30), str(tmp_path))
    assert [len(json.loads(path.read_text())) for path in tmp_path.glob("part-*")] == [
        30
    ]


def test_export_preserves_duplicates_nulls_and_empty_strings(spark, tmp_path):
    rows = [
        (1, 'a "b"\n𠄇', "North"),
        (1, 'a "b"\n𠄇', "North"),
        (2, "", ""),
        (None, None, None),
    ]
    df = spark.createDataFrame(rows, "PatientId long, City string, Region string")
    for export_df in (df, df.limit(0)):
        write_array_files(export_df, str(tmp_path), split_by="Region")
        assert row_multiset(
            read_exported_arrays(spark, str(tmp_path), df.schema)
        ) == row_multiset(export_df)
