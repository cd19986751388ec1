"""Queries that run the LLM operators on a directory of ``documents``, ``benchmark`` and ``conversations`` tables.

Large outputs, such as token ids, are returned as checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from veilflow.llm import repetition
from veilflow.llm.corpus import read_table, sanitized_text
from veilflow.llm.decontamination import flag_contamination
from veilflow.llm.language import identify_language, train_language_model
from veilflow.llm.line_chunks import remove_repeated_chunks
from veilflow.llm.near_duplicates import group_near_duplicates
from veilflow.llm.packing import pack_documents
from veilflow.llm.secret_scan import BASE_DETECTORS, DETECTORS, scan_secrets
from veilflow.llm.sharding import write_shards
from veilflow.llm.token_files import read_token_files, write_token_files
from veilflow.llm.tokenizing import SharedTokenizer, tokenizer_file
from veilflow.storage.workspace import new_folder

N_SHARDS = 24
SEQUENCE_TOKENS = 1024


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 75% of their 5-word shingles and mark the first per cluster as kept."""
    return group_near_duplicates(_read_document_texts(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contamination(_read_document_texts(spark, data_dir), benchmark).drop(
        "text"
    )


def bit_packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to bit-packed token files, read them back and return a summary of each document."""
    output_dir = new_folder(spark, "tokens")
    tokenizer = SharedTokenizer(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)
    write_token_files(_read_document_texts(spark, data_dir), tokenizer, output_dir)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards with equal row counts, stratified by source, and return a summary of each written document."""
    output_dir = new_folder(spark, "shards")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    write_shards(docs, output_dir, N_SHARDS)
    shards = spark.read.schema(f"{docs.schema.toDDL()}, slot long, shard int").parquet(
        output_dir
    )
    text_bytes = sanitized_text().cast("binary")
    digests = (length(text_bytes).cast("long") + 8).alias("size"), crc32(
        text_bytes
    ).alias("text_crc32")
    strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return shards.select(
        "doc_id", *digests, strategy, "shard", "slot", grown_shard, "source"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a third of the documents from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out.alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs, model).drop("text", "lang")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    return piece_digests(packed_pieces(_read_document_texts(spark, data_dir))).drop(
        "ids"
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for credentials, adding an extra ``live`` span for each random-looking value with a single owner."""
    base_kinds = [detector.kind for detector in BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def make_span(start: Column, order: Column, kind: Column, end: Column) -> Column:
        return struct(
            start.alias("start"),
            order.alias("order"),
            kind.alias("kind"),
            end.alias("end"),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def get_value_spans(verdict: str) -> Column:
        """Return the spans of values with the given verdict, deduplicated across detectors."""
        findings = filter_findings("verdict", verdict)
        last_order = lit(len(DETECTORS))
        return array_distinct(
            transform(
                findings,
                lambda x: make_span(x.value_start, last_order, x.verdict, x.end),
            )
        )

    match_spans = transform(
        "findings", lambda x: make_span(x.start, x.detector_no, x.kind, x.end)
    )
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(sort_array(concat(match_spans, get_value_spans("live")))).alias(
            "spans"
        ),
        *(
            size(get_value_spans(name)).cast("long").alias(f"n_{name}")
            for name in ("live", "shared", "example")
        ),
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repetition metrics and filter result for each document."""
    scored = repetition.score_repetition(_read_document_texts(spark, data_dir))
    return scored.select(
        "doc_id",
        *repetition.COUNT_COLUMNS,
        "base_failed",
        "kept",
        "exceeded",
        *repetition.LIMITS,
    )


def deduplicated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that already appear in an earlier document."""
    return remove_repeated_chunks(_read_document_texts(spark, data_dir))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with the byte-level BPE vocabulary and pack them into sequences."""
    tokenizer = SharedTokenizer(
        docs.sparkSession, tokenizer_file("byte_bpe_50k.json"), end_id=0
    )
    return pack_documents(docs, tokenizer, SEQUENCE_TOKENS)


def piece_digests(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
