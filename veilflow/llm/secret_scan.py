"""Detect credentials in text and use their ownership to estimate whether they are real.

A key shared by many owners is treated as a documentation example. A random-looking key with a single owner
may be a live credential.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from veilflow.functions.text import column
from veilflow.llm.corpus import sanitized_text
from veilflow.operators.joins import lookup_join
from veilflow.storage.workspace import materialize


@dataclass(frozen=True)
class Detector:
    """A regex for one kind of secret.

    Group ``value_group`` captures the value and must end the match. Values shorter than ``min_value_chars``
    are ignored.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_value_chars: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_value_chars=12,
    ),
    Detector("access", r"AKIA[A-Z0-9]{14,}"),
    Detector("hex", r"[0-9a-f]{16,}"),
)
# Documented token prefixes of common code hosting, chat, payment and cloud services.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "prefixed", r"(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{20,}"
    ),
)

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your|xxxx|123456|abcdefg"
)
_MIN_DISTINCT_CHARS = 8


def scan_secrets(
    docs: DataFrame,
    repo_col: str = "doc_id",
    owner_col: str = "source",
    example_threshold: int = 3,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``findings`` in its ``text``, sorted by start offset, then detector order.

    Findings are the leftmost non-overlapping matches of each ``kind``. ``start``, ``value_start`` and ``end``
    (exclusive) are code point offsets. ``n_repositories`` and ``n_owners`` count the distinct repositories and owners
    with that value across the corpus, where a repository is identified by owner and name. The ``verdict`` is:

    - ``example`` with at least ``example_threshold`` owners, or multiple owners and at least
      ``2 * example_threshold`` repositories
    - ``inert`` if the value doesn't look random: it has no letters, few distinct characters or a placeholder word
    - ``shared`` with more than one owner, otherwise ``live``

    Texts are scanned once and never shuffled; values are stored and shuffled only as digests. Null or empty text
    has no findings. Null counts as a single owner or repository. Duplicate rows get identical results and don't
    inflate the counts. Empty input gives empty output, and other columns are ignored.
    """
    scanned = materialize(_run_detectors(docs, repo_col, owner_col, detectors))
    candidates = materialize(_locate_matches(scanned))
    ownership = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_threshold)
            | (n_owners > 1) & (n_repositories >= 2 * example_threshold),
            "example",
        )
        .when(~col("looks_random"), "inert")
        .when(n_owners > 1, "shared")
        .otherwise("live")
        .alias("verdict")
    )
    finding = struct(
        "start",
        "detector_no",
        "kind",
        "value_start",
        "end",
        n_repositories,
        n_owners,
        verdict,
    )
    findings = (
        lookup_join(candidates, ownership, ["digest"], "inner")
        .groupBy("row_no")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    all_docs = scanned.select("row_no", "doc_id").join(findings, "row_no", "left")
    return all_docs.select("doc_id", coalesce("findings", array()).alias("findings"))


def _run_detectors(
    docs: DataFrame, repo_col: str, owner_col: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Return the ``matches`` of all detectors per row, with a ``row_no`` that is only stable once materialized."""
    texts = docs.select(
        "doc_id",
        column(repo_col).alias("repository"),
        column(owner_col).alias("owner"),
        sanitized_text().alias("text"),
    )
    match_cols = {
        f"found_{i}": regexp_extract_all("text", lit(d.pattern), 0)
        for i, d in enumerate(detectors)
    }
    matches = concat(
        *(_describe_matches(col(f"found_{i}"), i, d) for i, d in enumerate(detectors))
    )
    row_no = monotonically_increasing_id().alias("row_no")
    return texts.withColumns(match_cols).select(
        row_no, "doc_id", "repository", "owner", matches.alias("matches")
    )


def _describe_matches(matches: Column, detector_no: int, detector: Detector) -> Column:
    """Return each match's metadata without its text. ``stride`` is its length plus the gap since the previous match."""

    def describe_match(match: Column, gap: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.value_group)
            if detector.value_group
            else match
        )
        has_varied_chars = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
        return struct(
            lit(detector_no).alias("detector_no"),
            lit(detector.kind).alias("kind"),
            (length(gap) + length(match)).alias("stride"),
            length(match).alias("n_chars"),
            length(value).alias("value_chars"),
            (length(value) >= detector.min_value_chars).alias("counts"),
            unhex(sha2(value, 256)).alias("digest"),
            (
                has_varied_chars
                & value.rlike("[A-Za-z]")
                & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_random"),
        )

    gaps = when(
        size(matches) > 0, F.slice(split("text", detector.pattern), 1, size(matches))
    ).otherwise(matches)
    return zip_with(matches, gaps, describe_match)


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row, with offsets, per match that meets the minimum value length.

    Spark doesn't report match positions, so they are computed as a running sum of strides.
    """
    match_window = Window.partitionBy("row_no", "detector_no").orderBy("match_no")
    end = col("end")
    return (
        scanned.select(
            "row_no",
            "repository",
            "owner",
            posexplode("matches").alias("match_no", "match"),
        )
        .select("row_no", "repository", "owner", "match_no", "match.*")
        .withColumn("end", F.sum("stride").over(match_window))
        .where("counts")
        .withColumns(
            {"start": end - col("n_chars"), "value_start": end - col("value_chars")}
        )
        .drop("match_no", "stride", "n_chars", "value_chars", "counts")
    )
