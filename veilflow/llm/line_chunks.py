"""Corpus-wide deduplication of blocks of lines, such as licences, menus and quoted articles.

Texts are split by content-defined chunking, using a rolling hash over the hashes of adjacent lines. Boundaries depend
only on content, so a block is split the same way wherever it appears, and its chunks can be matched by hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    col,
    collect_list,
    count,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from veilflow.llm.arrays import apply_text_udf
from veilflow.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_document_key,
    restore_columns,
)
from veilflow.llm.revisions import find_similar_pairs, verify_similar_pairs
from veilflow.operators.joins import make_hot_key_finder, join_to_counts, lookup_join
from veilflow.session import register_pickle_by_value
from veilflow.storage.workspace import (
    materialize,
    materialize_with_stats,
    materialize_with_cleanup,
)

register_pickle_by_value(__name__)

_CHUNK_LIST_TYPE = pa.list_(
    pa.struct({"first_line": pa.int32(), "n_lines": pa.int32(), "hash": pa.int64()})
)
_OCCURRENCE_KEY = (*DOCUMENT_KEY, "first_line", "n_lines")


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. Boundaries fall at both ends of a text and, on average, every ``lines_per_cut`` lines.

    A chunk spans two consecutive boundaries, plus the line beyond each that helped determine it. It therefore has
    multiple lines and depends on no others. Chunks smaller than ``min_bytes`` match by chance too often.

    A repeated block rarely starts or ends at a boundary, and a short one may contain none. So the shortest span that
    starts or ends at each line is also a chunk, regardless of boundaries. Such a span must have two non-blank lines
    and ``min_bytes``, or more than ``passage_words`` words.
    """

    lines_per_cut: int = 2
    passage_words: int = 50
    min_bytes: int = 40

    def chunks(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the first line index, line count and hash of each chunk."""
        lines = text.split(b"\n")
        line_lengths = [len(line.strip()) for line in lines]
        word_counts = (len(line.split(None, self.passage_words)) for line in lines)
        cumulative_bytes, cumulative_nonblank, cumulative_words = (
            list(accumulate(counts, initial=0))
            for counts in (line_lengths, map(bool, line_lengths), word_counts)
        )

        def meets_min_size(start: int, stop: int) -> bool:
            has_multiple_lines = (
                cumulative_nonblank[stop] - cumulative_nonblank[start] > 1
            )
            return (
                has_multiple_lines
                and cumulative_bytes[stop] - cumulative_bytes[start] >= self.min_bytes
            )

        def is_valid_chunk(start: int, stop: int) -> bool:
            is_passage = (
                cumulative_words[stop] - cumulative_words[start] > self.passage_words
            )
            return is_passage or meets_min_size(start, stop)

        boundaries = [
            0,
            *(
                i
                for i, is_boundary in enumerate(self._cuts_above(lines))
                if is_boundary
            ),
            len(lines),
        ]
        padded_spans = (
            (max(start - 1, 0), min(stop + 1, len(lines)))
            for start, stop in pairwise(boundaries)
        )
        spans = {span for span in padded_spans if meets_min_size(*span)} | set(
            _shortest_runs(line_lengths, is_valid_chunk)
        )
        for start, stop in sorted(spans):
            yield start, stop - start, xxh3_64_intdigest(
                b"\n".join(lines[start:stop])
            ) >> 1

    def _cuts_above(self, lines: Sequence[bytes]) -> Iterator[bool]:
        """Yield whether each line is preceded by a chunk boundary."""
        rolling_hash = 0
        for i, line in enumerate(lines):
            # The window holds two line hashes, so each new one shifts out the oldest.
            rolling_hash = (rolling_hash << 32 | xxh3_64_intdigest(line) >> 32) % 2**64
            yield i > 0 and xxh3_64_intdigest(
                rolling_hash.to_bytes(8, "little")
            ) % self.lines_per_cut == 0


def _shortest_runs(
    line_lengths: Sequence[int], is_valid: Callable[[int, int], bool]
) -> Iterator[tuple[int, int]]:
    """For each non-blank line, yield the shortest valid span starting at it and the shortest ending at it."""
    start = 0
    for stop in range(1, len(line_lengths) + 1):
        while start < stop and is_valid(start, stop):
            if line_lengths[start]:
                yield start, stop
            start += 1
        if start and line_lengths[stop - 1]:
            yield start - 1, stop


def remove_repeated_chunks(
    docs: DataFrame,
    config: ChunkingConfig = ChunkingConfig(),
    revision_percent: int | None = None,
) -> DataFrame:
    """Remove all but each chunk's first occurrence from ``text``, and add ``n_removed_lines`` and ``n_removed_chars``.

    Occurrences are ordered by ``doc_id``, then by position in the text. Hash matches are verified byte for byte, so
    the corpus retains at least one copy of every line. All words of a repeated span of lines are removed if it has two
    non-blank lines and ``min_bytes``, or more than ``passage_words`` words. A short line that recurs with different
    surrounding lines is retained.

    Set ``revision_percent`` if near duplicates are dropped downstream. A text then retains one copy of a chunk if its
    shingle Jaccard similarity to the text where the chunk first occurs, under a different id, is at least that
    percentage. This must hold both before and after removal, so exempted texts are still near duplicates afterwards.

    Null and empty texts are unchanged, and a text with all lines removed becomes empty. Rows with the same id and text
    count as one document and get identical results. Null ids sort last, and ties on id are broken by text hash.
    Empty input gives empty output. Existing output columns are overwritten; all others are preserved.
    """
    keyed_docs = with_document_key(docs)
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_remove(keyed_docs.drop("row"), config, revision_percent),
    )
    is_changed = col("removed").isNotNull()
    cleaned = (
        join_by_document(keyed_docs, removals)
        .withColumn("lines", when(is_changed, _split_lines()))
        .withColumn(
            "cleaned", when(is_changed, _remaining_text()).otherwise(col("row.text"))
        )
    )
    output_cols = {
        "text": col("cleaned"),
        "n_removed_lines": when(is_changed, size("removed")).otherwise(0).cast("long"),
        "n_removed_chars": when(is_changed, length("text") - length("cleaned"))
        .otherwise(0)
        .cast("long"),
    }
    return restore_columns(cleaned, output_cols)


def _find_lines_to_remove(
    texts: DataFrame, config: ChunkingConfig, revision_percent: int | None
) -> DataFrame:
    """Return the line indices to remove from each affected document, in the ``removed`` column.

    Chunk text is shuffled only for repeated hashes, and each task deduplicates its chunks before the shuffle.
    """
    candidates = materialize_with_cleanup(
        texts.sparkSession,
        lambda: _filter_repeated_hashes(materialize(_split_into_chunks(texts, config))),
    )
    chunks_by_doc = candidates.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("first_line", "n_lines")).alias("chunks")
    )
    candidate_docs = join_by_document(texts, chunks_by_doc, "inner")
    if revision_percent is None:
        duplicates = _find_duplicate_chunks(candidates, candidate_docs)
    else:
        candidate_docs = materialize(candidate_docs)
        duplicates = _exclude_revisions(
            _find_duplicate_chunks(_with_origin(candidates), candidate_docs),
            candidate_docs,
            revision_percent,
        )
    return _merge_removed_lines(duplicates, *DOCUMENT_KEY)


def _split_into_chunks(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    def chunk_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [list(config.chunks(text)) for text in batch.to_pylist()], _CHUNK_LIST_TYPE
        )

    chunks = apply_text_udf(
        chunk_batch,
        "array<struct<first_line int, n_lines int, hash long>>",
        texts.text.cast("binary"),
    )
    return texts.select(*DOCUMENT_KEY, chunks.alias("chunks")).select(
        *DOCUMENT_KEY, inline("chunks")
    )


def _filter_repeated_hashes(chunks: DataFrame) -> DataFrame:
    repeated_hashes = chunks.groupBy("hash").count().where("count > 1")
    return join_to_counts(chunks, repeated_hashes, ["hash"], "semi").distinct()


def _find_first_occurrences(candidate_docs: DataFrame) -> DataFrame:
    """Deduplicate the documents' ``chunks`` by content and return the first occurrence of each."""
    content = array_join(F.slice("lines", col("first_line") + 1, col("n_lines")), "\n")
    return (
        candidate_docs.withColumn("lines", _split_lines())
        .select(*DOCUMENT_KEY, "lines", inline("chunks"))
        .groupBy(content.cast("binary"))
        .agg(F.min(struct(isnull("doc_id"), *_OCCURRENCE_KEY)).alias("first"))
        .select(*(col("first")[name].alias(name) for name in _OCCURRENCE_KEY))
    )


def _find_duplicate_chunks(
    candidates: DataFrame, candidate_docs: DataFrame
) -> DataFrame:
    """Return the candidates that duplicate an earlier chunk, with their line indices in ``removed``."""
    join_key = struct(*_OCCURRENCE_KEY).alias("place")
    duplicates = candidates.select("*", join_key).join(
        _find_first_occurrences(candidate_docs).select(join_key), "place", "anti"
    )
    return duplicates.withColumn(
        "removed", sequence("first_line", col("first_line") + col("n_lines") - 1)
    )


def _with_origin(candidates: DataFrame) -> DataFrame:
    """Tag a chunk's first occurrence per document with ``origin``: the earliest document with it, if the ids differ."""
    first_doc = F.min(struct(isnull("doc_id"), *DOCUMENT_KEY)).alias("first")
    hash_stats = candidates.groupBy("hash").agg(count("*").alias("count"), first_doc)
    origin = xxhash64("first.doc_id", "first.text_hash").alias("origin")
    origins = hash_stats.select(
        "hash", "count", origin, col("first.doc_id").alias("origin_id")
    )
    start_lines = sort_array(collect_list("first_line")).alias("starts")
    distinct_doc_chunks = candidates.groupBy(*DOCUMENT_KEY, "hash", "n_lines").agg(
        start_lines
    )
    is_first_cross_doc_copy = (col("number") == 0) & ~col("doc_id").eqNullSafe(
        col("origin_id")
    )
    return (
        join_to_counts(distinct_doc_chunks, origins, ["hash"])
        .select("*", posexplode("starts").alias("number", "first_line"))
        .select(
            *_OCCURRENCE_KEY,
            when(is_first_cross_doc_copy, col("origin")).alias("origin"),
        )
    )


def _exclude_revisions(
    duplicates: DataFrame, candidate_docs: DataFrame, min_percent: int
) -> DataFrame:
    """Exclude duplicates whose document is similar to their ``origin`` both before and after the rest are removed.

    A document that loses its exemption has more lines removed, which can push other pairs below the threshold. Pairs
    are therefore rechecked until convergence; their count decreases in every iteration but the last.
    """
    doc_hash = xxhash64(*DOCUMENT_KEY).alias("document")
    pair_keys = ["document", "origin"]
    lines_by_origin = materialize(
        _merge_removed_lines(duplicates, *DOCUMENT_KEY, "origin").select("*", doc_hash)
    )
    revisions = materialize_with_cleanup(
        duplicates.sparkSession,
        lambda: find_similar_pairs(
            lines_by_origin.select(*pair_keys).dropna(),
            candidate_docs.select(doc_hash, "text"),
            min_percent,
        ),
    )
    exempt_pairs = materialize_with_stats(revisions.select(*pair_keys))
    while True:
        removals = lookup_join(lines_by_origin, exempt_pairs, pair_keys, "anti")
        removals_by_doc = materialize_with_stats(
            _merge_removed_lines(removals, "document")
        )
        cleaned = lookup_join(revisions, exempt_pairs, pair_keys, "semi")
        for key, text_col in zip(pair_keys, ("text", "other_text")):
            cleaned = (
                lookup_join(
                    cleaned,
                    removals_by_doc.renamed(document=key),
                    [key],
                    find_hot=make_hot_key_finder(exempt_pairs.rows),
                )
                .withColumn("lines", _split_lines(text_col))
                .withColumn(
                    text_col,
                    when(isnull("removed"), col(text_col)).otherwise(_remaining_text()),
                )
                .drop("lines", "removed")
            )
        verified_pairs = materialize_with_stats(
            verify_similar_pairs(cleaned, min_percent).select(*pair_keys)
        )
        if verified_pairs.n_rows == exempt_pairs.n_rows:
            return removals
        exempt_pairs = verified_pairs


def _merge_removed_lines(duplicates: DataFrame, *keys: str) -> DataFrame:
    return duplicates.groupBy(*keys).agg(
        array_distinct(flatten(collect_list("removed"))).alias("removed")
    )


def _split_lines(text_col: str = "text") -> Column:
    return split(text_col, "\n")


def _remaining_text() -> Column:
    """Rebuild the text from the ``lines`` whose indices aren't in ``removed``."""
    remaining_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return array_join(transform(remaining_indices, lambda i: get("lines", i)), "\n")
