"""Pack documents into training sequences using harmonic bin packing (Lee and Lee, 1985).

A piece longer than 1/(k+1) and at most 1/k of a sequence is in size class k, and a sequence of class k holds exactly
k such pieces. Each partition can be packed independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
)

from veilflow.llm.corpus import DOCUMENT_KEY, with_document_key
from veilflow.llm.tokenizing import SharedTokenizer
from veilflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ID_BYTES = 4
_TOKENS_PER_BATCH = 1 << 21
_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    capacity: int = 1024,
    max_padding_ratio: float = 0.02,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``, token ``ids`` as
    little-endian uint32 bytes, a ``sequence_id`` and the ``offset`` in that sequence. Sequence ids are unique but not
    consecutive. ``max_padding_ratio`` trades padding against splits; see ``piece_lengths``.

    Every row is packed, including duplicates and rows with a null ``doc_id``. A null or empty text yields only the
    end-of-text token. Empty input gives empty output. Other columns are ignored.
    """
    if capacity < 1 or max_padding_ratio < 0:
        raise ValueError("The capacity must be positive and the padding not negative")

    def tokenize_and_split(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for doc_ids, token_ids, offsets in tokenizer.encode(batches):
            token_ids = token_ids.astype("<u4", copy=False)
            for doc_id, (start, stop) in zip(
                doc_ids.to_pylist(), pairwise(offsets.tolist())
            ):
                offset = start
                for length in piece_lengths(stop - start, capacity, max_padding_ratio):
                    yield Piece(
                        doc_id,
                        offset - start,
                        length,
                        stop - start,
                        token_ids[offset : offset + length].tobytes(),
                    )
                    offset += length

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences_with_ids = zip(
            count(TaskContext.get().partitionId() << 32),
            pack_harmonic_bins(tokenize_and_split(batches), capacity),
        )
        while sequences := list(
            islice(sequences_with_ids, 1 + _TOKENS_PER_BATCH // capacity)
        ):
            yield _as_batch(sequences)

    # Sort so that a retried task produces the same sequences regardless of input row order.
    sorted_docs = (
        with_document_key(docs)
        .select(*DOCUMENT_KEY, "text")
        .sortWithinPartitions(*DOCUMENT_KEY)
    )
    return sorted_docs.select("doc_id", "text").mapInArrow(pack_partition, _SCHEMA)


def piece_lengths(n_tokens: int, capacity: int, max_padding_ratio: float) -> list[int]:
    """Return the piece lengths that split a document into full sequences and a remainder.

    While the remainder would need more than ``max_padding_ratio * n_tokens`` padding tokens to fill the slot of its
    size class, split off the largest piece that fills a slot exactly.
    """
    n_full, remainder = divmod(n_tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        size_class = capacity // remainder
        within_padding_limit = (
            capacity // size_class - remainder <= max_padding_ratio * n_tokens
        )
        lengths.append(
            remainder if within_padding_limit else capacity // (size_class + 1)
        )
        remainder -= lengths[-1]
    return lengths


def pack_harmonic_bins(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Pack pieces into one open bin per size class, then repack the few incomplete bins by first-fit decreasing."""
    open_bins: dict[int, list[Piece]] = defaultdict(list)
    for piece in pieces:
        size_class = capacity // piece.length
        open_bins[size_class].append(piece)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    pending = sorted(
        (piece for open_bin in open_bins.values() for piece in open_bin),
        key=lambda piece: -piece.length,
    )
    while pending:
        current_bin = []
        skipped = []
        remaining_capacity = capacity
        for piece in pending:
            if piece.length <= remaining_capacity:
                current_bin.append(piece)
                remaining_capacity -= piece.length
            else:
                skipped.append(piece)
        yield current_bin
        pending = skipped


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``n_tokens``, piece start ``offsets`` and padded token ``ids``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )

    def append_piece(acc: Column, piece: Column) -> Column:
        return concat(acc, piece["ids"])

    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padding = lit(pad_id.to_bytes(_ID_BYTES, "little"))
    token_ids = call_function(
        "rpad",
        aggregate("pieces", lit(b""), append_piece),
        padded_length * _ID_BYTES,
        padding,
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        token_ids.alias("ids"),
    )


def _as_batch(sequences: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in sequences:
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    column_names = (*Piece._fields, "sequence_id", "offset")
    schema = pa.schema(
        {name: pa.binary() if name == "ids" else pa.int64() for name in column_names}
    )
    return pa.record_batch(list(zip(*rows)), schema=schema)
