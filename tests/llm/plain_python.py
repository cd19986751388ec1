"""Naive Python reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

from tokenizers import Tokenizer

from veilflow.llm.tokenizing import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Secret kind -> (regex, capture group to measure, minimum length of that group).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(_TO_LOWER))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def near_duplicate_groups(docs: list[tuple[int, str | None]]) -> list[tuple]:
    """Group near duplicates by Jaccard similarity, comparing every pair of documents that share a shingle."""
    shingle_sets = [shingles(text) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    inverted_index = defaultdict(list)
    for i, doc_shingles in enumerate(shingle_sets):
        for j, n_shared in Counter(
            j for shingle in doc_shingles for j in inverted_index[shingle]
        ).items():
            if (
                100 * n_shared
                >= 75 * (len(doc_shingles) + len(shingle_sets[j]) - n_shared)
                and i not in groups[j]
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    min_ids = [min(docs[member][0] for member in group) for group in groups]
    return [
        (doc_id, len(doc_shingles), min_id, doc_id == min_id)
        for (doc_id, _), doc_shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def id_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(id_bytes(ids))


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def repetition_metrics(text: str | None) -> dict[str, float]:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    word_chars = sum(map(len, words))
    line_chars = sum(map(len, lines))
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_share": (line_chars - sum(map(len, set(lines)))) / max(line_chars, 1),
    }
    for n in range(2, 11):
        starts_by_ngram = defaultdict(list)
        for start in range(len(words) - n + 1):
            starts_by_ngram[tuple(words[start : start + n])].append(start)
        repeated = {
            ngram: starts
            for ngram, starts in starts_by_ngram.items()
            if len(starts) > 1
        }
        if n == 8:
            metrics["n_repeat_words"] = len(
                {
                    pos + k
                    for starts in repeated.values()
                    for pos in starts
                    for k in range(n)
                }
            )
        if n <= 4:
            chars = max(
                (
                    (len(starts) - 1) * len("".join(ngram))
                    for ngram, starts in repeated.items()
                ),
                default=0,
            )
            metrics[f"top_{n}gram_share"] = min(1.0, chars / max(word_chars, 1))
        else:
            covered = {
                pos + k
                for starts in repeated.values()
                for pos in starts[1:]
                for k in range(n)
            }
            metrics[f"dup_{n}gram_share"] = sum(
                len(words[pos]) for pos in covered
            ) / max(word_chars, 1)
    return metrics


def chat_digests(turns: list[tuple]) -> list[tuple]:
    """Hash each conversation's full transcript and its assistant text, given (conv_id, turn, role, text) rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, rows in conversations.items():
        rows.sort()
        assistant_text = "".join(text for *_, role, text in rows if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        digests.append(
            (
                conv_id,
                len(rows),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return digests
