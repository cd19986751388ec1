"""Detect benchmark items in documents, even when their numbers, names and units have been substituted.

Items and documents are normalized to templates: "Tom buys 3 kg of rice" becomes "<name> buys <number> <unit> of
rice". Template windows (n-grams) are joined by hash. A match is accepted if its substitutions are consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from veilflow.llm.corpus import (
    DOCUMENT_KEY,
    join_by_document,
    with_document_key,
    restore_columns,
    sanitized_text,
)
from veilflow.llm.screens import prefilter_by_hash
from veilflow.operators.joins import lookup_join
from veilflow.storage.workspace import materialize_with_stats

NUMBER, NAME, UNIT = PLACEHOLDERS = ("<number>", "<name>", "<unit>")

_CONTEXT_BUCKETS = 1 << 20

# Matches a single CJK character, a word with its accents, a number with its separators, or a unit symbol.
_TOKEN_PATTERN = (
    r"[\u3040-\u9fff]|\p{L}+(?:\p{M}[\p{L}\p{M}]*)?|\d+(?:[.,]\d+){0,8}|[$€£¥%°]"
)

_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency, etc.: symbols and irregular forms, then names with regular plurals.
_UNIT_SYMBOLS = "mm cm m km ft foot feet inch inches mph mg g kg lb lbs oz ml l sec min hr $ € £ ¥ % ° percent".split()
_UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree watt volt joule calorie
""".split()
_UNITS = [*_UNIT_SYMBOLS, *_UNIT_NAMES, *(name + "s" for name in _UNIT_NAMES)]

# Words capitalised because they start a sentence or question. Any other capitalised word is treated as a name.
_SENTENCE_STARTERS = """
    a an the this that these those each every all some there he she it we you they his her its our your their
    how what when where which who whose why if then after before while since because and but or so as
    at by for from in of on to with is are was were do does did can find calculate compute solve suppose let given
""".split()


@dataclass(frozen=True)
class MatchingConfig:
    """Thresholds for matching benchmark items against documents.

    Windows have ``window`` tokens. A shorter item is a single window, and items under ``min_item_tokens`` are
    skipped as too common.

    A window of mostly placeholders would match any list or table, so it is extended until it has half a
    ``window`` of literal (non-placeholder) tokens. An item with fewer literals must match its whole template, and
    one with none must match verbatim.

    A document contains an item if matches cover at least ``min_tokens`` or ``min_share`` of the item's tokens.
    """

    window: int = 8
    min_item_tokens: int = 5
    min_tokens: int = 13
    min_share: float = 0.5


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and ``n_items``, the number of benchmark items found in each document's ``text``.

    ``item_id``, ``coverage`` (the fraction of item tokens matched) and ``match_kind`` describe the item with the
    highest coverage, with ties broken by lowest ``item_id``. ``match_kind`` is ``verbatim`` if only case, spacing
    and punctuation differ, and ``reparameterised`` otherwise.

    Null or empty texts are clean. Null or empty items match nothing, as does an empty benchmark. Duplicate rows get
    identical results, duplicate items count once, and ids may be null. Texts are never truncated. Input columns
    with the same name as a result column are replaced, and all others are preserved.
    """
    keyed_docs = with_document_key(docs)
    ranked_match = struct(
        (-col("coverage")).alias("order"), "item_id", "coverage", "match_kind"
    )
    leaks = find_leaks(docs, benchmark, config).groupBy(*DOCUMENT_KEY)
    flagged_docs = join_by_document(
        keyed_docs,
        leaks.agg(count("*").alias("n_items"), F.min(ranked_match).alias("best")),
    )
    results = {
        "contaminated": col("n_items").isNotNull(),
        "n_items": coalesce("n_items", lit(0)),
        "item_id": col("best.item_id"),
        "coverage": coalesce("best.coverage", lit(0.0)),
        "match_kind": col("best.match_kind"),
    }
    return restore_columns(flagged_docs, results)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the rest unchanged."""
    contaminated_keys = (
        find_leaks(docs, benchmark, config).select(*DOCUMENT_KEY).distinct()
    )
    return restore_columns(
        join_by_document(with_document_key(docs), contaminated_keys, "anti")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return the document key, ``item_id``, ``coverage`` and ``match_kind`` per distinct document and leaked item.

    Matches with the same offset between item and document positions form one occurrence. Its template matches count
    only if names and units map one-to-one between the item and the document. Numbers are unconstrained, since two
    quantities may be equal by chance.
    """
    item_cols = ("item_id", "item_hash", "item_tokens")
    covered_positions = sequence(
        col("item_place"), col("item_place") + size("form") - 1
    )
    occurrences = (
        _match_windows(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY, *item_cols, col("place") - col("item_place"))
        .agg(
            _collect_array_union(covered_positions).alias("covered"),
            _collect_array_union(when(~col("is_template"), covered_positions)).alias(
                "verbatim"
            ),
            _collect_array_union(_slot_substitutions()).alias("renamings"),
        )
    )
    n_old, n_new = (
        size(array_distinct(col("renamings")[field])) for field in ("old", "new")
    )
    is_consistent = size("renamings") == least(n_old, n_new)
    n_covered = col("n_covered")
    return (
        occurrences.groupBy(*DOCUMENT_KEY, *item_cols)
        .agg(
            size(
                _collect_array_union(
                    when(is_consistent, col("covered")).otherwise(col("verbatim"))
                )
            ).alias("n_covered"),
            size(_collect_array_union(col("verbatim"))).alias("n_verbatim"),
        )
        .withColumn("coverage", n_covered / col("item_tokens"))
        .where((n_covered >= config.min_tokens) | (col("coverage") >= config.min_share))
        .withColumn(
            "match_kind",
            when(n_covered == col("n_verbatim"), "verbatim").otherwise(
                "reparameterised"
            ),
        )
        .select(*DOCUMENT_KEY, "item_id", "coverage", "match_kind")
    )


def with_template(df: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words`` (lowercased tokens) and ``template`` (the same tokens with placeholders)."""

    def normalize_token(token: Column, word: Column) -> Column:
        return (
            when(word.between("0", ":") | word.isin(_NUMBER_WORDS), NUMBER)
            .when(word.isin(_UNITS), UNIT)
            .when(
                (token != word)
                & ~word.isin(_SENTENCE_STARTERS)
                & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}"),
                NAME,
            )
            .otherwise(word)
        )

    return (
        df.withColumn("tokens", regexp_extract_all("text", lit(_TOKEN_PATTERN), 0))
        .withColumn("words", split(lower(array_join("tokens", " ")), " "))
        .withColumn("template", zip_with("tokens", "words", normalize_token))
        .drop("text", "tokens")
    )


def _match_windows(
    docs: DataFrame, benchmark: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Join document windows to identical benchmark item windows."""
    item_windows = materialize_with_stats(_item_windows(benchmark, config))
    lengths = [
        row[0] for row in item_windows.rows.select("length").distinct().collect()
    ] or [config.window]
    texts = with_template(with_document_key(docs).select(*DOCUMENT_KEY, "text"))
    doc_windows = _hash_windows(
        texts.withColumn("length", explode(lit(sorted(lengths)))), config.window
    )
    # The prefilter drops nearly all windows map-side, before their tokens are copied.
    candidates = _with_context(
        prefilter_by_hash(doc_windows, item_windows.rows, col("key")), item_windows.rows
    )
    offset = col("lead") - col("before")
    aligned_cols = {
        name: when(offset >= 0, F.slice(name, offset + 1, size("item_form")))
        for name in ("form", "words")
    }
    return (
        lookup_join(candidates, item_windows, ["key"], "inner")
        .withColumns({"place": col("place") + offset, **aligned_cols})
        .where(col("form") == col("item_form"))
    )


def _with_context(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Slice each window with the context that item windows of its key need. ``lead`` is the left context length.

    Context sizes are aggregated per key bucket, so the table can be broadcast regardless of the number of items.
    """
    bucket = pmod("key", lit(_CONTEXT_BUCKETS))
    pos = col("place")
    extended_windows = item_windows.where("before + after > 0").groupBy(
        bucket.alias("cell")
    )
    context_sizes = extended_windows.agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    left_context = least(coalesce("before", lit(0)), pos)
    stop = pos + col("length") + coalesce("after", lit(0))
    return (
        doc_windows.withColumn("cell", bucket)
        .join(broadcast(context_sizes), "cell", "left")
        .select(
            *DOCUMENT_KEY,
            "key",
            "is_template",
            left_context.alias("lead"),
            *_slice_tokens(pos - left_context, stop),
        )
    )


def _item_windows(benchmark: DataFrame, config: MatchingConfig) -> DataFrame:
    """Build the token windows of the benchmark items.

    An extended window takes the ``key`` of its subwindow with the most literals, and records the token counts
    ``before`` and ``after`` it. Documents therefore only need to be hashed at the standard window length.
    """
    start, stop, pos, length = map(col, ("start", "stop", "place", "length"))

    def is_literal(token: Column) -> Column:
        return ~token.isin(*PLACEHOLDERS)

    def score_window(window_start: Column) -> Column:
        n_literals = size(
            F.filter(F.slice("form", window_start + 1, length), is_literal)
        )
        return struct(n_literals.alias("n_plain"), window_start.alias("place"))

    items = (
        with_template(
            benchmark.select("item_id", sanitized_text().alias("text")).distinct()
        )
        .withColumns({"item_hash": xxhash64("words"), "item_tokens": size("words")})
        .withColumn("length", least("item_tokens", lit(config.window)))
        .where(col("item_tokens") >= config.min_item_tokens)
        .withColumn(
            "plain",
            array_compact(
                transform("template", lambda token, i: when(is_literal(token), i))
            ),
        )
    )
    context_cols = (pos - start).alias("before"), (stop - pos - length).alias("after")
    return (
        _hash_windows(items, config.window)
        .select("*", inline(_informative_spans((config.window + 1) // 2)))
        .where(start < stop)
        .withColumn(
            "place",
            array_max(transform(sequence(start, stop - length), score_window))["place"],
        )
        .withColumn("key", _window_key(config.window))
        .select(
            "item_id",
            "item_hash",
            "item_tokens",
            "key",
            "length",
            *context_cols,
            *_slice_tokens(start, stop, "item_"),
        )
    )


def _informative_spans(min_literals: int) -> Column:
    """Return a window's ``start`` and ``stop``, or else its shortest left and right extensions with enough literals.

    ``plain`` holds the positions of the item's literal tokens. A bound is null if that side has too few of them.
    """
    start = col("place")
    stop = col("place") + col("length")

    def make_span(span_start: Column, span_stop: Column) -> Column:
        return struct(span_start.alias("start"), span_stop.alias("stop"))

    def count_literals_before(bound: Column) -> Column:
        return size(F.filter("plain", lambda pos: pos < bound))

    right_extension = make_span(
        start, get("plain", count_literals_before(start) + min_literals - 1) + 1
    )
    left_extension = make_span(
        get("plain", count_literals_before(stop) - min_literals), stop
    )
    is_informative = ~col("is_template") | (
        count_literals_before(stop) - count_literals_before(start) >= min_literals
    )
    return (
        when(is_informative, array(make_span(start, stop)))
        .when(size("plain") >= min_literals, array(right_extension, left_extension))
        .when(
            (size("plain") > 0) & (start == 0),
            array(make_span(start, col("item_tokens"))),
        )
    )


def _hash_windows(texts: DataFrame, max_length: int) -> DataFrame:
    """Explode both forms of a text into sliding windows of ``length`` tokens, with start ``place`` and hash ``key``.

    The literal words are hashed as well as the template, because names can't be recognised once their case changes.
    """
    form = col("form")
    pos = col("place")
    length = col("length")
    return (
        texts.withColumn("is_template", explode(lit([False, True])))
        .withColumn(
            "form", when(col("is_template"), col("template")).otherwise(col("words"))
        )
        .withColumn("hashes", transform(form, lambda token: xxhash64(token)))
        .withColumn(
            "place",
            explode(when(size(form) >= length, sequence(lit(0), size(form) - length))),
        )
        .withColumn("key", _window_key(max_length))
    )


def _window_key(max_length: int) -> Column:
    token_hashes = (
        when(col("length") > i, get("hashes", col("place") + i))
        for i in range(max_length)
    )
    return xxhash64("is_template", *token_hashes)


def _slice_tokens(start: Column, stop: Column, prefix: str = "") -> Sequence[Column]:
    slices = (
        F.slice(name, start + 1, stop - start).alias(prefix + name)
        for name in ("form", "words")
    )
    return start.alias(prefix + "place"), *slices


def _slot_substitutions() -> Column:
    """Return the ``old`` and ``new`` value of each name or unit slot in a match, stripping a unit's plural "s"."""

    def build_substitution(token: Column, index: Column) -> Column:
        def get_slot_value(words_col: str) -> Column:
            word = get(words_col, index)
            return when(token == UNIT, regexp_replace(word, "s$", "")).otherwise(word)

        return when(
            token.isin(NAME, UNIT),
            struct(
                get_slot_value("item_words").alias("old"),
                get_slot_value("words").alias("new"),
            ),
        )

    return array_compact(transform("form", build_substitution))


def _collect_array_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_set(arrays)))
