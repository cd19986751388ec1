"""Tests for benchmark decontamination. All questions are synthetic."""

from tests.helpers import row_multiset, physical_plan, read_table_rows
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    make_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from veilflow.llm import queries
from veilflow.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contamination,
)

QUESTION_TEMPLATE = (
    "{0} buys {2} {4} of rice and {1} buys {3} {4} of beans. Later {5} sells half of the rice to {6}. "
    "How many {4} does {6} carry home?"
)
ORIGINAL = QUESTION_TEMPLATE.format("Tom", "Mia", 3, 12, "kg", "Tom", "Mia")
SHORT = "name the tallest tree alive"
CHINESE = "一只青蛙从井底往上爬需要几天才能出去"
BENCHMARK_ITEMS = [(1, ORIGINAL), (1, ORIGINAL), (2, SHORT), (None, CHINESE)]
BENCHMARK_ITEMS += [(4, "yes or no"), (5, None), (6, ""), (7, "1 2 " * 9)]

CASES = {
    ORIGINAL: (1, "verbatim"),
    ORIGINAL.upper(): (1, "verbatim"),
    ORIGINAL.title(): (1, "verbatim"),
    ORIGINAL.lower().replace(" ", " -\n"): (1, "verbatim"),
    " ".join(ORIGINAL.split()[4:19]): (1, "verbatim"),
    QUESTION_TEMPLATE.format(
        "Ayşe", "Émile", "1,250.5", "seven", "pounds", "Ayşe", "Émile"
    ): (1, "reparameterised"),
    QUESTION_TEMPLATE.format("Mia", "Tom", 5, 5, "ounces", "Mia", "Tom"): (
        1,
        "reparameterised",
    ),
    SHORT: (2, "verbatim"),
    f"问题：{CHINESE}？": (None, "verbatim"),
    # Using four distinct names, or just one, instead of two makes it a different question.
    QUESTION_TEMPLATE.format("Ann", "Bob", 4, 9, "pounds", "Cyd", "Dee"): None,
    QUESTION_TEMPLATE.format("Ann", "Ann", 4, 9, "pounds", "Ann", "Ann"): None,
    " ".join(ORIGINAL.split()[:9]): None,
    " ".join(sorted(ORIGINAL.split())): None,
    "yes or no": None,
    "8 5 " * 20: None,
}


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(make_df(spark, items, "item_id long, text string"))


def test_sample_data_matches_naive_substring_search(spark, sample_dir):
    def normalize_text(row):
        return " ".join(row["text"].lower().split())

    items = list(map(normalize_text, read_table_rows(sample_dir, "benchmark")))
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_leak for _, is_leak in expected)
    assert row_multiset(
        queries.benchmark_contamination(spark, sample_dir).select(
            "doc_id", "contaminated"
        )
    ) == row_multiset(expected)


def test_detects_verbatim_and_reparameterised_items(spark, as_if_huge):
    docs_df = make_df(
        spark,
        enumerate(
            f"{generate_text(1, 30)} {case} {generate_text(2, 9)}" for case in CASES
        ),
    )
    flagged_rows = (
        flag_contamination(docs_df, benchmark(spark)).orderBy("doc_id").collect()
    )
    assert (
        dict(
            zip(
                CASES,
                [
                    (row.item_id, row.match_kind) if row.contaminated else None
                    for row in flagged_rows
                ],
            )
        )
        == CASES
    )
    assert (flagged_rows[0].n_items, flagged_rows[0].coverage) == (1, 1.0)


def test_detects_placeholder_heavy_items_but_ignores_number_lists(spark):
    race_template = "{0} ran 5 {3} in 30 {4}, {1} ran {5} {3} in 45 {4} and {2} ran 3 {3} in {5} {4}. Who was fastest?"
    sparse_template = "{0} {1} {1} {1} plus {1} {1} {1} {1} minus {1} {1} {1} {1} times {1} {1} {1} {1} over {1} {1}"
    items = [
        race_template.format("Tom", "Mia", "Bob", "km", "minutes", 8),
        sparse_template.format("Tom", 1),
    ]
    items += ["Find the mean of " + "4 " * 30, "What is 1 + 2 + 3 + 4 + 5 + 6 + 7?"]
    variant = race_template.format("Ann", "Cyd", "Dee", "miles", "hours", 2)
    cases = {
        variant: (0, 1.0),
        f"{generate_text(1, 30)} {variant} {generate_text(2, 9)}": (0, 1.0),
        " ".join(variant.split()[2:16]): (0, 14 / 25),
        sparse_template.format("Ann", 7): (1, 1.0),
        "Find the mean of " + "9 " * 30: (2, 1.0),
        "What is 9 + 8 + 7 + 6 + 5 + 4 + 3?": (3, 1.0),
        race_template.format("Ann", "Ann", "Ann", "miles", "hours", 2): (None, 0.0),
        variant.replace("ran", "swam"): (None, 0.0),
        "What is 9 + 8 + 7 + 6 + 5 + 4?": (None, 0.0),
        "9 " * 40: (None, 0.0),
        "a table of " + "9 " * 40: (None, 0.0),
    }
    flagged_rows = flag_contamination(
        make_df(spark, enumerate(cases)), benchmark(spark, enumerate(items))
    ).collect()
    assert {row.text: (row.item_id, row.coverage) for row in flagged_rows} == cases
    assert {row.match_kind for row in flagged_rows} == {"reparameterised", None}


def test_drops_only_contaminated_rows_and_preserves_edge_cases(spark):
    contaminated_rows = [
        (200, generate_text(5, 40_000) + " " + ORIGINAL),
        (None, ORIGINAL),
        (101, ORIGINAL),
        (101, ORIGINAL),
    ]
    cleaned_df = drop_contaminated(
        with_conflicting_columns(
            make_df(spark, make_edge_case_rows() + contaminated_rows)
        ),
        benchmark(spark),
    )
    assert row_multiset(cleaned_df.select("doc_id", "text")) == row_multiset(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(cleaned_df)


def test_breaks_ties_by_lowest_item_id_and_overwrites_existing_columns(spark):
    docs_df = make_df(
        spark, [(1, ORIGINAL, "old")], "doc_id long, text string, item_id string"
    )
    flagged_df = flag_contamination(
        docs_df, benchmark(spark, [(9, ORIGINAL), (8, ORIGINAL)])
    )
    assert row_multiset(flagged_df.select("item_id", "n_items")) == row_multiset(
        [(8, 2)]
    )


def test_empty_tables(spark):
    assert flag_contamination(make_df(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(make_df(spark, [(1, ORIGINAL)]), benchmark(spark, [])).count()
        == 1
    )


def test_texts_are_tokenized_once_without_python_udfs(spark, sample_dir):
    plan = physical_plan(
        find_leaks(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), benchmark(spark)
        )
    )
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Arrow" not in plan
