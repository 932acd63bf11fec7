"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest

from loadbay.llm.decontamination import drop_contaminated, find_leaks, build_leak_report
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    documents_with_ids,
    generate_text,
    table,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and meets {} near the old bridge. Then {} carries the basket "
    "for {} {} along the river while {} rests in the shade. How far does {} walk in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ann", 12, "miles", "Bo", "Ann", 12, "miles", "Bo", "Ann"
)
ARITHMETIC_ITEM = "Add 17 + 4, 250 + 3, 9 + 81, 66 + 5, 40 + 12, 7 + 7 and 31 + 2"
BENCHMARK_ITEMS = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (9, BENCHMARK_ITEM),
    (2, ARITHMETIC_ITEM),
    (3, "Why is grass green?"),
    (4, ""),
    (5, None),
]
BENCHMARK_ITEMS += [
    (None, "an item that has no id is still one that must not leak"),
    (6, "ha " * 300),
]

# Each case is (text, leaked item ID, whether the item's values were changed).
CONTAMINATED_CASES = [
    (f"{LONG_TEXT} {BENCHMARK_ITEM} More text.", 1, False),
    (BENCHMARK_ITEM.upper().replace(" ", "!!\n"), 1, False),
    (f"“{BENCHMARK_ITEM.lower()}”", 1, False),
    (BENCHMARK_ITEM.replace("basket", "heavy bag"), 1, False),
    (" ".join(BENCHMARK_ITEM.split()[5:19]), 1, False),
    (
        QUESTION_TEMPLATE.format(
            "Zoë", "3.5", "km", "Li", "Zoë", "3.5", "km", "Li", "Zoë"
        ),
        1,
        True,
    ),
    (
        QUESTION_TEMPLATE.format(
            "Bo", "seven", "yards", "Ann", "Bo", "seven", "yards", "Ann", "Bo"
        ),
        1,
        True,
    ),
    (f"Homework: {ARITHMETIC_ITEM}.", 2, False),
    (ARITHMETIC_ITEM[4:-11], 2, False),
    ("Add 1 + 2, 3 + 4, 5 + 6, 8 + 9, 10 + 11, 13 + 13 and 14 + 15", 2, True),
    ("why is GRASS green", 3, False),
    ("We often wonder: why is grass green? It is a matter of light.", 3, False),
    ("So an item that has no id is still one that must not leak.", None, False),
    ("ha " * 5000, 6, False),
]
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Zoë", 3, "km", "Li", "Max", 4, "yards", "Eva", "Tim"),
    QUESTION_TEMPLATE.format("Li", 3, "km", "Li", "Li", 3, "km", "Li", "Li"),
    "Add 1 + 2, 3 + 4, 5 + 6, 8 + 9, 10 + 11, 12 + 13 and 14 + 15",
    "Scores " + " ".join(map(str, range(5000))) + " 7" * 20,
    " ".join(BENCHMARK_ITEM.split()[5:14]),
    " ".join(BENCHMARK_ITEM.split()[14:23]),
    "We often wonder: why is grass so green? It is a matter of light.",
    generate_text(random.Random(0), 500),
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return table(spark, BENCHMARK_ITEMS, "item_id bigint, text string")


def test_flags_only_contaminated_documents(spark, benchmark):
    clean_rows = [*enumerate(CLEAN_TEXTS, start=100), *EDGE_CASE_DOCUMENTS]
    rows = [
        (doc_id, text) for doc_id, (text, *_) in enumerate(CONTAMINATED_CASES)
    ] + clean_rows
    report_df = build_leak_report(documents(spark, rows), benchmark)
    assert collect_sorted_rows(
        report_df, "doc_id", "contaminated", "item_id", "reparameterised"
    ) == sorted(
        [(doc_id, True, *leak) for doc_id, (_, *leak) in enumerate(CONTAMINATED_CASES)]
        + [(doc_id, False, None, None) for doc_id, _ in documents_with_ids(clean_rows)]
    )


def test_detects_reparameterised_items_with_many_slots(spark):
    format_race = "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?".format

    def make_sort_item(start: int) -> str:
        return f"sort these: {' '.join(map(str, range(start, start + 2000)))} by size"

    items = [
        (1, format_race("Tom", 5, 30, "Ann", 8, 45)),
        (2, make_sort_item(0)),
        (3, "1 2 3 4 5 6 7 9 8"),
    ]
    variant = format_race("Max", 6, 20, "Eva", 9, 50)
    texts = [
        variant,
        f"1 2 3 {variant} 4 5",
        " ".join(variant.split()[2:15]),
        f"now {make_sort_item(5000)} please",
    ]
    texts += [
        format_race("Max", 6, 20, "Max", 9, 50),
        make_sort_item(5000).replace("sort", "keep"),
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))),
        table(spark, items, "item_id bigint, text string"),
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "matched_tokens", "reparameterised"
    ) == [
        (0, 1, 18, True),
        (1, 1, 18, True),
        (2, 1, 13, True),
        (3, 2, 2004, True),
    ]


def test_detects_short_items_in_longer_documents(spark):
    items = [(n, " ".join(letter * n for letter in "qrstuvw"[:n])) for n in range(1, 8)]
    items += [(8, "Is 12 divisible by 12?"), (9, "17 + 4")]
    texts = [text for _, text in items] + [
        "is 5 divisible by 5",
        "is 5 divisible by 6",
        "18 + 4",
    ]
    rows = [
        (n, f"we ask {text} and wait for it to be answered")
        for n, text in enumerate(texts, 1)
    ]
    rows += [(20, "one text ends in qqq rrr"), (21, "sss opens the next")]
    short_items_df = table(spark, items, "item_id bigint, text string")
    leaks_df = find_leaks(documents(spark, rows, tasks=1), short_items_df)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "first_token", "coverage", "reparameterised"
    ) == [
        *((n, n, 2, 1.0, False) for n in range(1, 10)),
        (10, 8, 2, 1.0, True),
    ]


def test_locates_shared_passage_in_every_document(spark, benchmark):
    rows = [(doc_id, "word " * doc_id + BENCHMARK_ITEM) for doc_id in range(200)]
    leaks_df = find_leaks(documents(spark, rows), benchmark)
    assert collect_sorted_rows(
        leaks_df, "doc_id", "first_token", "matched_tokens", "coverage", "n_items"
    ) == [
        (doc_id, doc_id, len(BENCHMARK_ITEM.split()), 1.0, 2) for doc_id in range(200)
    ]


def test_drops_only_contaminated_rows(spark, benchmark):
    corpus_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "clean"),
            (1, "clean"),
            (2, None),
            (3, ARITHMETIC_ITEM),
        ],
    )
    clean_df = drop_contaminated(corpus_df, benchmark)
    assert clean_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (1, "clean"),
        (1, "clean"),
        (2, None),
    ]


def test_empty_corpus_or_benchmark_returns_no_leaks(spark, benchmark):
    assert collect_sorted_rows(build_leak_report(documents(spark, []), benchmark)) == []
    assert (
        collect_sorted_rows(
            find_leaks(documents(spark, [(1, BENCHMARK_ITEM)]), benchmark.limit(0))
        )
        == []
    )
