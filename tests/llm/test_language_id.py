import random

import pytest

from loadbay.llm.language_id import (
    drop_unknown_languages,
    identify_languages,
    train_language_model,
)
from loadbay.llm.ngram_vectors import count_ngrams
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    documents_with_ids,
    generate_text,
)

# Synthetic languages. "cc" is written in both Latin and Cyrillic scripts.
SYLLABLES = [
    ("aa", "ka lo mi tu ren sa vo pel"),
    ("bb", "sch ung ein ber keit zu lo ren"),
    ("cc", "dra go vić je na pre što ko"),
    ("cc", "дра го вић је на пре што ко"),
]


def make_labelled_rows(first_id: int, count: int) -> list[tuple]:
    rng, rows = random.Random(first_id), []
    for doc_id in range(first_id, first_id + count):
        lang, syllables = SYLLABLES[doc_id % 4]
        rows.append(
            (doc_id, generate_text(rng, rng.choice([4, 20, 200]), syllables), lang)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(900, None, "aa"), (901, "12 34", "dd"), (902, "no label", None)]
    return train_language_model(
        documents(spark, make_labelled_rows(0, 400) + invalid_rows),
        sample_per_language=60,
    )


def test_holdout_texts_are_classified_correctly_and_not_rejected(spark, model):
    rows = [
        *make_labelled_rows(1000, 200),
        (2000, generate_text(random.Random(0), 300_000).upper(), "aa"),
    ]
    mislabelled_df = documents(
        spark, [(doc_id, text, "xx") for doc_id, text, _ in rows]
    )
    actual = collect_sorted_rows(
        identify_languages(mislabelled_df, model), "doc_id", "lang_pred", "rejected"
    )
    assert actual == [(doc_id, lang, False) for doc_id, _, lang in rows]
    assert set(model.labels) == {"aa", "bb", "cc"}


def test_each_script_of_a_language_has_separate_centroids(model):
    texts = (
        generate_text(random.Random(0), 200, syllables)
        for _, syllables in SYLLABLES[2:]
    )
    latin, cyrillic = (
        count_ngrams(t).weighted(model.idf).cosines(model.centroids) for t in texts
    )
    # A single shared centroid could not exceed a cosine similarity of 0.71 for both scripts.
    assert min(latin.max(), cyrillic.max()) > 0.85
    assert max(latin[cyrillic.argmax()], cyrillic[latin.argmax()]) < 0.05


def test_drops_texts_in_unknown_languages(spark, model):
    rng = random.Random(9)
    unknown_rows = [
        (1, generate_text(rng, 80, "qy xw jj fh yd wq")),
        (2, "漢字" * 50),
        (3, "12, 34!"),
        (4, None),
    ]
    corpus_df = documents(
        spark,
        [
            *unknown_rows,
            (1, generate_text(rng, 80)),
            *make_labelled_rows(10, 2),
            *make_labelled_rows(10, 1),
        ],
    )
    filtered_df = drop_unknown_languages(corpus_df, model)
    assert filtered_df.dtypes == corpus_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "rejected") == [
        (n, "extra") for n in (1, 10, 10, 11)
    ]


def test_classifies_edge_case_documents(spark, model):
    predictions = (
        identify_languages(documents(spark, EDGE_CASE_DOCUMENTS), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in documents_with_ids(EDGE_CASE_DOCUMENTS)
    ]
    assert [(row.lang_pred, row.score, row.rejected) for row in predictions[:3]] == [
        ("und", 0, True)
    ] * 3
    assert all(
        row.lang_pred in model.labels and 0 <= row.score <= 1 for row in predictions[3:]
    )
    assert collect_sorted_rows(identify_languages(documents(spark, []), model)) == []


def test_empty_model_rejects_only_texts_without_letters(spark):
    empty_model = train_language_model(documents(spark, []))
    predictions_df = identify_languages(
        documents(spark, [(1, "words"), (2, "7")]), empty_model
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (1, "und", False),
        (2, "und", True),
    ]


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same text", "zz"), (2, "same text", "mm")])
    )
    assert tied_model.nearest("same text")[0] == "mm"
