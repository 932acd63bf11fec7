"""Tests for secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import string

import pytest

from loadbay.llm.secret_features import (
    FEATURE_NAMES,
    Dictionary,
    find_candidate_spans,
    extract_features,
)
from loadbay.llm.secret_scan import SecretFilter, get_common_words, scan_for_secrets
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    table,
)

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
PLACEHOLDER_WORDS = (
    "your",
    "token",
    "here",
    "example",
    "change",
    "this",
    "value",
    "server",
    "client",
)


def generate_findings(count: int, seed: int) -> list[tuple]:
    """Generate findings where each non-secret differs in one of wording, context, path or length."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
        )
        value, keyword, path, is_secret = rng.choice(
            [
                (key, "token", "app/main.py", True),
                (key.lower(), "password", None, True),
                (
                    "".join(rng.choices(PLACEHOLDER_WORDS, k=5)),
                    "token",
                    "app/main.py",
                    False,
                ),
                (key, "commit", "app/main.py", False),
                (key, "token", "tests/fixtures/a.py", False),
                (key * 9, "token", "app/main.py", False),
            ]
        )
        rows.append(
            (
                value,
                f'{generate_text(rng, 4)} {keyword} = "',
                f'" {generate_text(rng, 4)}',
                path,
                is_secret,
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> SecretFilter:
    edge_case_rows = [(None, None, None, None, False), ("unlabelled", "", "", "", None)]
    return SecretFilter.train(
        table(spark, generate_findings(900, 0) * 2 + edge_case_rows, FINDING_SCHEMA),
        PLACEHOLDER_WORDS,
        600,
    )


def test_finds_candidate_spans():
    text = f'short words; pwd = "p@ss w" or pwd: "p@ssw0rd" KEY=abcd1234 é{"x" * 20} {"Q" * 16}'
    assert [text[start:end] for start, end in find_candidate_spans(text)] == [
        "p@ssw0rd",
        "abcd1234",
        "Q" * 16,
    ]


# These are fake test credentials.
@pytest.mark.parametrize(
    "text, values",
    [
        ("password: hunter2secret", ["hunter2secret"]),
        ("db:\n  user: someone\n  PGPASSWORD :\t a,b!\n  port: 5432", ["a,b!"]),
        ('{apiKey:k3Vq9,secret_key_base:z:1, "pwd": 1234}', ["k3Vq9", "z:1", "1234"]),
        ("token: ${TOKEN}", ["${TOKEN}"]),
        (f"token: {'Q' * 16}", ["Q" * 16]),
        ("postgres://app:S3cr3tPw@db/x redis://:p@ss@cache:6379", ["S3cr3tPw", "p@ss"]),
        ("https://token:k3Vq9@host/a@b", ["k3Vq9"]),
        ("URL=amqp://app:pw@mq", ["amqp://app:pw@mq", "pw"]),
        (
            "note: something, see the api at http://host:80/a@b\npassword:\nother: word",
            [],
        ),
    ],
)
def test_unquoted_values_after_keywords_and_url_passwords_are_candidates(text, values):
    assert [text[start:end] for start, end in find_candidate_spans(text)] == values


def test_extracts_features_from_finding():
    feature_values = extract_features(
        "YourToken12",
        "my apiKey = '",
        "' x",
        "docs/a.md",
        Dictionary(PLACEHOLDER_WORDS),
    )
    features = dict(zip(FEATURE_NAMES, feature_values, strict=True))
    assert features["length"] == 11
    assert features["dictionary_coverage"] == 9 / 11
    assert (features["upper_to_lower"], features["lower_to_digit"]) == (0.2, 0.1)
    assert (features["documentation_path"], features["test_path"]) == (2, 0)
    assert (features["is_assigned"], features["secret_cues"]) == (1, 1.5)
    assert Dictionary([]).coverage("anything") == 0


def test_classifies_holdout_findings_accurately(spark, model):
    predictions_df = model.judge(
        table(spark, generate_findings(500, 1), FINDING_SCHEMA)
    )
    rows = collect_sorted_rows(predictions_df, "is_secret", "probability", "features")
    assert (
        sum(is_secret == (probability >= 0.5) for is_secret, probability, _ in rows)
        >= 490
    )
    assert {row[2] for row in rows} == {"extra"}


def test_scan_locates_candidates_and_flags_only_secrets(spark, model):
    key = "k3Vq9ZxL0mPa7TnB4cYw8RdH"
    text = f'{LONG_TEXT} 🙂 token = "{key}" and then, commit = "{key}"'
    rows = [(1, text), (1, text), (2, f'token = "{key}"', None, "tests/fixtures/b.py")]
    findings_df = scan_for_secrets(
        documents(spark, rows + EDGE_CASE_DOCUMENTS), model
    ).drop("probability")
    digest = hashlib.sha256(key.encode()).hexdigest()
    assert collect_sorted_rows(findings_df) == [
        *[(1, text.index(key), 24, True, digest)] * 2,
        *[(1, text.rindex(key), 24, False, digest)] * 2,
        (2, 9, 24, False, digest),
    ]
    assert collect_sorted_rows(scan_for_secrets(documents(spark, []), model)) == []


def test_flags_all_candidates_without_training_labels(spark):
    empty_model = SecretFilter.train(
        table(spark, [], FINDING_SCHEMA), get_common_words(documents(spark, []))
    )
    findings_df = scan_for_secrets(documents(spark, [(1, "a" * 16)]), empty_model)
    assert collect_sorted_rows(findings_df, "is_secret") == [(True,)]


def test_get_common_words_returns_most_frequent_words(spark):
    rows = [(1, "Beta beta alpha a a a gämma gämma"), (2, "delta BETA"), (3, None)]
    assert get_common_words(documents(spark, rows), size=2) == ("beta", "alpha")
