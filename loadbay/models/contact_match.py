"""Learn from labelled pairs whether two contacts are the same person."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.contacts import strict_email_key, phone_key
from loadbay.functions.distance import MAX_EDITS, bounded_edit_distance
from loadbay.functions.text import null_if_empty, normalize_whitespace
from loadbay.models.patterns import aggregate_pattern_weights, with_features
from loadbay.operators.joins import skew_safe_join
from loadbay.schemas import CONTACT_FIELDS
from loadbay.storage import SharedPath

_SIDES = ("left", "right")
_COMPARISON_FIELDS = ("name", "given_name", "address", "phone", "email")
_NAME_AFFIX_PATTERN = r"\A(?:dr|mr|mrs|ms|prof)\.? |,? (?:jr|sr)\.?\z"


def compare_pairs(pairs: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add a ``pattern`` of agreements to each pair whose ``left_id`` and ``right_id`` both exist.

    Only the four contact fields are looked at, and every comparison is symmetric.
    """
    compared = pairs
    for side in _SIDES:
        renamed = [f"{name} AS {side}_{name}" for name in ("id", *CONTACT_FIELDS)]
        details = {
            f"{side}_{name}": value
            for name, value in zip(_COMPARISON_FIELDS, _extract_comparison_fields(side))
        }
        compared = skew_safe_join(
            compared, contacts.selectExpr(*renamed), [f"{side}_id"]
        )
        compared = compared.withColumns(details)
    distances = {
        name: bounded_edit_distance(f"left_{name}", f"right_{name}")
        for name in _COMPARISON_FIELDS
    }
    # Each detail is equal, close or different; where one side lacks it, it is none of these.
    flags = [
        f"int(coalesce({name} {test}, false))"
        for name in distances
        for test in ("= 0", f"BETWEEN 1 AND {MAX_EDITS}", f"> {MAX_EDITS}")
    ]
    measured = compared.withColumns(distances)
    return measured.selectExpr(*pairs.columns, f"array({', '.join(flags)}) AS pattern")


def _extract_comparison_fields(side: str) -> list[Column]:
    """The ``_DETAILS`` of one contact. Phone and email are also found in each other's place."""
    name, address, phone, email = (f"{side}_{field}" for field in CONTACT_FIELDS)
    full_name = null_if_empty(
        F.regexp_replace(F.lower(normalize_whitespace(name)), _NAME_AFFIX_PATTERN, "")
    )
    return [
        full_name,
        F.substring_index(full_name, " ", 1),
        F.lower(normalize_whitespace(address)),
        F.coalesce(phone_key(phone), phone_key(email)),
        F.coalesce(strict_email_key(email), strict_email_key(phone)),
    ]


def train_match_model(
    compared: DataFrame, folder: SharedPath
) -> LogisticRegressionModel:
    """Fit a model to the compared pairs that have an ``is_match`` verdict, and save it.

    The saved model is what is returned. A freshly fitted one still refers to the session, which
    cannot always be sent to executors.
    """
    examples = compared.dropna(subset="is_match").selectExpr(
        "pattern", "double(is_match) AS label", "1L AS weight"
    )
    # Two evident examples keep the model defined when there are few verdicts, or one kind only.
    equal_or_different = "IF(id = 1, array(1, 0, 0), array(0, 0, 1))"
    evident = compared.sparkSession.range(2, numPartitions=1).selectExpr(
        f"flatten(array_repeat({equal_or_different}, {len(_COMPARISON_FIELDS)})) AS pattern",
        "double(id) AS label",
        "1L AS weight",
    )
    learner = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=50, tol=1e-4
    )
    learner.fit(aggregate_pattern_weights(examples.unionByName(evident))).save(
        str(folder)
    )
    return load_match_model(folder)


def load_match_model(folder: SharedPath) -> LogisticRegressionModel:
    return LogisticRegressionModel.load(str(folder))


def score_pairs(compared: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Replace each pattern by a ``match_score`` from 0 to 1 and the ``predicted_match``."""
    score = vector_to_array(F.col("probability"))[1]
    return model.transform(with_features(compared)).select(
        *compared.drop("pattern").columns,
        score.alias("match_score"),
        (score >= 0.5).alias("predicted_match"),
    )
