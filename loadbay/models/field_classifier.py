"""Classify values by their text shape to detect those stored in the wrong field."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.functions.text import has_text
from loadbay.models.patterns import aggregate_pattern_weights, with_features


def unpivot_fields(
    df: DataFrame, id_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Unpivot ``fields`` into ``field_name`` and ``text`` rows, dropping null and blank values."""
    field_structs = [
        F.struct(F.lit(name).alias("field_name"), df[name].alias("text"))
        for name in fields
    ]
    return df.select(*id_columns, F.inline(F.array(*field_structs))).filter(
        has_text("text")
    )


def text_shape_features(column: str) -> Column:
    """Build an array of small integer features describing a text's shape, in any writing system."""
    length = F.octet_length(column)
    non_digit_length = F.octet_length(F.regexp_replace(column, "[0-9]+", ""))
    non_space_length = F.octet_length(F.replace(column, F.lit(" ")))
    return F.array(
        F.least(length - non_digit_length, F.lit(10)),
        F.least(length - non_space_length, F.lit(5)),
        F.least(F.shiftright(non_digit_length, 2), F.lit(8)),
        F.contains(column, F.lit("@")).cast("int"),
        F.contains(column, F.lit(",")).cast("int"),
        F.contains(column, F.lit(".")).cast("int"),
        F.substring(F.ltrim(column), 1, 1).between("0", "9").cast("int"),
    )


@dataclass(frozen=True)
class FieldClassifier:
    """Predicts which field a value belongs to using only text shape features."""

    fields: Sequence[str]
    tree: DecisionTreeClassificationModel | None

    @classmethod
    def train(cls, values: DataFrame, fields: Sequence[str]) -> "FieldClassifier":
        """Train on the output of ``unpivot_fields``, assuming most values are in the right field."""
        label = (F.array_position(F.lit(list(fields)), F.col("field_name")) - 1).cast(
            "double"
        )
        examples = values.withColumns(
            {"pattern": text_shape_features("text"), "label": label, "weight": F.lit(1)}
        )
        patterns = aggregate_pattern_weights(examples)
        estimator = DecisionTreeClassifier(weightCol="weight", maxDepth=6, seed=0)
        return cls(fields, None if patterns.isEmpty() else estimator.fit(patterns))

    def predict(self, values: DataFrame) -> DataFrame:
        """Add ``predicted_field``, defaulting to the first field if the training set was empty."""
        predictions = values.withColumn("prediction", F.lit(0))
        if self.tree is not None:
            featurized = with_features(
                values.withColumn("pattern", text_shape_features("text"))
            )
            predictions = self.tree.transform(featurized)
        field = F.get(F.lit(list(self.fields)), F.col("prediction").cast("int"))
        return predictions.select(*values.columns, field.alias("predicted_field"))
