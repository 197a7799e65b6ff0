"""A verifier trained on labelled pairs, using logistic regression on document similarity features."""

from __future__ import annotations

import math
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.functions.text import normalize_text, trigrams
from millrace.functions.vectors import SCORE_DECIMALS
from millrace.matching.evaluation import PAIR_KEY
from millrace.matching.verifiers import common_attribute_names, build_reply
from millrace.operators.sizing import repartition_evenly
from millrace.storage.scratch import materialize
from millrace.storage.tables import Table

_INTERCEPT = "intercept"
# Round weights to this precision so that task completion order does not affect the scores.
_WEIGHT_DECIMALS = 4
# Light regularization keeps the weights finite when a feature separates the labels perfectly.
_L2_PENALTY = 3


def _set_cosine_similarity(left: str, right: str) -> Column:
    """Return the cosine similarity of two sets, or null if either is empty."""
    return F.expr(
        f"try_divide(size(array_intersect({left}, {right})), sqrt(size({left})) * sqrt(size({right})))"
    )


def with_features(pairs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add a `features` array column and return the DataFrame along with the feature names.

    Features depend only on the attributes, so a model works regardless of which embedder produced the candidates.
    For each attribute they capture presence on both sides, equality and trigram overlap. `clash` features flag
    an attribute that disagrees even though others agree, such as for two branches of a chain or two businesses
    at the same address.
    """
    attribute_names = common_attribute_names(pairs)
    input_columns = pairs.columns
    trigram_columns = {
        f"_{side}{i}": trigrams(normalize_text(F.col(side)["attributes"][name]))
        for side in ("record", "entity")
        for i, name in enumerate(attribute_names)
    }
    overlaps = {
        f"_overlap{i}": _set_cosine_similarity(f"_record{i}", f"_entity{i}")
        for i in range(len(attribute_names))
    }
    features = {}
    for i, name in enumerate(attribute_names):
        features[f"{name} known"] = f"_overlap{i} IS NOT NULL"
        features[f"{name} same"] = f"_overlap{i} > 0.999999"
        features[f"{name} overlap"] = f"_overlap{i}"
        features[f"{name} clash"] = f"greatest(0, 1 - 2 * _overlap{i})"
    features["worst clash"] = f"1 - least(1, {', '.join(overlaps)})"
    values = ", ".join(
        f"coalesce(double({feature}), 0)" for feature in features.values()
    )
    with_overlaps = pairs.withColumns(trigram_columns).withColumns(overlaps)
    return with_overlaps.selectExpr(
        *map(quote_name, input_columns), f"array({values}) AS features"
    ), list(features)


@dataclass(frozen=True)
class PairModel:
    """Logistic regression weights by feature name. Instances are verifiers that score pairs entirely in the JVM."""

    weights: Mapping[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_names: list[str], n_pos: int, n_neg: int
    ) -> PairModel:
        """Train on rows with `label` and `features`. If either class is missing, return an intercept-only model."""
        if not n_pos or not n_neg:
            return cls(
                {
                    _INTERCEPT: math.log((n_pos + 1) / (n_neg + 1)),
                    **dict.fromkeys(feature_names, 0.0),
                }
            )
        # With so few features, Newton's method needs a tenth as many iterations as `LogisticRegression`.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY / (n_pos + n_neg), tol=1e-2
        )
        features = array_to_vector("features").alias("features")
        model = estimator.fit(examples.select(F.col("label").cast("double"), features))
        weights = zip(
            [_INTERCEPT, *feature_names],
            [model.intercept, *model.coefficients.toArray().tolist()],
        )
        return cls({name: round(weight, _WEIGHT_DECIMALS) for name, weight in weights})

    def probability(self, feature_names: list[str]) -> Column:
        terms = " + ".join(
            f"{self.weights[name]}D * features[{i}]"
            for i, name in enumerate(feature_names)
        )
        return F.expr(
            f"round(1 / (1 + exp(-({self.weights[_INTERCEPT]}D + {terms}))), {SCORE_DECIMALS})"
        )

    def __call__(self, pairs: DataFrame) -> DataFrame:
        featurized, feature_names = with_features(pairs)
        reply = build_reply(
            self.probability(feature_names), F.lit("Scored by the learned pair model")
        )
        return featurized.withColumn("reply", reply).drop("features")

    def save(self, table: Table) -> None:
        weights = pa.table(
            {"feature": list(self.weights), "weight": list(self.weights.values())}
        )
        table.replace(table.spark.createDataFrame(weights))

    @classmethod
    def load(cls, table: Table) -> PairModel:
        return cls(dict(table.read().collect()))


def cross_validate(
    labelled_pairs: DataFrame, n_folds: int = 4
) -> tuple[DataFrame, PairModel]:
    """Return each pair's out-of-fold `confidence_score` and a final model trained on all pairs.

    Folds are grouped by `record_id`, so a pair is never scored by a model trained on its record's labels.
    """
    featurized, feature_names = with_features(
        repartition_evenly(labelled_pairs, *PAIR_KEY)
    )
    fold = F.pmod(F.xxhash64("record_id"), F.lit(n_folds)).alias("fold")
    examples = materialize(
        featurized.select(*PAIR_KEY, "label", "features", fold), "examples"
    )
    counts = examples.groupBy("fold", "label").count().collect()

    def fit_excluding_fold(held_out: int) -> PairModel:
        train_counts = [row for row in counts if row.fold != held_out]
        n_pos, n_neg = (
            sum(row["count"] for row in train_counts if row.label == label)
            for label in (True, False)
        )
        return PairModel.fit(
            examples.filter(F.col("fold") != held_out), feature_names, n_pos, n_neg
        )

    with ThreadPoolExecutor(n_folds + 1) as pool:
        *fold_models, final_model = pool.map(fit_excluding_fold, range(n_folds + 1))
    score = F.coalesce(
        *(
            F.when(F.col("fold") == i, model.probability(feature_names))
            for i, model in enumerate(fold_models)
        )
    )
    return (
        examples.select(*PAIR_KEY, "label", score.alias("confidence_score")),
        final_model,
    )
