"""Open probability prediction for impressions, using logistic regression on slot, popularity and co-occurrence."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp

from corater.concurrency import map_concurrently
from corater.functions.arithmetic import clamp
from corater.operators.partitioning import lookup_join
from corater.operators.ratings import (
    USER_ITEM_KEY,
    RATING_SCALE,
    USER_KEY,
    count_items_per_user,
    has_user_and_item,
)
from corater.operators.scoring import join_source_items
from corater.operators.similarity import cosine_model
from corater.sources.stored import write_table
from corater.sources.workspace import materialize

# Each feature is a SQL expression over an impression and its joined statistics. Nulls default to 0.
FEATURES = {
    "depth": "ln(greatest(slot, 1))",
    "slot_unknown": "double(slot IS NULL)",
    "popularity": "ln(1 + n_raters)",
    "acclaim": "excess / (n_raters + 3)",
    "activity": "ln(1 + n_items)",
    "affinity": "asinh(score)",
    "closest_item": "max_weight",
}


def add_impression_features(impressions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns. Pair features exclude the user's rating of the shown item to avoid label leakage."""
    ratings = ratings.withColumn("rating", clamp("rating", *RATING_SCALE))

    def compute_item_stats() -> DataFrame:
        deviation = col("rating") - (ratings.agg(avg("rating")).first()[0] or 0.0)
        return ratings.groupBy("item_id").agg(
            count("*").alias("n_raters"), F.sum(deviation).alias("excess")
        )

    def compute_user_stats() -> DataFrame:
        return count_items_per_user(ratings)

    def compute_pair_stats() -> DataFrame:
        shown_pairs = (
            impressions.filter(has_user_and_item()).select(*USER_ITEM_KEY).distinct()
        )
        by_pair = join_source_items(
            shown_pairs, ratings, materialize(cosine_model(ratings), "weights")
        ).groupBy(*USER_ITEM_KEY)
        return by_pair.agg(
            F.sum(col("weight") * col("rating")).alias("score"),
            F.max("weight").alias("max_weight"),
        )

    item_stats, user_stats, pair_stats = map_concurrently(
        ratings.sparkSession,
        lambda compute: materialize(compute(), "statistics"),
        [compute_item_stats, compute_user_stats, compute_pair_stats],
    )
    enriched = impressions
    for stats, join_key in (
        (item_stats, ["item_id"]),
        (user_stats, USER_KEY),
        (pair_stats, USER_ITEM_KEY),
    ):
        enriched = lookup_join(enriched, stats, join_key, ["impression_id"], "left")
    feature_exprs = (
        f"coalesce({expression}, 0D) AS {name}" for name, expression in FEATURES.items()
    )
    return enriched.selectExpr(*impressions.columns, *feature_exprs)


@dataclass(frozen=True)
class OpeningModel:
    """Predicts the log odds of an open as the `intercept` plus the features weighted by their `coefficients`."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, penalty: float = 1e-4) -> "OpeningModel":
        """Fit on rows with the `FEATURES` and a non-null `opened`. If a class is missing, fit only the base rate."""
        n_opened, n_unopened = examples.agg(
            count_if("opened"), count_if(~col("opened"))
        ).first()
        if not n_opened or not n_unopened:
            return cls(
                float(np.log((n_opened + 1) / (n_unopened + 1))),
                dict.fromkeys(FEATURES, 0.0),
            )
        training_data = examples.select(
            col("opened").cast("double").alias("label"),
            array_to_vector(array(*FEATURES)).alias("features"),
        )
        model = LogisticRegression(regParam=penalty, maxIter=30, tol=1e-4).fit(
            training_data
        )
        return cls(
            model.intercept,
            dict(zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OpeningModel":
        """Load a model written to `path` by `save`."""
        params = spark.read.parquet(path).first().asDict()
        return cls(params.pop("intercept"), params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table."""
        params = pa.Table.from_pylist(
            [{"intercept": self.intercept, **self.coefficients}]
        )
        write_table(spark.createDataFrame(params), path)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a `probability` column to rows with the `FEATURES`."""
        log_odds = self.intercept + sum(
            col(name) * value for name, value in self.coefficients.items()
        )
        return features.withColumn("probability", 1 / (1 + exp(-log_odds)))
