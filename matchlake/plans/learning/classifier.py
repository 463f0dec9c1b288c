"""Predict a final board's probability of a top-4 finish with a model trained on earlier games."""

import uuid
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import length, flatten_null_safe
from matchlake.functions.labels import board_value
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.placement import is_top_4
from matchlake.plans.learning.features import (
    ASSET_FIELDS,
    TEST_START_DATE,
    active_traits,
    asset_ids,
    is_test,
)
from matchlake.sources.inputs import read_match_files
from matchlake.sources.tables import overwrite_table
from matchlake.sources.workspace import checkpoint_with_metrics, new_job_dir

# Assets are hashed into this many features, so the model's size doesn't depend on the data.
NUM_ASSET_FEATURES = 2**14

# L2 regularization strength. It is divided by the training set size, so it weakens with more data.
PRIOR_STRENGTH = 30

# Caps on the numeric features. Larger values add no signal, and some boards list hundreds of units.
FEATURE_CAPS = {
    "tiers": 30,
    "unit_count": 12,
    "item_count": 24,
    "styles": 20,
    "gold": 200,
}

# Probabilities are rounded to this many decimal places when computing the ROC curve.
ROC_DIGITS = 5


def build_board_features(boards: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return `passthrough_cols` and a `features` vector of scaled numeric features and hashed assets."""

    def sum_array(values: Column) -> Column:
        return F.zeroifnull(
            F.aggregate(
                values, F.lit(0.0), lambda acc, value: acc + F.zeroifnull(value)
            )
        )

    numeric_features = {
        "tiers": sum_array(F.col("units.tier")),
        "unit_count": length("units"),
        "item_count": length(F.array_compact(flatten_null_safe("units.item_names"))),
        "styles": sum_array(active_traits()["style"]),
        "gold": board_value("units"),
    }
    scaled_cols = (
        F.least(10 * value / FEATURE_CAPS[name], F.lit(10.0)).alias(name)
        for name, value in numeric_features.items()
    )
    feature_inputs = boards.select(
        *passthrough_cols,
        flatten_null_safe(F.array(*asset_ids().values())).alias("tokens"),
        *scaled_cols,
    )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="assets",
        numFeatures=NUM_ASSET_FEATURES,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=[*FEATURE_CAPS, "assets"], outputCol="features"
    )
    assembled = assembler.transform(hasher.transform(feature_inputs))
    return assembled.select(
        *passthrough_cols, F.col("features").alias("features", metadata={})
    )


def train(examples: DataFrame, num_examples: int) -> LogisticRegressionModel:
    """Fit a regularized logistic regression to `num_examples` rows of board features with a `top_4` label."""
    estimator = LogisticRegression(
        family="binomial",
        regParam=PRIOR_STRENGTH / num_examples,
        standardization=False,
        tol=1e-4,
    )
    return estimator.fit(examples.withColumn("label", F.col("top_4").cast("double")))


def predict(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Add the `probability` of a top-4 finish, defaulting to 0.5 if `model` is None."""
    if model is None:
        return examples.withColumn("probability", F.lit(0.5))
    top_4_prob = vector_to_array(F.col("probability"))[1]
    return model.transform(examples).select(
        *examples.columns, top_4_prob.alias("probability")
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return a single row with the number of scored boards, log loss and ROC AUC."""
    true_class_prob = F.when(F.col("top_4"), F.col("probability")).otherwise(
        1 - F.col("probability")
    )
    score_bins = predictions.groupBy(
        F.round("probability", ROC_DIGITS).alias("score")
    ).agg(
        F.count_if("top_4").cast("double").alias("hits"),
        F.count_if(~F.col("top_4")).cast("double").alias("misses"),
        F.sum(-F.log(F.greatest(true_class_prob, F.lit(1e-15)))).alias("loss"),
    )
    ranked_bins = score_bins.withColumn(
        "outranked", F.sum("misses").over(Window.orderBy("score")) - F.col("misses") / 2
    )
    board_count = F.sum(F.col("hits") + F.col("misses"))
    return ranked_bins.select(
        F.zeroifnull(board_count).cast("bigint").alias("test_boards"),
        (F.sum("loss") / board_count).alias("log_loss"),
        F.try_divide(
            F.sum(F.col("hits") * F.col("outranked")), F.sum("hits") * F.sum("misses")
        ).alias("roc_area"),
    )


def top_four_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train on games before `test_from`, score the test set, and write the model, predictions and metrics.

    Each run saves its model to a unique directory, recorded in the quality table. The model is reloaded for
    scoring because a freshly fitted one would serialize its training summary and the session into tasks.
    """
    job_dir = out_dir or new_job_dir(spark, "top_four")
    files = read_match_files(
        spark, data_dir, "placement", *ASSET_FIELDS, "units.rarity", "units.tier"
    )
    boards = extract_placed_boards(files, is_test(test_from)).withColumn(
        "top_4", is_top_4(F.col("placement"))
    )
    examples = build_board_features(boards, "match_id", "slot", "is_test", "top_4")
    examples, metrics = checkpoint_with_metrics(
        examples, training=F.count_if(~F.col("is_test"))
    )

    model = model_path = None
    if metrics["training"]:
        model_path = f"{job_dir}/top_four_models/{uuid.uuid4().hex}"
        train(examples.filter(~F.col("is_test")), metrics["training"]).save(model_path)
        model = LogisticRegressionModel.load(model_path)
    predictions = predict(model, examples.filter("is_test")).select(
        "match_id", "slot", "top_4", "probability"
    )
    predictions = overwrite_table(predictions, "top_four_scores", job_dir)
    overwrite_table(
        evaluate(predictions).withColumn(
            "model_path", F.lit(model_path).cast("string")
        ),
        "top_four_quality",
        job_dir,
    )
    return predictions
