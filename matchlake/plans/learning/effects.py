"""Estimate each asset's effect on placement, controlling for the other assets on the board."""

import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.ridge import fit_ridge_with_joins
from matchlake.plans.learning.features import ASSET_FIELDS, asset_tokens
from matchlake.sources.inputs import read_match_files
from matchlake.sources.tables import overwrite_table
from matchlake.sources.workspace import checkpoint_with_metrics

L2_PENALTY = 0.001
INTERCEPT = "intercept:"
MAX_VOCAB_SIZE = 2**31 - 1

# MLlib holds every asset ID and coefficient on the driver and sends them to every task.
MAX_DRIVER_ASSETS = 100_000


def placement_effects(
    files: DataFrame, penalty: float = L2_PENALTY, max_central: int = MAX_DRIVER_ASSETS
) -> DataFrame:
    """Fit a ridge regression of placement on board assets, returning one row per asset plus the intercept.

    Minimizes the mean squared error plus `penalty` times the sum of squared coefficients. With more than
    `max_central` assets, the same model is fitted with distributed joins instead of MLlib.
    """
    boards = extract_placed_boards(files).select(
        asset_tokens().alias("tokens"), F.col("placement").cast("double")
    )
    boards, board_metrics = checkpoint_with_metrics(
        boards,
        mean=F.avg("placement"),
        spread=F.stddev_pop("placement"),
        tokens=F.sum(F.size("tokens")),
    )
    token_counts = (
        boards.select(F.explode(F.array_append("tokens", INTERCEPT)).alias("token"))
        .groupBy("token")
        .count()
    )
    token_counts, token_metrics = checkpoint_with_metrics(
        token_counts, assets=F.count_if(F.col("token") != INTERCEPT)
    )
    can_fit = board_metrics["spread"] and board_metrics["tokens"]
    if can_fit and token_metrics["assets"] > max_central:
        coefficients = _fit_with_joins(boards, penalty, board_metrics["mean"])
    else:
        # MLlib divides the ridge penalty by the label's standard deviation.
        effects = (
            _fit_with_mllib(boards, penalty * board_metrics["spread"])
            if can_fit
            else {INTERCEPT: board_metrics["mean"]}
        )
        arrow_table = pa.table(
            {"token": list(effects), "effect": pa.array(effects.values(), pa.float64())}
        )
        coefficients = files.sparkSession.createDataFrame(arrow_table)

    token_parts = F.split("token", ":", 2)
    return token_counts.join(coefficients, "token", "left").select(
        token_parts[0].alias("kind"),
        token_parts[1].alias("asset_id"),
        F.col("count").alias("boards"),
        F.zeroifnull("effect").alias("effect"),
    )


def _fit_with_mllib(boards: DataFrame, reg_param: float) -> dict[str, float]:
    """Return coefficients by token. MLlib solves the normal equations in one pass, or iterates above 4096 assets."""
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=MAX_VOCAB_SIZE
    ).fit(boards)
    ridge = LinearRegression(
        labelCol="placement",
        regParam=reg_param,
        standardization=False,
        maxIter=1000,
        tol=1e-10,
    )
    model = ridge.fit(vectorizer.transform(boards))
    return dict(zip(vectorizer.vocabulary, model.coefficients.toArray().tolist())) | {
        INTERCEPT: model.intercept
    }


def _fit_with_joins(boards: DataFrame, penalty: float, label_mean: float) -> DataFrame:
    effects = fit_ridge_with_joins(
        boards.withColumnRenamed("placement", "label"), penalty
    )
    intercept = effects.agg(
        F.lit(INTERCEPT), label_mean - F.sum(F.col("effect") * F.col("share"))
    )
    return effects.drop("share").union(intercept)


def placement_effects_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate and write the placement effect of every champion, item, trait and augment."""
    files = read_match_files(spark, data_dir, "placement", *ASSET_FIELDS)
    return overwrite_table(placement_effects(files), "placement_effects", out_dir)
