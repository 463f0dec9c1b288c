"""Distributed ridge regression on token sets, for models with too many coefficients for a single machine."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlake.sources.workspace import IterationState, staged


def fit_ridge_with_joins(
    df: DataFrame, penalty: float, tolerance: float = 1e-8, max_steps: int = 1000
) -> DataFrame:
    """Regress `label` on each row's distinct `tokens`; return each `token`, its coefficient (`effect`) and row `share`.

    Minimises the mean squared error plus `penalty` times the sum of squared coefficients. The intercept is not
    regularised and equals the mean label minus sum(effect * share). Coefficients are kept in a table that is joined
    to the rows once per preconditioned conjugate gradient iteration. Raises ArithmeticError if the gradient has not
    reached the relative `tolerance` within `max_steps`.
    """
    num_rows, label_mean = df.agg(F.count("*"), F.avg("label")).first()
    indexed = df.select("*", F.monotonically_increasing_id().alias("row"))
    share = F.col("share")
    residual = F.col("residual")
    direction = F.col("direction")
    preconditioned = residual / (share * (1 - share) + penalty)
    metric_exprs = {
        "size": F.zeroifnull(F.sum(residual * preconditioned)),
        "mean_score": F.sum(share * preconditioned),
    }
    state = IterationState("ridge")

    with staged(
        indexed.select("row", "label", F.explode("tokens").alias("token")), "ridge-rows"
    ) as row_tokens:
        initial = row_tokens.groupBy("token").agg(
            (F.count("*") / num_rows).alias("share"),
            (F.sum(F.col("label") - label_mean) / num_rows).alias("residual"),
        )
        model, metrics = state.save_measuring(
            initial.withColumns({"effect": F.lit(0.0), "direction": preconditioned}),
            **metric_exprs,
        )
        threshold, mean_score = metrics["size"] * tolerance**2, metrics["mean_score"]
        for _ in range(max_steps):
            if metrics["size"] <= threshold:
                return model.select("token", "effect", "share")
            score = F.sum("direction").over(Window.partitionBy("row")) - mean_score
            scored = row_tokens.join(
                model.select("token", "direction"), "token"
            ).select("token", score.alias("score"))
            hessian_product = model.join(
                scored.groupBy("token").agg(F.sum("score").alias("pull")), "token"
            )
            hessian_product = hessian_product.withColumn(
                "pull", F.col("pull") / num_rows + penalty * direction
            )
            hessian_product, step_metrics = state.save_measuring(
                hessian_product, curvature=F.sum(direction * F.col("pull"))
            )

            prev_sq_norm, step_size = (
                metrics["size"],
                metrics["size"] / step_metrics["curvature"],
            )
            updates = {
                "effect": F.col("effect") + step_size * direction,
                "residual": residual - step_size * F.col("pull"),
            }
            model, metrics = state.save_measuring(
                hessian_product.withColumns(updates).drop("pull"), **metric_exprs
            )
            model = model.withColumn(
                "direction", preconditioned + metrics["size"] / prev_sq_norm * direction
            )
            mean_score = (
                metrics["mean_score"] + metrics["size"] / prev_sq_norm * mean_score
            )
    raise ArithmeticError(
        f"The ridge regression did not converge in {max_steps} steps."
    )
