"""Bradley-Terry strength estimation from a head-to-head table.

As regularisation, each competitor gets one win and one loss against a virtual opponent of strength 1. This keeps
the strengths of unbeaten and winless competitors finite.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.sources.workspace import IterationState

# The head-to-head table has one row per pair of competitors, not per game. Up to this many competitors, the
# model is solved on the driver; above it, the model is fitted with iterative joins.
DIRECT_SOLVER_LIMIT = 1_000

TOLERANCE = 1e-9
MAX_ITERATIONS = 500


def fit_strengths(
    competitors: DataFrame, results: DataFrame, direct_limit: int = DIRECT_SOLVER_LIMIT
) -> DataFrame:
    """Return maximum-likelihood (`name`, `strength`) estimates, scaled to a geometric mean of 1.

    `competitors` holds the distinct names. `results` holds (`name`, `opponent`, `wins`, `losses`) in both
    directions for each pair that played. Both are read more than once and should be materialised.
    """
    names = sorted(
        name for (name,) in competitors.select("name").take(direct_limit + 1)
    )
    fitted = (
        _solve_newton(names, results)
        if len(names) <= direct_limit
        else _solve_fixed_point(competitors, results)
    )
    return fitted.select(
        "name",
        F.exp(F.col("skill") - fitted.select(F.avg("skill")).scalar()).alias(
            "strength"
        ),
    )


def _solve_newton(names: list[str], results: DataFrame) -> DataFrame:
    """Fit the log strengths on the driver with Newton's method, damping large steps."""
    index_by_name = {name: i for i, name in enumerate(names)}
    wins = np.zeros((len(names), len(names)))
    for name, opponent, win_count in results.select(
        "name", "opponent", "wins"
    ).collect():
        wins[index_by_name[name], index_by_name[opponent]] = win_count

    skill = np.zeros(len(names))
    for _ in range(MAX_ITERATIONS):
        win_prob = 1 / (1 + np.exp(skill - skill[:, None]))
        virtual_win_prob = 1 / (1 + np.exp(-skill))
        gradient = (
            (wins * win_prob.T - wins.T * win_prob).sum(axis=1)
            + 1
            - 2 * virtual_win_prob
        )
        pair_weights = (wins + wins.T) * win_prob * win_prob.T
        neg_hessian = (
            np.diag(
                pair_weights.sum(axis=1) + 2 * virtual_win_prob * (1 - virtual_win_prob)
            )
            - pair_weights
        )
        step = np.linalg.solve(neg_hessian, gradient)
        skill += step / (1 + np.abs(step).max(initial=0))
        if not names or np.ptp(step) < TOLERANCE:
            fitted = pa.table({"name": pa.array(names, pa.string()), "skill": skill})
            return results.sparkSession.createDataFrame(fitted)
    raise ArithmeticError("The strengths did not settle.")


def _solve_fixed_point(competitors: DataFrame, results: DataFrame) -> DataFrame:
    """Run the fixed-point iteration of Newman (2023), damped because all competitors are updated simultaneously.

    Only the virtual games constrain the common offset of all skills, so it would converge very slowly. The
    offset therefore gets a separate Newton step.
    """
    state = IterationState("skills")
    skills = competitors.select("name", F.lit(0.0).alias("skill"))
    win_prob = _logistic(F.col("skill") - F.col("rival_skill"))
    virtual_win_prob = _logistic(F.col("skill"))
    for _ in range(MAX_ITERATIONS):
        matchups = results.join(skills, "name").join(
            skills.toDF("opponent", "rival_skill"), "opponent"
        )
        weighted_totals = matchups.groupBy("name").agg(
            F.sum(F.col("wins") * (1 - win_prob)).alias("up"),
            F.sum(F.col("losses") * win_prob).alias("down"),
        )
        ratio = (F.zeroifnull("up") + 1 - virtual_win_prob) / (
            F.zeroifnull("down") + virtual_win_prob
        )
        updated = skills.join(weighted_totals, "name", "left").withColumn(
            "step", F.log(ratio) * 2 / 3
        )
        updated, metrics = state.save_measuring(
            updated.select(
                "name", (F.col("skill") + F.col("step")).alias("skill"), "step"
            ),
            change=F.max(F.abs("step")),
            level=F.sum(1 - 2 * virtual_win_prob)
            / F.sum(2 * virtual_win_prob * (1 - virtual_win_prob)),
        )
        skills = updated.select(
            "name",
            (F.col("skill") + metrics["level"] / (1 + abs(metrics["level"]))).alias(
                "skill"
            ),
        )
        if max(metrics["change"], abs(metrics["level"])) < TOLERANCE:
            return skills
    raise ArithmeticError("The strengths did not settle.")


def _logistic(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))
