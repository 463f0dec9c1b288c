"""Recommend a champion to complete a board, using naive Bayes over champion co-occurrence."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import distinct_values
from matchlake.operators import flatten
from matchlake.operators.dedup import latest_files
from matchlake.operators.matrices import recommend_top_k, sum_pair_weights
from matchlake.operators.ranking import get_top_k_per_group
from matchlake.operators.skew import skew_join
from matchlake.plans.learning.features import TEST_START_DATE, is_test
from matchlake.sources.inputs import read_match_files
from matchlake.sources.tables import overwrite_table
from matchlake.sources.workspace import checkpoint, checkpoint_with_metrics, new_job_dir

NUM_RECOMMENDATIONS = 3
QUANTIZATION_SCALE = 2.0**30

# Models with up to this many champions are sent to tasks as a dense matrix. Larger ones are scored with joins.
ROSTER_LIMIT = 500


def train(boards: DataFrame) -> DataFrame:
    """Fit the model, returning one row per co-occurring (`candidate`, `companion`) pair, including self-pairs.

    A candidate's log score is its `prior`, plus the `evidence` of each shown companion, minus its `cost` per
    shown champion. Counts use add-one smoothing, so unseen pairs need no row. All three terms are quantized
    to binary fixed-point values so that sums are exact and scores don't depend on summation order.
    """
    pair_counts = sum_pair_weights(
        boards.withColumn("boards", F.lit(1)), "champions", "champions", ["boards"]
    )
    pair_counts = checkpoint(pair_counts.toDF("candidate", "companion", "boards"))
    num_champions = pair_counts.select(
        F.count_if(F.col("candidate") == F.col("companion"))
    ).scalar()
    candidate_window = Window.partitionBy("candidate")
    candidate_board_count = F.max("boards").over(candidate_window)
    terms = {
        "prior": F.log(candidate_board_count),
        "evidence": F.log1p("boards"),
        "cost": F.log(
            F.sum("boards").over(candidate_window)
            - candidate_board_count
            + num_champions
        ),
    }
    return pair_counts.withColumns(
        {
            name: F.rint(term * QUANTIZATION_SCALE) / QUANTIZATION_SCALE
            for name, term in terms.items()
        }
    )


def recommend(
    model: DataFrame,
    boards: DataFrame,
    k: int = NUM_RECOMMENDATIONS,
    roster_limit: int = ROSTER_LIMIT,
) -> DataFrame:
    """Add top-k `suggestions` for each sorted `shown` set, and a `baseline` of the most played champions not in it."""
    champions = model.filter(F.col("candidate") == F.col("companion"))
    roster = champions.orderBy(F.desc("boards"), "candidate").take(roster_limit + 1)
    if len(roster) > roster_limit:
        return _recommend_with_joins(model, champions, boards, k)

    champion_index = {row.candidate: i for i, row in enumerate(roster)}
    weights = np.tile([-row.cost for row in roster], (len(roster) + 1, 1))
    for companion, candidate, evidence in model.select(
        "companion", "candidate", "evidence"
    ).collect():
        weights[champion_index[companion], champion_index[candidate]] += evidence
    suggestions = recommend_top_k(
        "shown",
        list(champion_index),
        np.array([row.prior for row in roster]),
        weights,
        k,
    )
    baseline = F.slice(F.array_except(F.lit(list(champion_index)), "shown"), 1, k)
    return boards.withColumns({"baseline": baseline, "suggestions": suggestions})


def _recommend_with_joins(
    model: DataFrame, champions: DataFrame, boards: DataFrame, k: int
) -> DataFrame:
    """Score each distinct `shown` set once using joins, matching the matrix implementation's scores and ranking.

    If a candidate co-occurs with no champion in a set, its score depends on the set only through its size. It is
    therefore enough to score the co-occurring candidates plus the top candidates by base score for each set size.
    """
    shown_sets = boards.select("shown").distinct().withColumn("size", F.size("shown"))
    shown_sets, metrics = checkpoint_with_metrics(
        shown_sets, sizes=F.collect_set("size")
    )
    candidates = champions.select("candidate", "boards", "prior", "cost")
    base_score = F.col("prior") - F.col("cost") * F.col("size")
    popularity_order = [F.desc("boards"), "candidate"]
    candidate_limit = k + max(metrics["sizes"], default=0)

    candidates_by_size = candidates.withColumn(
        "size", F.explode(F.lit(sorted(metrics["sizes"])).cast("array<int>"))
    )
    base_candidates = get_top_k_per_group(
        candidates_by_size,
        ["size"],
        [base_score.desc(), *popularity_order],
        candidate_limit,
    ).withColumn("evidence", F.lit(0.0))
    cooccurrences = shown_sets.withColumn("companion", F.explode("shown")).join(
        model, "companion"
    )
    evidence_cols = "shown", "size", "candidate", "evidence"
    evidence = cooccurrences.select(*evidence_cols).union(
        shown_sets.join(base_candidates, "size").select(*evidence_cols)
    )
    evidence = evidence.filter(~F.array_contains("shown", F.col("candidate")))
    scores = (
        evidence.groupBy("shown", "size", "candidate")
        .agg(F.sum("evidence").alias("evidence"))
        .join(candidates, "candidate")
    )
    sorted_candidates = F.sort_array(F.collect_list(F.struct("rank", "candidate")))[
        "candidate"
    ]
    top_k = get_top_k_per_group(
        scores,
        ["shown"],
        [(base_score + F.col("evidence")).desc(), *popularity_order],
        k,
    )
    recommendations = skew_join(
        boards,
        top_k.groupBy("shown").agg(sorted_candidates.alias("best")),
        "shown",
        "left",
    )

    most_played = (
        candidates.orderBy(*popularity_order)
        .limit(candidate_limit)
        .withColumn("rank", -F.col("boards"))
        .select(sorted_candidates)
        .scalar()
    )
    baseline = F.slice(F.array_except(most_played, "shown"), 1, k)
    suggestions = F.coalesce("best", F.array())
    return recommendations.select(
        *boards.columns, baseline.alias("baseline"), suggestions.alias("suggestions")
    )


def next_champ_recommender(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: date = TEST_START_DATE,
) -> DataFrame:
    """Train on games before `test_from`, then hold out each test board's last champion and recommend three candidates.

    Writes the model, the recommendations, and the hit rates of the model and the baseline.
    """
    job_dir = out_dir or new_job_dir(spark, "recommender")
    matches = latest_files(
        read_match_files(spark, data_dir, "units.character_id"),
        is_test(test_from),
        "participants",
    )
    boards = flatten.boards(matches).select(
        *("match_id", "slot", "is_test"),
        F.sort_array(distinct_values("units.character_id")).alias("champions"),
        F.try_element_at(F.array_compact("units.character_id"), F.lit(-1)).alias(
            "hidden"
        ),
    )
    boards = checkpoint(boards.filter(F.size("champions") > 1))
    model = overwrite_table(
        train(boards.filter(~F.col("is_test"))), "recommender_model", job_dir
    )

    test_boards = boards.filter("is_test").withColumn(
        "shown", F.array_remove("champions", F.col("hidden"))
    )
    recommendations = recommend(model, test_boards).select(
        "match_id", "slot", "hidden", "suggestions", "baseline"
    )
    recommendations = overwrite_table(
        recommendations, "recommender_suggestions", job_dir
    )
    hit_rates = (
        F.avg(F.array_contains(prediction_col, F.col("hidden")).cast("double")).alias(
            metric_name
        )
        for prediction_col, metric_name in (
            ("suggestions", "hit_rate"),
            ("baseline", "baseline_hit_rate"),
        )
    )
    overwrite_table(
        recommendations.select(F.count("*").alias("test_boards"), *hit_rates),
        "recommender_quality",
        job_dir,
    )
    return recommendations.drop("baseline")
