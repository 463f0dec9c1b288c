"""Parallel greedy set cover that selects multiple sets per iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlake.operators.skew import skew_join
from matchlake.sources.workspace import IterationState, stage, staged

# Candidates are limited to the frontier: the largest sets, which hold up to this fraction of the uncovered pairs.
FRONTIER_FRACTION = 1 / 8

# Update all pairs and select a new frontier once the current one has shrunk to this fraction of its pairs.
EXHAUSTED_FRACTION = 1 / 16

# Up to this many pairs, a full iteration is cheaper than selecting a frontier.
FEW_PAIRS = 20_000


def greedy_cover(pairs: DataFrame) -> DataFrame:
    """Return the sets that sequential greedy set cover would select, given distinct (`set`, `element`) pairs.

    The greedy algorithm selects the set with the most uncovered elements, breaking ties by lowest `set` value. A set
    that ranks first for all its uncovered elements is certain to be selected, so each iteration selects all such sets.
    Iterations use numeric surrogate keys that preserve the sort order of the sets.
    """
    surrogate_key = F.monotonically_increasing_id()
    sets = stage(
        pairs.select("set")
        .distinct()
        .orderBy("set")
        .withColumn("set_number", surrogate_key),
        "cover",
    )
    with staged(
        pairs.select("element").distinct().withColumn("element_number", surrogate_key),
        "cover",
    ) as elements:
        indexed_pairs = skew_join(
            skew_join(pairs, elements, "element", "left"), sets, "set"
        )
        selected_sets = _select_cover_sets(
            indexed_pairs.select("set_number", "element_number").toDF("set", "element")
        )
    return sets.join(selected_sets.toDF("set_number"), "set_number").select("set")


def _select_cover_sets(pairs: DataFrame) -> DataFrame:
    """Select covering sets one frontier at a time. Selected sets stay in the iteration state with a null element.

    Larger inputs need more iterations but no more frontiers, so the number of full passes doesn't grow.
    """
    state = IterationState("cover")
    uncovered_count = F.count("element")
    state_df, metrics = state.save_measuring(pairs, uncovered=uncovered_count)
    frontier_state = IterationState("cover")
    while metrics["uncovered"]:
        uncovered_pairs = state_df.filter(F.col("element").isNotNull())
        selected_sets = state_df.filter(F.col("element").isNull())
        if metrics["uncovered"] > FEW_PAIRS:
            selected_pairs = _cover_frontier(uncovered_pairs, frontier_state)
        else:
            selected_pairs = _filter_top_ranked_sets(
                uncovered_pairs, _order_sets_by_size(uncovered_pairs)
            )
        next_df = skew_join(
            uncovered_pairs, selected_pairs, "element", "anti"
        ).unionByName(selected_sets)
        next_df = next_df.unionByName(
            selected_pairs.select("set").distinct(), allowMissingColumns=True
        )
        state_df, metrics = state.save_measuring(
            next_df.hint("rebalance", "set"), uncovered=uncovered_count
        )
    return state_df.select("set")


def _cover_frontier(pairs: DataFrame, state: IterationState) -> DataFrame:
    """Run greedy iterations on the largest sets and return the selected pairs.

    Sets only shrink, so a set below the size cutoff can't outrank one in the frontier, and a set that falls below it
    is removed. Any number of sets may tie at the percentile boundary, so they are deferred unless they are the largest.
    """
    boundary = F.ceil(F.percentile("order", FRONTIER_FRACTION, -F.col("order")))
    (cutoff,) = (
        _order_sets_by_size(pairs)
        .select(F.greatest(boundary - 1, F.min("order")))
        .first()
    )
    state_df = pairs.withColumn("taken", F.lit(False))
    is_selected = F.col("taken")
    uncovered_counts = []
    while (
        not uncovered_counts
        or uncovered_counts[-1] > uncovered_counts[0] * EXHAUSTED_FRACTION
    ):
        uncovered_pairs = state_df.filter(~is_selected)
        candidates = _order_sets_by_size(uncovered_pairs).filter(
            F.col("order") <= cutoff
        )
        selected_pairs = _filter_top_ranked_sets(
            uncovered_pairs, candidates
        ).withColumn("taken", F.lit(True))
        next_df = skew_join(
            skew_join(uncovered_pairs, candidates, "set", "semi"),
            selected_pairs,
            "element",
            "anti",
        )
        next_df = next_df.unionByName(selected_pairs).unionByName(
            state_df.filter(is_selected)
        )
        state_df, metrics = state.save_measuring(
            next_df.hint("rebalance", "set"), open=F.count_if(~is_selected)
        )
        uncovered_counts.append(metrics["open"])
    return state_df.filter(is_selected).select("set", "element")


def _order_sets_by_size(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("set").agg((-F.count("*")).alias("order"))


def drop_redundant_sets(pairs: DataFrame) -> DataFrame:
    """Drop redundant sets, smallest first; return each remaining set's `size` and exclusive element count (`sole`).

    Sets dropped in the same iteration are disjoint, so every element stays covered.
    """
    state = IterationState("cover")
    while True:
        coverage_counts = pairs.groupBy("element").agg(F.count("*").alias("holders"))
        pairs_with_counts = state.save(skew_join(pairs, coverage_counts, "element"))
        pairs = pairs_with_counts.select("set", "element")
        sets = pairs_with_counts.groupBy("set").agg(
            F.count("*").alias("size"), F.count_if(F.col("holders") == 1).alias("sole")
        )
        redundant = sets.filter(F.col("sole") == 0).select(
            "set", F.col("size").alias("order")
        )
        if redundant.isEmpty():
            return sets
        pairs = skew_join(
            pairs,
            _filter_top_ranked_sets(pairs, redundant).select("set").distinct(),
            "set",
            "anti",
        )


def _filter_top_ranked_sets(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the pairs of candidates that rank first for all their elements. abs(`order`) must equal the set size."""
    by_element = skew_join(pairs, candidates, "set").groupBy("element")
    top_per_element = by_element.agg(
        F.min(F.struct("order", "set")).alias("first")
    ).select("element", "first.*")
    top_sets = (
        top_per_element.groupBy("set", "order")
        .count()
        .filter(F.col("count") == F.abs("order"))
    )
    return skew_join(top_per_element, top_sets, "set", "semi").select("set", "element")
