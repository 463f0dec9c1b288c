"""Exact Jaccard similarity self-join, implemented with equi-joins on set signatures."""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum set size for matching by subset enumeration; larger sets have too many subsets. At a similarity
# threshold of 3/4, this covers every possible match for a typical board, which has at most 12 champions.
SUBSET_LIMIT = 16


def find_similar_pairs(
    df: DataFrame, key: str, members_col: str, threshold: Fraction
) -> DataFrame:
    """Return all row pairs whose sorted, distinct `members_col` arrays have a Jaccard `similarity` >= `threshold`.

    Rows are returned as structs `a` and `b`, with the smaller key in `a`. The input must not contain duplicate sets.
    """
    df = df.select(
        F.struct(*df.columns).alias("row"), F.col(members_col).alias("members")
    )
    subset_pairs = _join_on_subsets(
        df.filter(F.size("members") <= SUBSET_LIMIT), members_col, threshold
    )
    a, b = F.col("a"), F.col("b")
    is_ordered = a[key] < b[key]
    candidates = _join_on_hash_buckets(df, threshold).filter(a[key] != b[key])
    candidates = candidates.select(
        F.when(is_ordered, a).otherwise(b).alias("a"),
        F.when(is_ordered, b).otherwise(a).alias("b"),
    )

    intersection_size = F.size(F.array_intersect(a[members_col], b[members_col]))
    union_size = F.size(a[members_col]) + F.size(b[members_col]) - intersection_size
    verified = candidates.filter(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).distinct()
    return (
        subset_pairs.filter(is_ordered)
        .unionByName(verified)
        .withColumn("similarity", intersection_size / union_size)
    )


def _times(size: Column, ratio: Fraction) -> Column:
    return F.floor(size * ratio.numerator / ratio.denominator).cast("int")


def _join_on_subsets(df: DataFrame, members_col: str, threshold: Fraction) -> DataFrame:
    """Self-join sets on a shared subset and the number of elements each may drop to reach it.

    Every match meets the threshold, so the cost of the join is proportional to the output size.
    """
    level = df.select(
        "row",
        F.col("members").alias("subset"),
        F.lit(0).alias("dropped"),
        F.lit(0).alias("start"),
    )
    levels = [level]
    for num_dropped in range(1, int(SUBSET_LIMIT * (1 - threshold)) + 1):
        level = (
            level.filter(
                _times(F.size(F.col("row")[members_col]), 1 - threshold) >= num_dropped
            )
            .select(
                "row",
                "subset",
                "start",
                F.posexplode("subset").alias("position", "member"),
            )
            .filter(F.col("position") >= F.col("start"))
            .select(
                "row",
                F.array_except("subset", F.array("member")).alias("subset"),
                F.lit(num_dropped).alias("dropped"),
                F.col("position").alias("start"),
            )
        )
        levels.append(level)
    subsets = reduce(DataFrame.unionByName, levels)
    subsets = subsets.withColumns(
        {"hash": F.xxhash64("subset"), "size": F.size("subset")}
    )

    max_dropped = _times(F.col("size"), (1 - threshold) / threshold) - F.col("dropped")
    join_keys = ["hash", "size"]
    probes = subsets.select(
        F.col("row").alias("a"),
        *join_keys,
        F.explode(F.sequence(F.lit(0), max_dropped)).alias("dropped")
    )
    matched = probes.join(
        subsets.select(F.col("row").alias("b"), *join_keys, "dropped"),
        [*join_keys, "dropped"],
    )
    intersection = F.array_intersect(F.col("a")[members_col], F.col("b")[members_col])
    return matched.filter(F.size(intersection) == F.col("size")).select("a", "b")


def _join_on_hash_buckets(df: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs in which the larger set exceeds `SUBSET_LIMIT`.

    Members are hashed into one more bucket than the maximum symmetric difference of two similar sets, so
    by the pigeonhole principle similar sets have at least one identical bucket.
    """
    size = F.size("members")
    max_candidate_size = _times(size, 1 / threshold)
    oversized = df.filter(size > SUBSET_LIMIT).withColumn("larger_size", size)
    candidates = df.filter(max_candidate_size > SUBSET_LIMIT).withColumn(
        "larger_size",
        F.explode(
            F.sequence(F.greatest(size, F.lit(SUBSET_LIMIT + 1)), max_candidate_size)
        ),
    )

    def build_signatures(sets_df: DataFrame, row_alias: str) -> DataFrame:
        max_differences = _times(
            F.col("larger_size"), 2 * (1 - threshold) / (1 + threshold)
        )
        bucket_members = F.filter(
            "members",
            lambda member: F.pmod(F.hash(member), max_differences + 1) == F.col("part"),
        )
        buckets = sets_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), max_differences))
        )
        return buckets.select(
            F.col("row").alias(row_alias),
            "larger_size",
            "part",
            bucket_members.alias("content"),
        )

    matched = build_signatures(oversized, "a").join(
        build_signatures(candidates, "b"), ["larger_size", "part", "content"]
    )
    return matched.select("a", "b")
