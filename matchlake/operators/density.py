"""DBSCAN over weighted champion sets, without materialising neighbour pairs.

Two sets are neighbours if each has at most one champion that the other lacks. Each set is assigned one `cell`
(blocking key) for itself and one per leave-one-out subset. Two distinct sets are neighbours if and only if they
share a cell, and they share at most one, their intersection. Neighbourhood weights are therefore sums over cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators.graphs import connected_components
from matchlake.operators.skew import skew_join
from matchlake.sources.workspace import checkpoint

MIN_BOARDS = 5
MIN_SHARE_PCT = 0.5

# A cell is identified by a fingerprint stored in these two 64-bit columns.
FINGERPRINT_COLUMNS = ("high", "low")


def cluster_by_density(
    compositions: DataFrame,
    *group_keys: str,
    min_boards: int = MIN_BOARDS,
    min_share_pct: float = MIN_SHARE_PCT
) -> DataFrame:
    """Add `point_type` and `archetype` to distinct compositions, clustering separately by non-null `group_keys`.

    A core point and its neighbours total at least `min_boards` boards and `min_share_pct` of their group. Connected
    core points form an archetype named after the first of them in sort order. A border point takes the first
    archetype in sort order among its core neighbours, and noise points have none.

    Each core point is represented in the graph by its most played cell, its `hub`. A hub holds a minimum share of all
    boards, so the graph stays small for any number of compositions. Both windows are bounded by the roster size.
    """
    compositions = checkpoint(compositions)
    composition_keys = [*group_keys, "composition"]
    cell_window = Window.partitionBy("cell")
    composition_window = Window.partitionBy(*composition_keys)
    cells = _assign_cells(
        _with_scope_total(compositions, group_keys), group_keys
    ).withColumn("cell_plays", F.sum("plays").over(cell_window))
    cells = cells.filter(F.col("is_whole") | (F.col("cell_plays") > F.col("plays")))

    neighbourhood_plays = F.col("plays") + F.sum(
        F.col("cell_plays") - F.col("plays")
    ).over(composition_window)
    is_core = (neighbourhood_plays >= min_boards) & (
        neighbourhood_plays * 100 >= F.col("total") * min_share_pct
    )
    cells = cells.withColumn(
        "hub",
        F.when(
            is_core,
            F.max(F.struct("cell_plays", "cell")).over(composition_window)["cell"],
        ),
    )
    core_cells = cells.select(
        *composition_keys, "hub", F.min("hub").over(cell_window).alias("node")
    ).dropna(subset=["node"])

    members = _members(checkpoint(core_cells), composition_keys)
    return checkpoint(
        compositions.join(members, composition_keys, "left").fillna(
            {"point_type": "noise"}
        )
    )


def _with_scope_total(
    compositions: DataFrame, group_keys: tuple[str, ...]
) -> DataFrame:
    totals = compositions.groupBy(*group_keys).agg(F.sum("plays").alias("total"))
    return (
        skew_join(compositions, totals, group_keys)
        if group_keys
        else compositions.withColumn("total", totals.scalar())
    )


def _assign_cells(compositions: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """Return one row per set and cell. Fingerprints XOR the champion hashes, so no subsets are materialised."""

    def xor_hash(hash_col: str, acc: Column, champion: Column) -> Column:
        return F.when(champion.isNull(), acc).otherwise(
            acc.bitwiseXOR(F.xxhash64(F.lit(hash_col), champion))
        )

    def hash_full_set(hash_col: str) -> Column:
        return F.aggregate(
            "champions",
            F.lit(0).cast("bigint"),
            lambda acc, champion: xor_hash(hash_col, acc, champion),
        )

    hashed = compositions.withColumns(
        {hash_col: hash_full_set(hash_col) for hash_col in FINGERPRINT_COLUMNS}
    )
    exploded = hashed.withColumn(
        "left_out", F.explode(F.array_append("champions", F.lit(None)))
    )
    cell = F.struct(
        *group_keys,
        *(
            xor_hash(hash_col, F.col(hash_col), F.col("left_out")).alias(hash_col)
            for hash_col in FINGERPRINT_COLUMNS
        )
    )
    return exploded.withColumns({"cell": cell, "is_whole": F.col("left_out").isNull()})


def _members(core_cells: DataFrame, composition_keys: list[str]) -> DataFrame:
    """Assign archetypes to core and border points, using the graph `node` of each cell that contains a core point."""
    roots = connected_components(
        core_cells.select(F.col("hub").alias("a"), F.col("node").alias("b"))
    )
    cells_with_roots = core_cells.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    is_core = F.col("hub").isNotNull()
    archetypes = (
        cells_with_roots.filter(is_core)
        .groupBy("root")
        .agg(F.min("composition").alias("archetype"))
    )
    members = skew_join(cells_with_roots, archetypes, "root").groupBy(*composition_keys)
    point_type = F.when(F.bool_or(is_core), "core").otherwise("border")
    return members.agg(
        point_type.alias("point_type"), F.min("archetype").alias("archetype")
    )
