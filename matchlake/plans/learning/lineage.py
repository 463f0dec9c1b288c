"""Name each patch's archetypes and track their lineage across patches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.arrays import distinct_values, length
from matchlake.functions.versions import extract_patch, version_sort_key
from matchlake.operators.compositions import composition_name, compositions
from matchlake.operators.density import cluster_by_density
from matchlake.operators.flatten import extract_placed_boards
from matchlake.operators.graphs import connected_components
from matchlake.operators.placement import percent
from matchlake.plans.analytics.boards import ARCHETYPE_FIELDS, carry, main_trait
from matchlake.plans.learning.archetypes import compute_cluster_stats
from matchlake.sources.catalogs import read_display_names
from matchlake.sources.inputs import read_match_files
from matchlake.sources.workspace import checkpoint

ARCHETYPE_KEY = ["patch", "archetype"]

# A core champion appears on at least this fraction of an archetype's boards.
MIN_CORE_SHARE = 0.5

# Minimum Jaccard similarity of core champions required to link archetypes in consecutive patches.
MIN_PARENT_SIMILARITY = 0.5


def build_named_archetypes(files: DataFrame, display_names: DataFrame) -> DataFrame:
    """Return each patch's density clusters with their stats, `core` champions and `name`.

    Following player convention, the name combines the cluster's most common main trait and item carry.
    `era` is the patch's sequence number in version order, and `next_patch` is the following patch.
    """
    boards = extract_placed_boards(files, extract_patch().alias("patch")).select(
        *("patch", "placement"),
        F.sort_array(distinct_values("units.character_id")).alias("champions"),
        F.create_map(F.lit("traits"), main_trait(), F.lit("champs"), carry()).alias(
            "built_around"
        ),
    )
    boards = checkpoint(
        boards.filter(F.col("patch").isNotNull() & (F.size("champions") > 0))
    )
    clustered = cluster_by_density(compositions(boards, "patch"), "patch")
    members = clustered.filter(F.col("archetype").isNotNull())

    patch_window = Window.orderBy(version_sort_key("patch"))
    patches = clustered.groupBy("patch").agg(F.sum("plays").alias("patch_boards"))
    patches = patches.withColumns(
        {
            "era": F.row_number().over(patch_window),
            "next_patch": F.lead("patch").over(patch_window),
        }
    )
    stats = compute_cluster_stats(members, *ARCHETYPE_KEY).join(patches, "patch")
    labeled = stats.join(_find_core_champions(members), ARCHETYPE_KEY).join(
        _build_labels(boards, members, display_names), ARCHETYPE_KEY, "left"
    )

    label_rank = F.row_number().over(
        Window.partitionBy("patch", "label").orderBy(F.desc("boards"), "archetype")
    )
    name = F.concat_ws(
        " #",
        F.coalesce("label", F.lit("Unnamed")),
        F.when(label_rank > 1, label_rank.cast("string")),
    )
    named = labeled.withColumns(
        {"name": name, "pick_pct": percent("boards", "patch_boards")}
    )
    return named.drop("label", "patch_boards")


def _find_core_champions(members: DataFrame) -> DataFrame:
    exploded = members.withColumn(
        "champion", F.explode(F.array_append("champions", F.lit(None)))
    )
    play_counts = exploded.groupBy(*ARCHETYPE_KEY, "champion").agg(
        F.sum("plays").alias("plays")
    )
    shares = play_counts.withColumn(
        "share",
        F.col("plays") / F.max("plays").over(Window.partitionBy(*ARCHETYPE_KEY)),
    )
    core = F.sort_array(
        F.collect_list(F.when(F.col("share") >= MIN_CORE_SHARE, F.col("champion")))
    )
    return shares.groupBy(*ARCHETYPE_KEY).agg(core.alias("core"))


def _build_labels(
    boards: DataFrame, members: DataFrame, display_names: DataFrame
) -> DataFrame:
    asset_cols = F.explode("built_around").alias("endpoint", "id")
    board_assets = boards.select(
        "patch", composition_name().alias("composition"), asset_cols
    )
    counts_by_composition = (
        board_assets.dropna()
        .groupBy(*board_assets.columns)
        .count()
        .join(members, ["patch", "composition"])
    )
    counts_by_archetype = counts_by_composition.groupBy(
        *ARCHETYPE_KEY, "endpoint", "id"
    ).agg(F.sum("count").alias("votes"))
    display_name = F.coalesce(F.nullif(F.trim("name"), F.lit("")), "id")
    sort_key = F.struct((-F.col("votes")).alias("rank"), display_name.alias("word"))
    label_parts = (
        F.min(F.when(F.col("endpoint") == endpoint, sort_key))["word"]
        for endpoint in ("traits", "champs")
    )
    named_counts = counts_by_archetype.join(display_names, ["endpoint", "id"], "left")
    return named_counts.groupBy(*ARCHETYPE_KEY).agg(
        F.concat_ws(" ", *label_parts).alias("label")
    )


def trace_lineage(archetypes: DataFrame) -> DataFrame:
    """Add each archetype's `parents` in the previous patch, its transition `event` and its `lineage`.

    The event is 'new', 'merged', 'split', 'drifted' or 'continued'. An archetype with no children gets an extra
    'vanished' row in the next patch. A lineage is named after the earliest archetype in its connected component.
    """
    archetypes = checkpoint(
        archetypes.withColumn("node", F.struct("era", "name", "patch"))
    )
    edges = checkpoint(_find_parent_edges(archetypes))
    parent_stats = edges.withColumn(
        "heirs", F.count("*").over(Window.partitionBy("parent"))
    ).groupBy("node")
    parent_stats = parent_stats.agg(
        F.sort_array(F.collect_list("parent.name")).alias("parents"),
        F.max("heirs").alias("heirs"),
        F.max("similarity").alias("similarity"),
    )
    components = connected_components(
        edges.select(F.col("node").alias("a"), F.col("parent").alias("b"))
    )
    root = F.coalesce("root", "node")
    event = (
        F.when(length("parents") == 0, "new")
        .when(length("parents") > 1, "merged")
        .when(F.col("heirs") > 1, "split")
        .when(F.col("similarity") < 1, "drifted")
        .otherwise("continued")
    )
    active = (
        archetypes.join(parent_stats, "node", "left")
        .join(components, "node", "left")
        .withColumn("event", event)
    )
    lineage = F.concat_ws(" since ", root["name"], root["patch"])
    active = active.withColumns(
        {"lineage": lineage, "parents": F.coalesce("parents", F.array())}
    )

    leaf_nodes = active.join(
        edges.select(F.col("parent").alias("node")), "node", "anti"
    ).dropna(subset=["next_patch"])
    vanished = leaf_nodes.select(
        F.col("next_patch").alias("patch"),
        *("name", "lineage", "core"),
        F.lit("vanished").alias("event"),
        F.array("name").alias("parents"),
        F.lit(0).alias("boards"),
        F.lit(0.0).alias("pick_pct"),
    )
    lineage_cols = (
        "patch",
        "name",
        "lineage",
        "event",
        "parents",
        "similarity",
        "core",
    )
    metric_cols = ("boards", "pick_pct", "avg_placement", "top_4_pct")
    return active.select(*lineage_cols, *metric_cols).unionByName(
        vanished, allowMissingColumns=True
    )


def _find_parent_edges(archetypes: DataFrame) -> DataFrame:
    """Return (node, parent) edges by core similarity. A patch has few archetypes, as each needs a minimum board share."""
    child_cores = archetypes.select(
        "node", "era", F.size("core").alias("size"), F.explode("core").alias("champion")
    )
    parent_cores = child_cores.withColumn("era", F.col("era") + 1).toDF(
        "parent", "era", "parent_size", "champion"
    )
    overlaps = (
        child_cores.join(parent_cores, ["era", "champion"])
        .groupBy("node", "parent", "size", "parent_size")
        .count()
    )
    similarity = F.col("count") / (
        F.col("size") + F.col("parent_size") - F.col("count")
    )
    return overlaps.select("node", "parent", similarity.alias("similarity")).filter(
        F.col("similarity") >= MIN_PARENT_SIMILARITY
    )


def archetype_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patch's named archetypes and how they drift, split, merge or vanish across patches."""
    files = read_match_files(spark, data_dir, *ARCHETYPE_FIELDS)
    return trace_lineage(
        build_named_archetypes(files, read_display_names(spark, data_dir))
    )
