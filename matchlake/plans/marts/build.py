"""The nightly model build, from the four warehouse tables to the materialized marts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.plans.marts import core, intermediate, staging
from matchlake.sources.inputs import read_input
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, run_concurrently

WAREHOUSE_TABLES = (
    "units_played_all",
    "traits_played_all",
    "augments_played_all",
    "unit_rarity",
)

# Entity name column for each mart.
MART_SUBJECTS = {
    "champ_stats": "champion",
    "augment_stats": "augment",
    "trait_stats": "trait",
}


def define_models(
    units: DataFrame, traits: DataFrame, augments: DataFrame, rarity: DataFrame
) -> dict[str, DataFrame]:
    """Return all models as lazy DataFrames, keyed by name in dependency order."""
    staging_models = {
        "champs_played_all": staging.stage_units(units),
        "traits_played_all": staging.stage_traits(traits),
        "augments_played_all": staging.stage_augments(augments),
        "champ_costs": staging.stage_costs(rarity),
    }
    intermediate_models = {
        "int_champs_played_all": intermediate.nest_champions(units),
        "int_champ_items": intermediate.get_top_items(
            intermediate.compute_equip_totals(staging_models["champs_played_all"])
        ),
        "int_traits_all": intermediate.label_traits(
            staging_models["traits_played_all"]
        ),
    }
    marts = {
        "champ_stats": core.build_champion_mart(units, staging_models["champ_costs"]),
        "augment_stats": core.build_augment_mart(staging_models["augments_played_all"]),
        "trait_stats": core.build_trait_mart(intermediate_models["int_traits_all"]),
    }
    return staging_models | intermediate_models | marts


def read_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Define the models over the warehouse tables in `data_dir`."""
    return define_models(
        *(read_input(spark, data_dir, table) for table in WAREHOUSE_TABLES)
    )


def register_views(models: dict[str, DataFrame]) -> None:
    """Register the models as temporary views so they can be queried with `spark.sql`."""
    for name, model in models.items():
        model.createOrReplaceTempView(name)


def build_models(
    spark: SparkSession, data_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the marts under `out_dir`, then register all models as views and return them."""
    models, tables = read_models(spark, data_dir), {
        mart: Table(spark, f"{out_dir}/{mart}") for mart in MART_SUBJECTS
    }
    run_concurrently(
        spark,
        *(partial(table.overwrite, models[mart]) for mart, table in tables.items()),
    )
    models |= {mart: table.read() for mart, table in tables.items()}
    register_views(models)
    return models


def warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the model build and return the union of the three materialized marts."""
    models = build_models(spark, data_dir, out_dir or new_job_dir(spark, "marts"))
    marts = (
        models[mart].withColumnRenamed(name_col, "name").withColumn("mart", F.lit(mart))
        for mart, name_col in MART_SUBJECTS.items()
    )
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), marts)
    return unioned.select(
        "mart",
        "name",
        "style",
        "cost",
        "avg_placement",
        "top_4_pct",
        "top_1_pct",
        "times_played",
    )
