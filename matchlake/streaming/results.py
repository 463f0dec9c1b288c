"""Streaming aggregates: daily augment stats, top items per champion, current-patch trait stats and player form."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.dates import utc_date
from matchlake.functions.versions import max_version
from matchlake.operators import flatten
from matchlake.operators.days import collect_distinct_days, lookup_by_keys
from matchlake.operators.placement import (
    merge_totals,
    is_top_4,
    placement_metric_exprs,
    placement_total_exprs,
)
from matchlake.operators.ranking import get_top_k_per_group
from matchlake.operators.skew import skew_join
from matchlake.plans.lake.selection import filter_ranked_files
from matchlake.plans.marts.intermediate import compute_equip_totals, get_top_items
from matchlake.plans.marts.staging import stage_units
from matchlake.sources.inputs import get_match_file_schema, get_input_table
from matchlake.sources.revisions import MergeOnReadTable
from matchlake.sources.streams import run_available_now, stream_input
from matchlake.sources.tables import Table
from matchlake.sources.workspace import new_job_dir, staged

AUGMENT_DAY_KEY = ["game_date", "augment_id"]
TRAIT_STYLE_KEY = ["trait_id", "style", "patch"]
TRAIT_PLAY_KEY = ["match_id", "placement", *TRAIT_STYLE_KEY]
RESULT_COLUMNS = ["game_datetime", "match_id", "placement"]
FORM_WINDOW_SIZE = 20


def track_daily_augments(files_df: DataFrame, job_dir: str) -> Table:
    """Maintain placement totals per game date and augment, deduplicating plays no matter how late they arrive.

    Processed plays are stored in a state table with one record per match, and each micro-batch reads only its own
    date partitions. The state table is committed last, so a retried batch identifies the same new plays.
    """
    boards_df = flatten.boards(
        files_df.select(_game_date(), "match_id", "participants")
    )
    plays_df = boards_df.select(
        "game_date", "match_id", "placement", F.explode("augments").alias("augment_id")
    ).dropna()
    totals_table = Table(files_df.sparkSession, f"{job_dir}/daily_augment_totals")
    state_table = Table(
        files_df.sparkSession, f"{job_dir}/counted_augments", ["game_date"]
    )
    totals_table.create(
        plays_df.groupBy(*AUGMENT_DAY_KEY).agg(*placement_total_exprs()).schema
    )
    state_table.create(_group_plays_by_match(plays_df).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        state_df = state_table.read().filter(
            F.col("game_date").isin(collect_distinct_days(batch_df, "game_date"))
        )
        processed_df = skew_join(
            state_df, batch_df.select("match_id").distinct(), "match_id", "semi"
        )
        with staged(
            batch_df.distinct().join(
                _explode_plays(processed_df), batch_df.columns, "anti"
            ),
            "fresh_plays",
        ) as new_plays_df:
            if not totals_table.has_batch(batch_id):
                batch_totals_df = new_plays_df.groupBy(*AUGMENT_DAY_KEY).agg(
                    *placement_total_exprs()
                )
                totals_table.overwrite(
                    merge_totals(AUGMENT_DAY_KEY, totals_table.read(), batch_totals_df),
                    batch=batch_id,
                )
            state_table.append(_group_plays_by_match(new_plays_df), batch=batch_id)

    run_available_now(plays_df, job_dir, "daily_augments", process_batch)
    return totals_table


def track_favourite_items(
    units_df: DataFrame, job_dir: str, since_version: int = 0
) -> Table:
    """Maintain each champion's most equipped items, using one counter per champion and item as streaming state.

    The counters require an append-only source. `since_version` is the source version of the latest non-append
    commit; the counts are reset when it changes.
    """
    top_items_table = Table(units_df.sparkSession, f"{job_dir}/champ_items")
    equip_totals_df = compute_equip_totals(stage_units(units_df))
    top_items_table.create(get_top_items(equip_totals_df, digits=None).schema)
    if top_items_table.notes().get("since", since_version) != since_version:
        top_items_table.clear()

    def process_batch(running_totals_df: DataFrame, _: int) -> None:
        top_items_table.overwrite(
            get_top_items(running_totals_df, digits=None), since=since_version
        )

    run_available_now(
        equip_totals_df,
        job_dir,
        f"items_since_{since_version}",
        process_batch,
        "complete",
    )
    return top_items_table


def track_current_traits(files_df: DataFrame, job_dir: str) -> Table:
    """Maintain placement totals per active trait and style for the latest ranked patch seen so far.

    Processed plays are stored with one record per match in a state table that is overwritten on a new patch. Each
    micro-batch reads only the date partitions that contain its matches. The state table is committed last and
    records the patch in its metadata, so a retried batch identifies the same new plays.
    """
    spark = files_df.sparkSession
    ranked_df = filter_ranked_files(files_df)
    totals_table = Table(spark, f"{job_dir}/trait_totals")
    state_table = Table(spark, f"{job_dir}/counted_plays", ["game_date"])
    totals_table.create(
        _extract_trait_plays(ranked_df)
        .groupBy(*TRAIT_STYLE_KEY)
        .agg(*placement_total_exprs())
        .schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if state_table.has_batch(batch_id):
            return
        stored_patch = state_table.notes().get("patch")
        patches_df = (
            batch_df.select("patch")
            .distinct()
            .union(spark.range(1).select(F.lit(stored_patch).cast("string")))
        )
        (latest_patch,) = patches_df.select(max_version("patch")).first()

        latest_patch_df = batch_df.filter(F.col("patch") == latest_patch)
        plays_df = _extract_trait_plays(latest_patch_df)
        if latest_patch == stored_patch and state_table.exists():
            processed_df = lookup_by_keys(
                state_table.read(),
                latest_patch_df.select("match_id").distinct(),
                "game_date",
            )
            plays_df = plays_df.join(
                _explode_plays(processed_df), TRAIT_PLAY_KEY, "anti"
            )
        with staged(plays_df, "fresh_plays") as new_plays_df:
            if not totals_table.has_batch(batch_id):
                existing_totals_df = totals_table.read().filter(
                    F.col("patch") == latest_patch
                )
                batch_totals_df = new_plays_df.groupBy(*TRAIT_STYLE_KEY).agg(
                    *placement_total_exprs()
                )
                totals_table.overwrite(
                    merge_totals(TRAIT_STYLE_KEY, existing_totals_df, batch_totals_df),
                    batch=batch_id,
                )
            write_state = (
                state_table.append
                if latest_patch == stored_patch
                else state_table.overwrite
            )
            write_state(
                _group_plays_by_match(new_plays_df), batch=batch_id, patch=latest_patch
            )

    run_available_now(ranked_df, job_dir, "current_traits", process_batch)
    return totals_table


def _extract_trait_plays(files_df: DataFrame) -> DataFrame:
    traits_df = flatten.boards(files_df).select(
        _game_date(), "patch", "match_id", "placement", F.inline("traits")
    )
    plays_df = (
        traits_df.withColumnRenamed("name", "trait_id")
        .dropna(subset=TRAIT_PLAY_KEY)
        .filter(F.col("style") >= 1)
    )
    return plays_df.groupBy(*TRAIT_PLAY_KEY).agg(F.min("game_date").alias("game_date"))


def _game_date() -> Column:
    return utc_date("game_datetime").alias("game_date")


def _group_plays_by_match(plays_df: DataFrame) -> DataFrame:
    """Group distinct plays into one record per game date and match. The game's placements and assets bound its size."""
    play_struct = F.struct(*sorted(set(plays_df.columns) - {"game_date", "match_id"}))
    grouped_df = plays_df.groupBy("game_date", "match_id").agg(
        F.collect_list(play_struct).alias("plays")
    )
    return grouped_df.hint("rebalance", "game_date")


def _explode_plays(grouped_df: DataFrame) -> DataFrame:
    return grouped_df.select("game_date", "match_id", F.inline("plays"))


def track_player_form(files_df: DataFrame, job_dir: str) -> MergeOnReadTable:
    """Maintain each player's latest results and the form metrics derived from them.

    The stored row is the only state. Each merge takes the top-k distinct results, so the outcome is unaffected by
    late files, duplicates and replayed batches. A micro-batch appends rows only for the players it contains.
    """
    form_table = MergeOnReadTable(
        files_df.sparkSession, f"{job_dir}/player_form", ["puuid"]
    )
    results_df = flatten.boards(files_df).select("puuid", *RESULT_COLUMNS).dropna()
    form_table.create(_compute_player_form(results_df).schema)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        existing_df = form_table.read().join(
            batch_df.select("puuid").distinct(), "puuid", "semi"
        )
        form_table.revise(
            _compute_player_form(
                batch_df.unionByName(existing_df.select("puuid", F.inline("results")))
            ),
            existing_df,
        )

    run_available_now(results_df, job_dir, "player_form", process_batch)
    return form_table


def _compute_player_form(results_df: DataFrame) -> DataFrame:
    """Return one row per player with their latest distinct `results`, newest first, and the derived form metrics."""
    newest_first = [F.desc("game_datetime"), F.desc("match_id"), F.asc("placement")]
    recent_by_player = get_top_k_per_group(
        results_df.distinct(), ["puuid"], newest_first, FORM_WINDOW_SIZE
    ).groupBy("puuid")
    sorted_results = F.sort_array(
        F.collect_list(F.struct("rank", F.struct(*RESULT_COLUMNS).alias("result")))
    )["result"]
    placements = F.col("results.placement")
    placement_sum = F.aggregate(
        placements, F.lit(0.0), lambda acc, placement: acc + placement
    )
    top_4_flags = F.array_append(F.transform(placements, is_top_4), False)
    return recent_by_player.agg(sorted_results.alias("results")).withColumns(
        {
            "placements": placements,
            "avg_placement": placement_sum / F.size(placements),
            "top_4_streak": (F.array_position(top_4_flags, False) - 1).cast("int"),
            "last_played": F.get("results.game_datetime", 0),
        }
    )


def _build_placement_report(totals_table: Table, keys: list[str]) -> DataFrame:
    report_df = totals_table.read().select(
        *keys, F.col("plays").alias("times_played"), *placement_metric_exprs().values()
    )
    return report_df.drop("top_1_pct")


def stream_daily_augment_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute augment stats per game date. Late-arriving files count towards the date played."""
    job_dir = out_dir or new_job_dir(spark, "daily_augments")
    files_df = stream_input(
        spark,
        data_dir,
        "match_files",
        job_dir,
        get_match_file_schema("placement", "augments"),
    )
    return _build_placement_report(
        track_daily_augments(files_df, job_dir), AUGMENT_DAY_KEY
    )


def stream_champ_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute each champion's most equipped items as unit rows are appended."""
    job_dir = out_dir or new_job_dir(spark, "live_items")
    since_version = get_input_table(
        spark, data_dir, "units_played_all"
    ).only_appended_since()
    return track_favourite_items(
        stream_input(spark, data_dir, "units_played_all", job_dir),
        job_dir,
        since_version,
    ).read()


def stream_current_patch_traits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute trait stats for the latest patch, resetting when a newer one appears in the stream."""
    job_dir = out_dir or new_job_dir(spark, "live_traits")
    schema = get_match_file_schema("placement", "traits.name", "traits.style")
    files_df = stream_input(spark, data_dir, "match_files", job_dir, schema)
    return _build_placement_report(
        track_current_traits(files_df, job_dir), TRAIT_STYLE_KEY
    )


def stream_player_form(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally compute each player's form over their last 20 matches, handling late and duplicate files."""
    job_dir = out_dir or new_job_dir(spark, "player_form")
    files_df = stream_input(
        spark,
        data_dir,
        "match_files",
        job_dir,
        get_match_file_schema("puuid", "placement"),
    )
    return track_player_form(files_df, job_dir).read().drop("results")
