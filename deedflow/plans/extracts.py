"""Jobs that process extracts: house versions captured by successive reads of the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, struct, when
from pyspark.sql.types import IntegerType, LongType, TimestampNTZType

from deedflow.operators.id_sets import build_id_bitmap, bitmap_cardinality
from deedflow.operators.joins import skew_aware_join
from deedflow.operators.ordering import (
    max_before,
    min_after,
    running,
    running_in_small_groups,
    sum_before,
)
from deedflow.operators.skew import apply_with_skew_split
from deedflow.plans.load import LoadResult, run_load
from deedflow.plans.metrics import record_runs
from deedflow.register.houses import (
    to_target_rows,
    is_complete_house,
    filter_not_loaded,
    price_fits_target,
)
from deedflow.schemas import HOUSES_SCHEMA, RUN_HISTORY_SCHEMA, build_schema
from deedflow.session import run_concurrently
from deedflow.sources.folder import (
    read_table,
    read_tables,
    create_scratch_table,
    shallow_clone_table,
)
from deedflow.sources.scratch import stage
from deedflow.sources.table import Table

HOUSE_VERSIONS_SCHEMA = build_schema(
    id=LongType(),
    version_no=IntegerType(),
    owner_id=LongType(),
    house_price=LongType(),
    valid_from=TimestampNTZType(),
    valid_to=TimestampNTZType(),
)


def load_latest_versions(
    extracts_df: DataFrame,
    persons_df: DataFrame,
    target_table: Table,
    history_table: Table | None = None,
) -> LoadResult:
    """Load all extracts in one run, keeping the latest loadable version of each new house.

    The run metrics cover every row of the extracts. A new house counts once in ``new_rows``, and
    its other complete versions count as old.
    """
    return run_load(
        extracts_df, persons_df, target_table, history_table, newest_by="extracted_at"
    )


def backfill_extracts(
    extracts_df: DataFrame,
    persons_df: DataFrame,
    target_table: Table,
    history_table: Table | None = None,
) -> DataFrame:
    """Backfill each extract as a separate run in chronological order; return per-run metrics.

    The runs are not executed sequentially. A house is inserted with its first loadable version and
    counts as new in every run up to that one, so a single pass determines the result of each run.
    """
    target_table.create_if_absent()
    loaded_df = target_table.read()
    complete_df = extracts_df.filter(is_complete_house())
    loadable_at = when(price_fits_target(), col("extracted_at"))
    first_versions_df = complete_df.groupBy("id").agg(
        F.min(loadable_at).alias("entered_at"),
        min_by(struct(*HOUSES_SCHEMA.names), loadable_at).alias("house"),
    )
    new_houses_df, initial_id_count = run_concurrently(
        target_table.spark,
        lambda: stage(
            filter_not_loaded(first_versions_df, loaded_df), "entering-houses"
        ),
        lambda: build_id_bitmap(loaded_df).agg(bitmap_cardinality("bits")).first()[0],
    )
    run_metrics_df = _compute_run_metrics(extracts_df, new_houses_df, initial_id_count)
    inserts_df = new_houses_df.filter(col("entered_at").isNotNull()).select("house.*")
    target_table.append(
        to_target_rows(inserts_df, persons_df).sortWithinPartitions("id")
    )
    if history_table is not None:
        record_runs(
            history_table,
            run_metrics_df.withColumnRenamed("extracted_at", "time_stamp"),
        )
    return run_metrics_df


def _compute_run_metrics(
    extracts_df: DataFrame, new_houses_df: DataFrame, initial_id_count: int
) -> DataFrame:
    extracted_ids_df = extracts_df.select(
        "id", "extracted_at", is_complete_house().alias("is_complete")
    )
    new_ids_df = new_houses_df.select("id", "entered_at", lit(True).alias("was_absent"))
    is_already_loaded = (col("entered_at") < col("extracted_at")).eqNullSafe(True)
    run_counts_df = (
        skew_aware_join(
            extracted_ids_df.distinct(),
            new_ids_df,
            ["id"],
            "left",
            spread_by="extracted_at",
        )
        .groupBy("extracted_at")
        .agg(
            count_if(col("is_complete") & col("was_absent") & ~is_already_loaded).alias(
                "new_rows"
            ),
            count_if("is_complete").alias("total_rows"),
            count_if(col("entered_at") == col("extracted_at")).alias("appended_rows"),
        )
    )
    return running(
        run_counts_df, ["extracted_at"], grown=sum_before("appended_rows")
    ).select(
        "extracted_at",
        (coalesce("grown", lit(0)) + initial_id_count).alias("target_ids"),
        "new_rows",
        (col("total_rows") - col("new_rows")).alias("old_rows"),
        "total_rows",
        "appended_rows",
    )


def build_version_history(extracts_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each house's owner and price; the last period is open-ended.

    Non-skewed ids need a single shuffle. Hot ids are split across tasks.
    """
    return apply_with_skew_split(
        extracts_df.select("id", "extracted_at", "owner_id", "house_price"),
        ["id"],
        ordinary=lambda df: _build_validity_periods(
            df.repartition("id").distinct(), running_in_small_groups
        ),
        crowded=lambda df: _build_validity_periods(df.distinct(), running),
    )


def _build_validity_periods(
    snapshots_df: DataFrame, add_running_aggs: Callable[..., DataFrame]
) -> DataFrame:
    state = struct("owner_id", "house_price")
    timestamped_state = struct("extracted_at", state.alias("state"))
    with_previous_df = add_running_aggs(
        snapshots_df, ["extracted_at"], ["id"], previous=max_before(timestamped_state)
    )
    changes_df = with_previous_df.filter(~state.eqNullSafe(col("previous.state"))).drop(
        "previous"
    )
    periods_df = add_running_aggs(
        changes_df,
        ["extracted_at"],
        ["id"],
        earlier=sum_before(lit(1)),
        valid_to=min_after("extracted_at"),
    )
    return periods_df.select(
        "id",
        (coalesce("earlier", lit(0)) + 1).cast("int").alias("version_no"),
        "owner_id",
        "house_price",
        col("extracted_at").alias("valid_from"),
        "valid_to",
    )


def load_deduplicated_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate a batch by id and load the latest loadable version of each new house.

    Runs against a clone of the folder's target table, and returns the appended rows as stored.
    """
    extracts_df, persons_df = read_tables(spark, folder, "house_extracts", "persons")
    target_table = shallow_clone_table(spark, folder, "loaded_houses")
    load_latest_versions(extracts_df, persons_df, target_table)
    return target_table.written()


def load_successive_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a backlog of extracts as if each had been loaded in its own run at extraction time.

    Uses a clone of the folder's target table and a new history table, and returns one row per run.
    """
    return backfill_extracts(
        *read_tables(spark, folder, "house_extracts", "persons"),
        shallow_clone_table(spark, folder, "loaded_houses"),
        create_scratch_table(spark, "run_history", RUN_HISTORY_SCHEMA),
    )


def house_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Record each house's ownership and price history, which the source does not retain.

    Writes a table with one row per validity period, and returns it as stored.
    """
    history_table = create_scratch_table(spark, "house-versions", HOUSE_VERSIONS_SCHEMA)
    history_table.create(
        build_version_history(read_table(spark, folder, "house_extracts"))
    )
    return history_table.read()
