"""Maintenance jobs that modify existing target rows, which the insert-only load never does."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    first,
    lit,
    struct,
    when,
)

from deedflow.functions.gaps import all_of
from deedflow.functions.numbers import exact_sum
from deedflow.functions.text import first_matching_label
from deedflow.functions.times import is_on_dates
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.keys import count_rows_per_key, compare_row_counts
from deedflow.operators.ordering import range_partition_and_sort
from deedflow.operators.skew import (
    ROW_SALT_COLUMN,
    apply_with_skew_split,
    with_row_salt,
)
from deedflow.register.houses import (
    TARGET_VALUE_COLUMNS,
    build_expected_target,
    creation_day,
    to_target_rows,
    is_loadable,
)
from deedflow.register.persons import select_owner_names
from deedflow.schemas import TARGET_SCHEMA
from deedflow.session import create_local_df
from deedflow.sources.folder import (
    copy_table_as,
    read_table,
    read_tables,
    shallow_clone_table,
)
from deedflow.sources.scratch import stage_with_metrics
from deedflow.sources.table import RewritableTable, collect_file_paths
from deedflow.sources.versioned import DailyTable

log = logging.getLogger(__name__)

_ACTIONS = ("inserted", "updated", "unchanged", "kept", "deleted")


@dataclass(frozen=True)
class MergeResult:
    """The target's rows after a merge, each with its ``action``, and the row count per action."""

    rows: DataFrame
    counters: dict[str, int]


def compact(target: RewritableTable) -> None:
    """Rewrite the target sorted by id, removing duplicates left by overlapping runs.

    When duplicates differ, rows with an owner name are preferred, then the greatest by value.
    """
    # Deduplicate hot ids first, so that one shuffle can both order ids and co-locate duplicates.
    deskewed = apply_with_skew_split(
        target.read(), ["id"], lambda rows: rows, _deduplicate_target_rows
    )
    target.replace(
        _deduplicate_target_rows(
            deskewed.repartitionByRange("id")
        ).sortWithinPartitions("id")
    )


def _deduplicate_target_rows(rows: DataFrame) -> DataFrame:
    sort_key = struct(
        (col("owner_full_name") != "").alias("is_named"), *TARGET_VALUE_COLUMNS
    )
    deduplicated = rows.groupBy("id").agg(F.max(sort_key).alias("best"))
    return deduplicated.select("id", "best.*").drop("is_named")


def merge(
    houses: DataFrame, persons: DataFrame, target: RewritableTable
) -> MergeResult:
    """Apply the source's inserts, updates and deletes to the target.

    A house that still exists but is no longer loadable keeps its existing rows. Only files with
    updated or deleted houses are rewritten, and no new version is written if nothing changed.
    """
    target.create_if_absent()
    action = col("action")
    row_count = when(action.isin("kept", "deleted"), col("copies")).otherwise(1)
    changes, metrics = stage_with_metrics(
        _plan_merge(build_expected_target(houses, persons), target.read()),
        "merge",
        keep=lambda plan: plan.filter(action != "unchanged"),
        **{name: F.sum(when(action == name, row_count)) for name in _ACTIONS},
    )

    def get_ids_by_action(*actions: str) -> DataFrame:
        return materialize_join_side(
            changes.filter(action.isin(*actions)).select("id", "action"), "ids"
        )

    if metrics["inserted"] or metrics["updated"] or metrics["deleted"]:
        stale_ids = get_ids_by_action("updated", "deleted")
        affected_files = collect_file_paths(
            _join_on_id(target.read_with_files(), stale_ids, "left_semi")
        )
        retained = _join_on_id(
            target.read_files(affected_files), stale_ids, "left_anti"
        )
        upserts = changes.filter(action.isin("inserted", "updated")).withColumn(
            ROW_SALT_COLUMN, lit(0)
        )
        _rewrite_files(
            target,
            affected_files,
            retained.unionByName(upserts.select(retained.columns)),
        )
    log.info("merged into %s: %s", target.location, metrics)
    merged = _join_on_id(
        target.read(), get_ids_by_action("inserted", "updated", "kept"), "left"
    )
    return MergeResult(
        merged.drop(ROW_SALT_COLUMN).fillna("unchanged", "action"), metrics
    )


def _join_on_id(target_df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return skew_aware_join(
        with_row_salt(target_df), ids, ["id"], how, spread_by=ROW_SALT_COLUMN
    )


def _rewrite_files(
    target: RewritableTable, file_paths: set[str], salted_df: DataFrame
) -> None:
    target.replace_files(
        file_paths,
        range_partition_and_sort(salted_df, "id", ROW_SALT_COLUMN).select(
            TARGET_SCHEMA.names
        ),
    )


def _plan_merge(expected_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the expected row, stored ``copies`` and merge ``action`` for each id on either side."""
    target_summary = target_df.groupBy("id").agg(
        count("*").alias("copies"), first(struct(*TARGET_VALUE_COLUMNS)).alias("stored")
    )
    values_match = all_of(
        col(name).eqNullSafe(col("stored")[name]) for name in TARGET_VALUE_COLUMNS
    )
    is_in_target = col("copies").isNotNull()
    action = first_matching_label(
        {
            "deleted": col("is_loadable").isNull(),
            "kept": ~col("is_loadable") & is_in_target,
            "inserted": col("is_loadable") & ~is_in_target,
            "unchanged": (col("copies") == 1) & values_match,
            "updated": is_in_target,
        }
    )
    joined = expected_df.join(target_summary, "id", "full")
    return joined.select(*TARGET_SCHEMA.names, "copies", action.alias("action"))


def refresh_names(persons: DataFrame, target: RewritableTable) -> DataFrame:
    """Update the target's owner names from ``persons`` and return the changes per owner.

    Rows whose owner is not in ``persons`` are left unchanged. Only files containing a stale name
    are rewritten.
    """
    target_df = target.read()
    stored_names = target_df.groupBy(
        "person_id", col("owner_full_name").alias("old_name")
    ).agg(count("*").alias("updated_rows"))
    current_names = select_owner_names(persons).withColumnRenamed(
        "owner_full_name", "new_name"
    )
    joined = skew_aware_join(
        stored_names, current_names, ["person_id"], "inner", spread_by="old_name"
    )
    changes, metrics = stage_with_metrics(
        joined.filter(col("old_name") != col("new_name")),
        "name-changes",
        updated_rows=F.sum("updated_rows"),
    )
    if metrics["updated_rows"]:
        name_updates = changes.selectExpr(
            "person_id", "old_name AS owner_full_name", "new_name"
        )

        def join_name_updates(rows: DataFrame, how: str) -> DataFrame:
            return skew_aware_join(
                with_row_salt(rows),
                name_updates,
                name_updates.columns[:2],
                how,
                ROW_SALT_COLUMN,
            )

        affected_files = collect_file_paths(
            join_name_updates(target.read_with_files(), "left_semi")
        )
        file_rows = join_name_updates(target.read_files(affected_files), "left")
        owner_name = coalesce("new_name", "owner_full_name")
        _rewrite_files(
            target, affected_files, file_rows.withColumn("owner_full_name", owner_name)
        )
    log.info("refreshed names in %s: %s", target.location, metrics)
    return changes.select("person_id", "old_name", "new_name", "updated_rows")


def reload_days(houses: DataFrame, persons: DataFrame, target: DailyTable) -> DataFrame:
    """Overwrite the day partitions that differ from the source in house id, owner or price.

    Returns one row per day with row counts before and after the reload. The latter are read back
    from the target.
    """
    target.create_if_absent()
    loadable = houses.filter(is_loadable())
    row_counts = compare_row_counts(
        loadable.select(
            creation_day(), "id", col("owner_id").alias("person_id"), "house_price"
        ),
        target.read().select(creation_day(), "id", "person_id", "house_price"),
    )
    daily_status = row_counts.groupBy("day").agg(
        bool_or(col("source_rows") != col("target_rows")).alias("reloaded"),
        F.sum("target_rows").alias("rows_before"),
    )
    # Safe to collect: one row per calendar day, regardless of the number of houses.
    status_rows = daily_status.collect()
    if mismatched_days := [row.day for row in status_rows if row.reloaded]:
        houses_to_reload = loadable.filter(is_on_dates("time_stamp", mismatched_days))
        target.replace_days(mismatched_days, to_target_rows(houses_to_reload, persons))
    totals = (
        target.read()
        .groupBy(creation_day())
        .agg(
            count("*").alias("rows_after"),
            exact_sum("house_price").alias("price_after"),
        )
    )
    report = create_local_df(target.spark, status_rows, daily_status.schema).join(
        totals, "day", "left"
    )
    return report.fillna(0, ["rows_after", "price_after"])


def compact_target(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the target by id so that no house is counted twice.

    Runs on a copy of the folder's target and returns it with each id's original row count in
    ``copies``.
    """
    target = shallow_clone_table(spark, folder, "loaded_houses")
    duplicate_counts = materialize_join_side(
        count_rows_per_key(target.read(), ["id"]).filter("copies > 1"), "copies"
    )
    compact(target)
    return target.read().join(duplicate_counts, "id", "left").fillna(1, "copies")


def merge_source_into_target(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the source's inserts, updates and deletes into the target.

    Runs on a copy of the folder's target and returns the merged rows with their ``action``.
    """
    target = shallow_clone_table(spark, folder, "loaded_houses")
    return merge(*read_tables(spark, folder, "houses", "persons"), target).rows


def refresh_owner_names(spark: SparkSession, folder: str) -> DataFrame:
    """Update stale or empty owner names in the target.

    Runs on a copy of the folder's target and returns one row per owner and replaced name.
    """
    target = shallow_clone_table(spark, folder, "loaded_houses")
    return refresh_names(read_table(spark, folder, "persons"), target)


def reload_mismatched_days(spark: SparkSession, folder: str) -> DataFrame:
    """Repair a day-partitioned target by overwriting only partitions that differ from the source.

    Runs on a copy of the folder's target and returns one row per day.
    """
    target = copy_table_as(spark, folder, "loaded_houses", DailyTable)
    return reload_days(*read_tables(spark, folder, "houses", "persons"), target)
