"""Validate pending batches against the register's constraints and insert each one atomically.

The result is equivalent to inserting one batch per transaction, in ``batch_id`` order, into a
database with the register's length, type, unique and foreign-key constraints.

The register does not record a row's source batch. An optional lineage table makes ingestion
idempotent: assigned ids are recorded before the rows are written, and later runs skip batches
whose ids are already in the register. Ids that an interrupted run recorded but never wrote are
not reused. This requires atomic appends, as in versioned tables and ``atomic`` databases.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, length, lit, when
from pyspark.sql.types import IntegerType, LongType, StringType

from deedflow.functions.json_text import is_json
from deedflow.functions.text import first_matching_label
from deedflow.operators.claims import find_rejected_claimants
from deedflow.operators.id_sets import build_id_bitmap, filter_by_bitmap
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.ordering import with_row_number
from deedflow.operators.reshape import union_with_label
from deedflow.register import limits
from deedflow.schemas import BATCH_KEY, build_schema
from deedflow.session import run_concurrently
from deedflow.sources.folder import (
    read_table,
    read_tables,
    create_scratch_table,
    shallow_clone_table,
)
from deedflow.sources.scratch import stage
from deedflow.sources.table import Table

log = logging.getLogger(__name__)

REJECTED_BATCHES_SCHEMA = build_schema(batch_id=LongType(), reason=StringType())
LINEAGE_SCHEMA = build_schema(batch_id=LongType(), row_no=IntegerType(), id=LongType())


@dataclass(frozen=True)
class IngestResult:
    """Result of an ingestion run: accepted rows with their assigned ids, rejected batches,
    previously ingested batches, and the table's final row count.
    """

    accepted: DataFrame
    refused: DataFrame
    already_stored: DataFrame
    table_rows: int

    def outcomes(self) -> DataFrame:
        """Return one row per batch with its ``outcome``: inserted, already_stored or refused."""
        dfs_by_outcome = {
            "inserted": self.accepted,
            "already_stored": self.already_stored,
            "refused": self.refused,
        }
        batch_ids = {
            outcome: df.select("batch_id").distinct()
            for outcome, df in dfs_by_outcome.items()
        }
        return union_with_label("outcome", batch_ids)


def ingest_persons(
    batches: DataFrame, persons: Table, rejections: Table, lineage: Table | None = None
) -> IngestResult:
    """Append valid batches to ``persons`` and record rejection reasons in ``rejections``.

    A batch is rejected if a string exceeds its length limit, a birthplace is not valid JSON, a
    birthday is not a valid date, or a national code is already registered, duplicated within the
    batch, or used by an earlier accepted batch.
    """
    persons.create_if_absent()
    pending, ingested = _split_pending_and_ingested(batches, persons, lineage)
    rejected = _find_rejected_person_batches(pending, persons.read())
    parsed = pending.withColumn("birthday", _parse_birthday())
    return _insert_batches(parsed, rejected, ingested, persons, rejections, lineage)


def ingest_houses(
    batches: DataFrame,
    persons: DataFrame,
    houses: Table,
    rejections: Table,
    lineage: Table | None = None,
) -> IngestResult:
    """Append valid batches to ``houses`` and record rejection reasons in ``rejections``.

    A batch is rejected if a year exceeds its length limit or an owner is not in ``persons``.
    """
    houses.create_if_absent()
    pending, ingested = _split_pending_and_ingested(batches, houses, lineage)
    rejected = _find_rejected_house_batches(pending, persons)
    return _insert_batches(pending, rejected, ingested, houses, rejections, lineage)


def with_batch_lineage(df: DataFrame, lineage: DataFrame) -> DataFrame:
    """Add the source ``batch_id`` and ``row_no`` to register rows, or null if unknown."""
    return df.join(lineage, "id", "left").select(*BATCH_KEY, *df.columns)


def _split_pending_and_ingested(
    batches: DataFrame, table: Table, lineage: Table | None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of pending batches and the ids of already ingested batches."""
    if lineage is None:
        return batches, batches.select("batch_id").limit(0)
    lineage.create_if_absent()
    max_ids = lineage.read().groupBy("batch_id").agg(F.max("id").alias("id"))
    assigned_ids = max_ids.join(batches.select("batch_id").distinct(), "batch_id")
    ingested = stage(
        filter_by_bitmap(assigned_ids, build_id_bitmap(table.read())).select(
            "batch_id"
        ),
        "stored-batches",
    )
    return stage(_exclude_batches(batches, ingested), "waiting-batches"), ingested


def _exclude_batches(batches: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate rows on the batch key and drop the batches listed in ``excluded``."""
    deduplicated = materialize_join_side(
        batches.dropDuplicates(BATCH_KEY), "distinct-rows"
    )
    return skew_aware_join(
        deduplicated, excluded, ["batch_id"], "left_anti", spread_by="row_no"
    )


def _parse_birthday() -> Column:
    """Parse the birthday string, returning null unless it is a valid date in strict yyyy-MM-dd."""
    birthday = col("birthday")
    return when(
        birthday.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        birthday.try_cast("date"),
    )


def _build_length_checks(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    return {
        f"{name}_too_long": length(name) > limit for name, limit in max_lengths.items()
    }


def _find_rejected_person_batches(batches: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the rejected person batches, each with a rejection reason.

    The batches are scanned once, into one row per batch and national code with any violation found.
    """
    birthplace = col("place_of_birth")
    code = col("national_code")
    violations = {
        **_build_length_checks(limits.PERSON_TEXT_LENGTHS),
        "place_of_birth_not_json": birthplace.isNotNull() & ~is_json(birthplace),
        "birthday_not_a_date": col("birthday").isNotNull() & _parse_birthday().isNull(),
    }
    duplicate_reason = when(
        code.isNotNull() & (F.min("row_no") < F.max("row_no")), "code_twice_in_batch"
    )
    reason = least(F.min(first_matching_label(violations)), duplicate_reason).alias(
        "reason"
    )
    validated = stage(
        batches.groupBy("batch_id", "national_code").agg(reason), "claims"
    )
    conflicts = _find_national_code_conflicts(
        validated.filter(code.isNotNull()).drop("reason"), persons
    )
    already_registered = conflicts.filter("is_registered").withColumn(
        "reason", lit("code_registered")
    )
    invalid_batches = _merge_rejections(validated, already_registered)
    conflicting_batches = find_rejected_claimants(
        conflicts.selectExpr("batch_id AS claimant", "national_code AS key"),
        excluded=invalid_batches.selectExpr("batch_id AS claimant"),
    )
    return invalid_batches.union(
        conflicting_batches.select("claimant", lit("code_in_earlier_batch"))
    )


def _find_national_code_conflicts(
    batch_codes: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return the rows whose code appears in multiple batches or already ``is_registered``.

    A single aggregation finds both kinds of conflict. The conflicting codes are usually few enough
    to broadcast, which avoids shuffling ``batch_codes`` again.
    """
    occurrences = batch_codes.select(
        "national_code", lit(True).alias("is_claim")
    ).union(persons.select("national_code", lit(False)))
    conflicting_codes = (
        occurrences.groupBy("national_code")
        .agg(count_if("is_claim").alias("claims"), count("*").alias("uses"))
        .filter("claims > 0 AND uses > 1")
        .selectExpr("national_code", "uses > claims AS is_registered")
    )
    conflicting_codes = materialize_join_side(conflicting_codes, "disputed-codes")
    conflicts = skew_aware_join(
        batch_codes, conflicting_codes, ["national_code"], "inner", spread_by="batch_id"
    )
    return stage(conflicts, "disputed-claims")


def _find_rejected_house_batches(batches: DataFrame, persons: DataFrame) -> DataFrame:
    owners = (
        batches.filter(col("owner_id").isNotNull())
        .select("batch_id", "owner_id")
        .distinct()
    )
    owners = materialize_join_side(owners, "owners")
    person_ids = persons.select(col("id").alias("owner_id"))
    unknown_owners = skew_aware_join(
        owners, person_ids, ["owner_id"], "left_anti", spread_by="batch_id"
    )
    return _merge_rejections(
        batches.withColumn(
            "reason",
            first_matching_label(_build_length_checks(limits.HOUSE_TEXT_LENGTHS)),
        ),
        unknown_owners.withColumn("reason", lit("unknown_owner")),
    )


def _merge_rejections(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one ``reason`` per batch rejected in either DataFrame."""
    reasons = (
        left.select(REJECTED_BATCHES_SCHEMA.names)
        .union(right.select(REJECTED_BATCHES_SCHEMA.names))
        .dropna()
    )
    return stage(
        reasons.groupBy("batch_id").agg(F.min("reason").alias("reason")), "refusals"
    )


def _insert_batches(
    batches: DataFrame,
    rejected: DataFrame,
    ingested: DataFrame,
    table: Table,
    rejections: Table,
    lineage: Table | None,
) -> IngestResult:
    max_id = max(
        id_source.highest("id") or 0
        for id_source in (table, lineage)
        if id_source is not None
    )
    accepted = with_row_number(
        _exclude_batches(batches, rejected), BATCH_KEY, "id", max_id + 1
    )
    if lineage is not None:
        lineage.append(accepted.select(LINEAGE_SCHEMA.names))
    run_concurrently(
        table.spark,
        lambda: table.append(accepted.drop(*BATCH_KEY)),
        lambda: rejections.append_absent(rejected, REJECTED_BATCHES_SCHEMA.names),
    )
    row_count = table.read().count()
    log.info(
        "%s has %d rows; refusals are in %s",
        table.location,
        row_count,
        rejections.location,
    )
    inserted = accepted.select(*BATCH_KEY, *table.schema.names)
    return IngestResult(inserted, rejected, ingested, row_count)


def ingest_person_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each valid pending person batch atomically and assign ids to its rows.

    Runs on a copy of the folder's persons table and returns the accepted rows.
    """
    return ingest_persons(
        read_table(spark, folder, "person_batches"),
        shallow_clone_table(spark, folder, "persons"),
        create_scratch_table(spark, "refused-person-batches", REJECTED_BATCHES_SCHEMA),
    ).accepted


def ingest_house_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Insert each valid pending house batch atomically and assign ids to its rows.

    Runs on a copy of the folder's houses table and returns the accepted rows.
    """
    return ingest_houses(
        *read_tables(spark, folder, "house_batches", "persons"),
        shallow_clone_table(spark, folder, "houses"),
        create_scratch_table(spark, "refused-house-batches", REJECTED_BATCHES_SCHEMA),
    ).accepted


def refused_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Report which pending batches would be rejected and why, without inserting anything."""
    persons, person_batches, house_batches = read_tables(
        spark, folder, "persons", "person_batches", "house_batches"
    )
    rejected_by_table = {
        "person_batches": _find_rejected_person_batches(person_batches, persons),
        "house_batches": _find_rejected_house_batches(house_batches, persons),
    }
    return union_with_label("table_name", rejected_by_table)
