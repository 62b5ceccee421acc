"""Registry of named queries and their reference SQL definitions.

A query is a function that takes a session and a folder of tables and returns a DataFrame without
modifying the folder. If its result can be expressed in SQL, a ``.sql`` file named after the query
is stored next to its module. These files are written for DuckDB, run against views named after the
tables, and may use the definitions in ``shared_terms.sql``.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from deedflow.analytics import owners, prices
from deedflow.models import anomalies, districts, expected_prices, single_units
from deedflow.monitoring import backlog, edits, feed, layout, runs, sketches
from deedflow.plans import (
    cleaning,
    extracts,
    gated_load,
    generate,
    ingest,
    persons,
    rollback,
    upkeep,
)
from deedflow.quality import identity, keys, profiles, reconcile, rules
from deedflow.streaming import arrivals, continuous_load, matches, sessions, versions

Query = Callable[[SparkSession, str], DataFrame]

QUERIES_BY_AREA: dict[str, list[Query]] = {
    "Filling the register": [
        ingest.ingest_person_batches,
        ingest.ingest_house_batches,
        ingest.refused_batches,
        generate.generate_test_persons,
        generate.generate_test_houses,
    ],
    "Cleaning": [
        cleaning.quarantine_rejected_houses,
        cleaning.owned_houses_with_names,
        cleaning.repair_incomplete_houses,
        persons.flatten_persons,
        persons.normalize_birth_places,
    ],
    "Upkeep of the target": [
        upkeep.compact_target,
        upkeep.merge_source_into_target,
        upkeep.refresh_owner_names,
        upkeep.reload_mismatched_days,
        rollback.roll_back_target,
        layout.target_file_layout,
    ],
    "Data quality": [
        keys.table_key_counts,
        keys.target_duplicate_ids,
        keys.duplicate_national_codes,
        keys.orphan_owner_references,
        keys.houses_older_than_owner,
        keys.repeated_house_inserts,
        rules.overlong_text_values,
        rules.house_rule_counts,
        rules.person_rule_violations,
        profiles.null_profile,
        profiles.numeric_column_profile,
        profiles.conversion_loss_report,
        profiles.pending_distribution_drift,
        reconcile.reconcile_source_target,
        reconcile.reconcile_id_ranges,
        reconcile.inspection_sample,
        identity.similar_person_pairs,
        identity.person_identity_groups,
    ],
    "Monitoring": [
        backlog.unloaded_id_ranges,
        backlog.daily_load_backlog,
        backlog.source_id_gaps,
        feed.feed_outages,
        feed.defect_rate_alerts,
        feed.extraction_delay_report,
        edits.edits_since_first_read,
        runs.run_history_audit,
        sketches.approx_target_counts,
        sketches.approx_price_quantiles,
        sketches.approx_heavy_owners,
        sketches.approx_loaded_id_screen,
    ],
    "Owners and prices": [
        owners.owner_portfolios,
        owners.top_houses_per_owner,
        owners.ownership_by_age_and_birthplace,
        extracts.house_version_history,
        prices.price_cube,
        prices.price_outliers,
        prices.comparable_house_prices,
        prices.daily_stock_value,
    ],
    "Models": [
        expected_prices.price_model,
        single_units.fill_single_unit_flags,
        anomalies.house_anomaly_scores,
        districts.birthplace_clusters,
    ],
    "Streams": [
        continuous_load.stream_load_new_houses,
        arrivals.stream_drop_resent_rows,
        arrivals.stream_feed_health,
        matches.stream_join_houses_to_owners,
        sessions.stream_owner_sessions,
        versions.stream_upsert_latest_houses,
        versions.stream_owner_holdings,
    ],
}

QUERIES = {
    query.__name__: query
    for area_queries in QUERIES_BY_AREA.values()
    for query in area_queries
}


def get_query_description(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_sql_definition(query: Query) -> str | None:
    """Return the query's reference SQL with the shared definitions, or None if it has no SQL."""
    sql_file = files(query.__module__.rpartition(".")[0]) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (files(__package__) / "shared_terms.sql").read_text(encoding="utf-8")
    return f"{shared_sql}\nSELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
