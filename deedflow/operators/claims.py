"""First-come, first-served conflict resolution for claimants that need all of their keys or none.

Claimants are processed in ascending order. A claimant is rejected if an earlier, accepted claimant
holds one of its keys; a rejected claimant holds no keys. This matches how a unique constraint
treats a sequence of transactions. Only contested keys matter, and their conflicts are resolved in
parallel.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from deedflow.operators.components import connected_components
from deedflow.operators.joins import skew_aware_join, materialize_join_side
from deedflow.operators.skew import find_hot_keys
from deedflow.sources.scratch import stage, stage_with_metrics

_CLAIM_COLUMNS = ["claimant", "key"]

_CLAIMS_PER_TASK = 500_000
# Appending to an array copies it, so rejections are accumulated in chunks of this many claimants.
_CHUNK_SIZE = 512


def find_rejected_claimants(claims: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return each rejected ``claimant`` once, given distinct (``claimant``, ``key``) pairs.

    Claimants in ``excluded`` are ignored. Each pass rejects every claimant that needs a key certain
    to be taken, which clears even the longest queue for a key at once. However, a pass shortens a
    conflict chain by only one or two links. Once a pass fails to halve the pending claims, each
    remaining chain is therefore resolved sequentially, with all chains running in parallel.
    Uncontested claims may be omitted from the input.
    """
    eligible = _join_claims(claims, excluded, "claimant", "left_anti")
    remaining, metrics = stage_with_metrics(eligible, "claims", claims=count("*"))
    rejected_dfs = [claims.select("claimant").limit(0)]
    pending_count = metrics["claims"]
    while pending_count:
        num_tasks = metrics["claims"] // _CLAIMS_PER_TASK + 1
        is_skewed = num_tasks > 1 and any(
            find_hot_keys(remaining, [column]) for column in _CLAIM_COLUMNS
        )
        evaluated, metrics = stage_with_metrics(
            _evaluate_contested_claims(
                remaining.coalesce(num_tasks),
                _joined_totals if is_skewed else _window_totals,
            ),
            "claims",
            claims=count_if(~col("is_refused")),
            waiting=count_if(~col("is_refused") & _has_earlier_claimant()),
        )
        rejected_dfs.append(
            evaluated.filter("is_refused AND key = least_key").select("claimant")
        )
        remaining = evaluated.filter(~col("is_refused"))
        if metrics["waiting"] > pending_count / 2:
            rejected_dfs.append(stage(_refused_in_turn(remaining), "refused"))
            break
        pending_count = metrics["waiting"]
    return reduce(DataFrame.union, rejected_dfs)


def _has_earlier_claimant() -> Column:
    return col("claimant") > col("first")


def _evaluate_contested_claims(
    claims: DataFrame, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Return contested claims with their key's ``first`` and ``last`` claimant and ``is_refused``.

    A claimant that is first for all of its other keys either acquires this key or finds it taken.
    In both cases, the key is unavailable to all later claimants.
    """
    with_bounds = with_totals(
        claims.select(_CLAIM_COLUMNS),
        "key",
        first=F.min("claimant"),
        last=F.max("claimant"),
    )
    contested = with_totals(
        with_bounds.filter("first < last"),
        "claimant",
        waits=count_if(_has_earlier_claimant()),
    )
    is_first_for_other_keys = col("waits") == _has_earlier_claimant().cast("int")
    with_cutoff = with_totals(
        contested,
        "key",
        gone_after=F.min(when(is_first_for_other_keys, col("claimant"))),
    )
    is_after_cutoff = (col("claimant") > col("gone_after")).eqNullSafe(True)
    return with_totals(
        with_cutoff,
        "claimant",
        is_refused=bool_or(is_after_cutoff),
        least_key=F.min("key"),
    )


def _window_totals(claims: DataFrame, column: str, **totals: Column) -> DataFrame:
    window = Window.partitionBy(column)
    return claims.withColumns(
        {name: total.over(window) for name, total in totals.items()}
    )


def _joined_totals(claims: DataFrame, column: str, **totals: Column) -> DataFrame:
    """Like ``_window_totals``, but uses a join to avoid sending a hot key's rows to one task."""
    claims = stage(claims, "claims")
    group_totals = claims.groupBy(column).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return _join_claims(
        claims, materialize_join_side(group_totals, "totals"), column, "inner"
    )


def _join_claims(
    claims: DataFrame, other: DataFrame, join_key: str, how: str
) -> DataFrame:
    return skew_aware_join(
        claims, other, [join_key], how, spread_by=struct(*_CLAIM_COLUMNS)
    )


def _refused_in_turn(contested: DataFrame) -> DataFrame:
    """Return the claimants rejected by processing each connected component sequentially."""
    edges = contested.selectExpr("claimant AS node", "first AS root")
    components = connected_components(edges).withColumnRenamed("node", "claimant")
    requests = contested.groupBy("claimant").agg(
        collect_list("key").alias("keys"),
        collect_list(when(col("claimant") == col("last"), col("key"))).alias(
            "last_keys"
        ),
    )
    chains = (
        requests.join(components, "claimant", "left")
        .groupBy(coalesce("root", "claimant"))
        .agg(sort_array(collect_list(struct(*requests.columns))).alias("turns"))
    )
    empty_claimants = array().cast("array<bigint>")
    empty_keys = array().cast(
        f"array<{contested.schema['key'].dataType.simpleString()}>"
    )

    def process_request(state: Column, request: Column) -> Column:
        is_rejected = arrays_overlap(state.taken, request["keys"])
        taken_keys = when(is_rejected, state.taken).otherwise(
            concat(state.taken, request["keys"])
        )
        rejected = when(is_rejected, array_append(state.refused, request.claimant))
        return _build_state(
            array_except(taken_keys, request.last_keys),
            rejected.otherwise(state.refused),
        )

    def process_chunk(state: Column, start: Column) -> Column:
        return aggregate(
            F.slice("turns", start, _CHUNK_SIZE),
            _build_state(state.taken, empty_claimants),
            process_request,
            finish=lambda acc: _build_state(
                acc.taken, concat(state.refused, acc.refused)
            ),
        )

    chunk_starts = sequence(lit(1), size("turns"), lit(_CHUNK_SIZE))
    final_state = aggregate(
        chunk_starts, _build_state(empty_keys, empty_claimants), process_chunk
    )
    return chains.select(explode(final_state.refused).alias("claimant"))


def _build_state(taken_keys: Column, rejected: Column) -> Column:
    """Build the accumulator: taken keys that later claimants still need, and rejections so far."""
    return struct(taken_keys.alias("taken"), rejected.alias("refused"))
