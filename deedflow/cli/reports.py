"""Commands for reports and for the sketches and models persisted between runs."""

from datetime import date

from deedflow.cli.command import (
    HOUSES_OPTION,
    OUTPUT_OPTION,
    TARGET_OPTION,
    Call,
    Command,
    option,
    table_option,
)
from deedflow.models.expected_prices import price_pending_houses
from deedflow.monitoring import sketches
from deedflow.monitoring.layout import describe_files
from deedflow.operators.id_screen import ID_SUMMARY_SCHEMA, build_id_summary
from deedflow.queries import QUERIES, QUERIES_BY_AREA, get_query_description
from deedflow.schemas import HOUSES_SCHEMA, TARGET_SCHEMA
from deedflow.sources.parquet import ParquetTable
from deedflow.sources.versioned import CommittedTable, VersionedTable


def queries(ctx: Call) -> None:
    """List the named queries with their descriptions."""
    for area, query_fns in QUERIES_BY_AREA.items():
        print(area)
        for query_fn in query_fns:
            print(f"  {query_fn.__name__:33}{get_query_description(query_fn)}")


def query(ctx: Call) -> None:
    """Run a named query against a directory of tables without modifying them."""
    ctx.deliver(QUERIES[ctx.arguments.name](ctx.spark, ctx.arguments.tables))


def layout(ctx: Call) -> None:
    """Report the target's files and their id range overlap, to help decide when to compact."""
    ctx.deliver(describe_files(ctx.table("target", TARGET_SCHEMA, ParquetTable).read()))


def obsolete(ctx: Call) -> None:
    """List obsolete directories of a versioned or day-partitioned target without deleting them."""
    for directory in ctx.table(
        "target", TARGET_SCHEMA, CommittedTable
    ).obsolete_folders():
        print(directory)


def sketch_target(ctx: Call) -> None:
    """Build and store daily distinct-count sketches and an id membership filter for the target.

    Both are written to versioned tables. Rerun after a load to refresh them.
    """
    sketch_table = ctx.table("sketches", sketches.DAILY_SKETCHES_SCHEMA, VersionedTable)
    filter_table = ctx.table("filter", ID_SUMMARY_SCHEMA, VersionedTable)
    target = ctx.rows("target", TARGET_SCHEMA)
    sketch_table.replace(sketches.build_daily_sketches(target))
    filter_table.replace(build_id_summary(target))


def estimate_span(ctx: Call) -> None:
    """Estimate the target's distinct houses and owners in a date range from stored sketches."""
    daily_sketches = ctx.rows("sketches", sketches.DAILY_SKETCHES_SCHEMA)
    ctx.deliver(
        sketches.estimate_distinct_in_range(
            daily_sketches, ctx.arguments.first_day, ctx.arguments.last_day
        )
    )


def screen(ctx: Call) -> None:
    """Use the stored id filter to find houses absent from the target when the filter was built."""
    id_summary = ctx.rows("filter", ID_SUMMARY_SCHEMA)
    ctx.deliver(
        sketches.flag_maybe_loaded_houses(ctx.rows("houses", HOUSES_SCHEMA), id_summary)
    )


def price(ctx: Call) -> None:
    """Predict prices for pending houses, training and saving a model if none exists."""
    houses = ctx.rows("houses", HOUSES_SCHEMA)
    target = ctx.table("target", TARGET_SCHEMA).read()
    ctx.deliver(price_pending_houses(houses, target, ctx.arguments.model).rows)


_SKETCHES_OPTION = table_option("--sketches", "the table of daily sketches")
_FILTER_OPTION = table_option("--filter", "the table of the id filter")

COMMANDS = [
    Command(queries, []),
    Command(
        query,
        [
            option(
                "name",
                "a name from the queries command",
                metavar="NAME",
                choices=QUERIES,
            ),
            option(
                "--tables",
                "the folder with houses.parquet and the others",
                required=True,
            ),
            OUTPUT_OPTION,
        ],
    ),
    Command(layout, [TARGET_OPTION, OUTPUT_OPTION]),
    Command(obsolete, [TARGET_OPTION]),
    Command(sketch_target, [TARGET_OPTION, _SKETCHES_OPTION, _FILTER_OPTION]),
    Command(
        estimate_span,
        [
            _SKETCHES_OPTION,
            option(
                "--first-day", "as yyyy-mm-dd", type=date.fromisoformat, required=True
            ),
            option(
                "--last-day", "as yyyy-mm-dd", type=date.fromisoformat, required=True
            ),
            OUTPUT_OPTION,
        ],
    ),
    Command(screen, [HOUSES_OPTION, _FILTER_OPTION, OUTPUT_OPTION]),
    Command(
        price,
        [
            HOUSES_OPTION,
            TARGET_OPTION,
            option("--model", "the folder of the model", required=True),
            OUTPUT_OPTION,
        ],
    ),
]
