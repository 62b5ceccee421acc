"""Commands for the batch jobs that write to the register or the target."""

from datetime import datetime

from pyspark.sql import DataFrame

from deedflow.cli import locations
from deedflow.cli.command import (
    HOUSES_OPTION,
    REQUIRED_OUTPUT_OPTION,
    OUTPUT_OPTION,
    PERSONS_OPTION,
    TARGET_OPTION,
    Call,
    Command,
    option,
    print_json,
    flag_option,
    table_option,
)
from deedflow.plans import cleaning, databases, extracts, ingest, rollback, upkeep
from deedflow.plans.gated_load import QUARANTINED_HOUSES_SCHEMA, run_gated_load
from deedflow.plans.generate import make_houses, make_persons
from deedflow.plans.load import run_load
from deedflow.plans.narrow_load import OVERFLOWING_HOUSES_SCHEMA, run_narrow_load
from deedflow.plans.snapshot import pin_moment, read_as_of
from deedflow.schemas import (
    HOUSE_BATCHES_SCHEMA,
    HOUSE_EXTRACTS_SCHEMA,
    HOUSES_SCHEMA,
    PERSON_BATCHES_SCHEMA,
    PERSONS_SCHEMA,
    RUN_HISTORY_SCHEMA,
    TABLE_SCHEMAS,
    TARGET_SCHEMA,
    TARGET_FILES_SCHEMA,
)
from deedflow.sources.versioned import DailyTable, VersionedTable


def _read_source_tables(ctx: Call) -> list[DataFrame]:
    """Read houses before persons, so the persons snapshot includes every house's owner."""
    houses = ctx.table("houses", HOUSES_SCHEMA)
    persons = ctx.table("persons", PERSONS_SCHEMA)
    if ctx.arguments.live:
        return read_as_of(pin_moment(houses, persons), houses, persons)
    return [houses.snapshot(), ctx.names()]


def load(ctx: Call) -> None:
    """Append complete houses that are not yet in the target, and print the run metrics."""
    target = ctx.table("target", TARGET_SCHEMA)
    history = ctx.table("history", RUN_HISTORY_SCHEMA)
    result = run_load(
        *_read_source_tables(ctx),
        target,
        history,
        fail_on_overflow=ctx.arguments.fail_on_overflow,
        verify=ctx.arguments.verify,
    )
    if ctx.arguments.gauges:
        print(result.metrics.as_gauges())
    else:
        print_json(**result.metrics.counters())


def gated_load(ctx: Call) -> None:
    """Load new houses that pass all validation rules; quarantine the rest."""
    quarantine_table = ctx.table("quarantine", QUARANTINED_HOUSES_SCHEMA)
    ctx.deliver(
        run_gated_load(
            *_read_source_tables(ctx),
            ctx.table("target", TARGET_SCHEMA),
            quarantine_table,
        )
    )


def narrow_load(ctx: Call) -> None:
    """Load into a target with narrower numeric types, such as 32-bit keys; quarantine overflows."""
    quarantine_table = ctx.table("quarantine", OVERFLOWING_HOUSES_SCHEMA)
    ctx.deliver(
        run_narrow_load(
            *_read_source_tables(ctx),
            ctx.table("target", TARGET_SCHEMA),
            quarantine_table,
        )
    )


def load_latest(ctx: Call) -> None:
    """Load the latest valid version of each new house from the extracts in a single run."""
    print_json(
        **extracts.load_latest_versions(*_open_extract_tables(ctx)).metrics.counters()
    )


def catch_up(ctx: Call) -> None:
    """Backfill extracts as successive runs, and report the metrics for each run."""
    ctx.deliver(extracts.backfill_extracts(*_open_extract_tables(ctx)))


def _open_extract_tables(ctx: Call) -> tuple:
    return (
        ctx.rows("extracts", HOUSE_EXTRACTS_SCHEMA),
        ctx.names(),
        ctx.table("target", TARGET_SCHEMA),
        ctx.table("history", RUN_HISTORY_SCHEMA),
    )


def ingest_persons(ctx: Call) -> None:
    """Insert batches of persons and assign ids. Each batch is accepted or rejected as a whole."""
    _print_ingest_summary(
        ingest.ingest_persons(
            ctx.rows("batches", PERSON_BATCHES_SCHEMA),
            ctx.table("persons", PERSONS_SCHEMA),
            ctx.table("refusals", ingest.REJECTED_BATCHES_SCHEMA),
            ctx.table("receipts", ingest.LINEAGE_SCHEMA),
        )
    )


def ingest_houses(ctx: Call) -> None:
    """Insert batches of houses and assign ids. Each batch is accepted or rejected as a whole."""
    _print_ingest_summary(
        ingest.ingest_houses(
            ctx.rows("batches", HOUSE_BATCHES_SCHEMA),
            ctx.names(),
            ctx.table("houses", HOUSES_SCHEMA),
            ctx.table("refusals", ingest.REJECTED_BATCHES_SCHEMA),
            ctx.table("receipts", ingest.LINEAGE_SCHEMA),
        )
    )


def _print_ingest_summary(result: ingest.IngestResult) -> None:
    print_json(
        accepted_rows=result.accepted.count(),
        batches=dict(result.outcomes().groupBy("outcome").count().collect()),
        refused_batches=dict(result.refused.groupBy("reason").count().collect()),
        table_rows=result.table_rows,
    )


def quarantine(ctx: Call) -> None:
    """Split houses into rows the load accepts and rows it rejects, with the rejection reason."""
    cleaning.write_accepted_and_rejected(
        ctx.rows("houses", HOUSES_SCHEMA),
        ctx.table("accepted", HOUSES_SCHEMA),
        ctx.table("rejected", cleaning.REJECTED_HOUSES_SCHEMA),
    )


def repair(ctx: Call) -> None:
    """Copy houses with missing numeric values imputed, and report each imputation."""
    imputed_houses, report = cleaning.impute_missing_values(
        ctx.rows("houses", HOUSES_SCHEMA)
    )
    ctx.table("repaired", HOUSES_SCHEMA).create(imputed_houses)
    ctx.deliver(report)


def compact(ctx: Call) -> None:
    """Rewrite a versioned target, sorted and deduplicated by id."""
    upkeep.compact(ctx.table("target", TARGET_SCHEMA, VersionedTable))


def merge(ctx: Call) -> None:
    """Merge source inserts, updates and deletes into a versioned target."""
    target = ctx.table("target", TARGET_SCHEMA, VersionedTable)
    print_json(**upkeep.merge(*_read_source_tables(ctx), target).counters)


def refresh_names(ctx: Call) -> None:
    """Replace stale owner names in a versioned target, and report the changes."""
    target = ctx.table("target", TARGET_SCHEMA, VersionedTable)
    ctx.deliver(upkeep.refresh_names(ctx.names(), target))


def reload_days(ctx: Call) -> None:
    """Overwrite the target's daily partitions that differ from the source, and report each day."""
    ctx.deliver(
        upkeep.reload_days(
            *_read_source_tables(ctx), ctx.table("target", TARGET_SCHEMA, DailyTable)
        )
    )


def roll_back(ctx: Call) -> None:
    """Remove rows written after a timestamp from a versioned target that records write times."""
    target = ctx.table("target", TARGET_FILES_SCHEMA, VersionedTable)
    ctx.deliver(
        rollback.roll_back_to_timestamp(
            target, ctx.arguments.to, ctx.table("removed", TARGET_FILES_SCHEMA)
        )
    )


def create_database(ctx: Call) -> None:
    """Create the persons, houses and loaded_houses database tables with keys and constraints."""
    database = locations.get_database(ctx.arguments.database, ctx.databases)
    databases.create_tables(ctx.spark, database, ctx.arguments.narrow_keys)


def create(ctx: Call) -> None:
    """Create an empty table with its declared schema if it does not already exist."""
    print_json(
        created=ctx.table(
            "table", TABLE_SCHEMAS[ctx.arguments.schema]
        ).create_if_absent()
    )


def copy(ctx: Call) -> None:
    """Copy a table to a new location, for example to export it or make it versioned."""
    schema = TABLE_SCHEMAS[ctx.arguments.schema]
    ctx.table("to", schema).create(ctx.table("table", schema).read())


def generate(ctx: Call) -> None:
    """Append cycles of synthetic persons and houses for testing a load."""
    generator_args = (
        ctx.arguments.cycles,
        ctx.arguments.seed,
        ctx.arguments.first_cycle,
    )
    ctx.table("persons", PERSONS_SCHEMA).append(
        make_persons(ctx.spark, *generator_args)
    )
    ctx.table("houses", HOUSES_SCHEMA).append(make_houses(ctx.spark, *generator_args))


_LIVE_OPTION = flag_option(
    "--live", "pin one moment of a source that is taking inserts"
)
_HISTORY_OPTION = table_option(
    "--history", "the run history, created if absent", required=False
)
_QUARANTINE_OPTION = table_option("--quarantine", "gets the houses that are not loaded")
_SOURCE_OPTIONS = [HOUSES_OPTION, PERSONS_OPTION, TARGET_OPTION, _LIVE_OPTION]
_EXTRACT_OPTIONS = [
    table_option("--extracts", "the versions of houses that successive reads saw"),
    PERSONS_OPTION,
    TARGET_OPTION,
    _HISTORY_OPTION,
]
_BATCH_OPTIONS = [
    table_option("--batches", "the waiting batches"),
    table_option("--refusals", "gets each refused batch with its reason"),
    table_option(
        "--receipts", "notes inserted batches, so that reruns skip them", required=False
    ),
    PERSONS_OPTION,
]
_TABLE_OPTIONS = [
    option(
        "--schema",
        "what the table holds",
        choices=TABLE_SCHEMAS,
        default="loaded_houses",
    ),
    table_option("--table", "the table"),
]

COMMANDS = [
    Command(
        load,
        [
            *_SOURCE_OPTIONS,
            _HISTORY_OPTION,
            flag_option(
                "--fail-on-overflow",
                "write nothing if a new house's price does not fit",
            ),
            flag_option(
                "--verify", "fail unless each appended house is stored exactly once"
            ),
            flag_option(
                "--gauges", "print the counters as OpenMetrics text instead of JSON"
            ),
        ],
    ),
    Command(gated_load, [*_SOURCE_OPTIONS, _QUARANTINE_OPTION, REQUIRED_OUTPUT_OPTION]),
    Command(
        narrow_load, [*_SOURCE_OPTIONS, _QUARANTINE_OPTION, REQUIRED_OUTPUT_OPTION]
    ),
    Command(load_latest, _EXTRACT_OPTIONS),
    Command(catch_up, [*_EXTRACT_OPTIONS, REQUIRED_OUTPUT_OPTION]),
    Command(ingest_persons, _BATCH_OPTIONS),
    Command(ingest_houses, [*_BATCH_OPTIONS, HOUSES_OPTION]),
    Command(
        quarantine,
        [
            HOUSES_OPTION,
            table_option("--accepted", "a new table for the loadable houses"),
            table_option("--rejected", "a new table for the others"),
        ],
    ),
    Command(
        repair,
        [HOUSES_OPTION, table_option("--repaired", "a new table"), OUTPUT_OPTION],
    ),
    Command(compact, [TARGET_OPTION]),
    Command(merge, _SOURCE_OPTIONS),
    Command(refresh_names, [PERSONS_OPTION, TARGET_OPTION, REQUIRED_OUTPUT_OPTION]),
    Command(reload_days, [*_SOURCE_OPTIONS, REQUIRED_OUTPUT_OPTION]),
    Command(
        roll_back,
        [
            TARGET_OPTION,
            option(
                "--to",
                "the last time to keep",
                type=datetime.fromisoformat,
                required=True,
            ),
            table_option("--removed", "a new table for the removed rows"),
            REQUIRED_OUTPUT_OPTION,
        ],
    ),
    Command(
        create_database,
        [
            option("database", "a section of the connections file"),
            flag_option("--narrow-keys", "declare ids with 32 bits instead of 64"),
        ],
    ),
    Command(create, _TABLE_OPTIONS),
    Command(copy, [*_TABLE_OPTIONS, table_option("--to", "the new table")]),
    Command(
        generate,
        [
            HOUSES_OPTION,
            PERSONS_OPTION,
            option(
                "--cycles",
                "cycles of 7 persons and 130 houses",
                type=int,
                required=True,
            ),
            option("--seed", "the same seed gives the same rows", type=int, default=0),
            option(
                "--first-cycle",
                "continue after so many earlier cycles",
                type=int,
                default=0,
            ),
        ],
    ),
]
