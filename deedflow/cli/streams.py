"""Commands for the streaming jobs."""

from pyspark.sql.types import StructType

from deedflow.cli.command import (
    OUTPUT_OPTION,
    PERSONS_OPTION,
    TARGET_OPTION,
    Call,
    Command,
    option,
)
from deedflow.schemas import (
    HOUSE_BATCHES_SCHEMA,
    HOUSE_EXTRACTS_SCHEMA,
    HOUSES_SCHEMA,
    PERSONS_SCHEMA,
    TARGET_SCHEMA,
)
from deedflow.streaming.arrivals import FeedHealthJob, FirstArrivalsJob
from deedflow.streaming.continuous_load import ContinuousLoadJob
from deedflow.streaming.job import FILES_PER_BATCH, FileStreamSource, StreamJob
from deedflow.streaming.matches import OwnerJoinJob
from deedflow.streaming.sessions import OwnerSessionsJob
from deedflow.streaming.versions import LatestHousesJob, OwnerHoldingsJob

# Maps each job name to its class and the schemas of its input streams.
_JOBS = {
    "first-arrivals": (FirstArrivalsJob, [HOUSE_BATCHES_SCHEMA]),
    "feed-health": (FeedHealthJob, [HOUSES_SCHEMA]),
    "latest-houses": (LatestHousesJob, [HOUSE_EXTRACTS_SCHEMA]),
    "owner-holdings": (OwnerHoldingsJob, [HOUSE_EXTRACTS_SCHEMA]),
    "owner-matches": (OwnerJoinJob, [HOUSES_SCHEMA, PERSONS_SCHEMA]),
    "owner-sessions": (OwnerSessionsJob, [HOUSES_SCHEMA]),
}


def stream_load(ctx: Call) -> None:
    """Stream houses into the target as new files arrive."""
    tables = ctx.table("persons", PERSONS_SCHEMA), ctx.table("target", TARGET_SCHEMA)
    _run_streaming_job(
        ctx,
        ContinuousLoadJob(ctx.spark, ctx.arguments.location, *tables),
        [HOUSES_SCHEMA],
    )


def stream(ctx: Call) -> None:
    """Run a streaming job that updates its output table as new files arrive.

    owner-matches takes two --inbox directories: houses first, then persons.
    """
    job_cls, schemas = _JOBS[ctx.arguments.job]
    _run_streaming_job(ctx, job_cls(ctx.spark, ctx.arguments.location), schemas)


def stream_result(ctx: Call) -> None:
    """Report the current output table of a running or stopped streaming job."""
    job_cls, _ = _JOBS[ctx.arguments.job]
    ctx.deliver(job_cls(ctx.spark, ctx.arguments.location).result())


def stream_obsolete(ctx: Call) -> None:
    """List obsolete directories of a stopped job's output table without deleting them."""
    job_cls, _ = _JOBS[ctx.arguments.job]
    for directory in job_cls(ctx.spark, ctx.arguments.location).obsolete_folders():
        print(directory)


def _run_streaming_job(ctx: Call, job: StreamJob, schemas: list[StructType]) -> None:
    if len(ctx.arguments.inbox) != len(schemas):
        raise ValueError(f"this job takes {len(schemas)} folders after --inbox")
    sources = [
        FileStreamSource(ctx.spark, input_dir, schema, ctx.arguments.files_per_batch)
        for input_dir, schema in zip(ctx.arguments.inbox, schemas, strict=True)
    ]
    job.start(*sources, interval=ctx.arguments.interval).awaitTermination()


_JOB_OPTION = option("job", "the job", choices=_JOBS)
_LOCATION_OPTION = option(
    "--location", "the folder of the job's checkpoint and tables", required=True
)
_STREAM_OPTIONS = [
    _LOCATION_OPTION,
    option(
        "--inbox", "the folder in which Parquet files arrive", nargs="+", required=True
    ),
    option(
        "--files-per-batch",
        "the most files in one batch",
        type=int,
        default=FILES_PER_BATCH,
    ),
    option(
        "--interval",
        "such as '15 seconds'; without it, stop when the inbox is worked off",
    ),
]

COMMANDS = [
    Command(stream_load, [*_STREAM_OPTIONS, PERSONS_OPTION, TARGET_OPTION]),
    Command(stream, [_JOB_OPTION, *_STREAM_OPTIONS]),
    Command(stream_result, [_JOB_OPTION, _LOCATION_OPTION, OUTPUT_OPTION]),
    Command(stream_obsolete, [_JOB_OPTION, _LOCATION_OPTION]),
]
