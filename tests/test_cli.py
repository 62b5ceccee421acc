"""End-to-end tests of the CLI commands, from arguments to output tables."""

import json

import pytest

from deedflow.cli.main import main
from deedflow.schemas import SchemaMismatch
from tests.rows import values


@pytest.fixture
def run(spark, tmp_path, odd_folder, capsys):
    """Run a CLI command, expanding ~ to a temp directory and @name to an edge-case table path."""

    def expand_path(arg):
        is_table_ref = arg.startswith("@")
        return (
            f"{odd_folder}/{arg[1:]}.parquet"
            if is_table_ref
            else arg.replace("~", str(tmp_path))
        )

    def run_command(command):
        main([expand_path(arg) for arg in command.split()])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


@pytest.fixture
def count(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name)).count()


def test_generate_create_and_load_twice(run, count):
    source_args = "--houses ~/houses --persons csv:~/persons"
    run(f"generate {source_args} --cycles 3 --seed 4")
    assert run("create --table ~/target") == {"created": True}
    metrics = run(f"load {source_args} --target ~/target --history ~/history --verify")
    assert run("create --table ~/target") == {"created": False}
    assert (metrics["source_rows"], metrics["appended_rows"]) == (390, count("target"))
    gauges = run(
        f"load {source_args} --target ~/target --history ~/history --live --gauges"
    )
    assert "\ndeedflow_load_appended_rows 0\n" in gauges
    assert count("history") == 2


def test_errors_are_propagated(run):
    with pytest.raises(SchemaMismatch):
        run("load --houses @persons --persons @persons --target ~/target")
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("load --houses ~/absent --persons @persons --target ~/target")
    with pytest.raises(ValueError, match="VersionedTable"):
        run("compact --target ~/target")


def test_maintenance_commands(run, count):
    source_args = "--houses @houses --persons @persons"
    run("copy --table @loaded_houses --to versioned:~/target")
    run("compact --target versioned:~/target")
    assert "overlapping_files" in run("layout --target versioned:~/target")
    assert len(run("obsolete --target versioned:~/target").splitlines()) == 1
    refresh_command = "refresh-names --persons @persons --target versioned:~/target"
    with pytest.raises(SystemExit):
        run(refresh_command)
    with pytest.raises(FileExistsError):
        run(f"{refresh_command} --output @persons")
    run(f"{refresh_command} --output ~/renamed")
    assert count("renamed") > 0
    assert run(f"merge {source_args} --target versioned:~/target")["deleted"] == 1
    run("copy --table versioned:~/target --to daily:~/days")
    run(f"reload-days {source_args} --target daily:~/days --output ~/reloaded")
    assert count("reloaded") > 0
    run(
        "copy --schema loaded_house_files --table @loaded_house_files --to versioned:~/files"
    )
    run(
        "roll-back --target versioned:~/files --to 2026-01-05 --removed ~/removed --output ~/lost"
    )
    assert count("removed") > count("lost") > 0


def test_refreshed_summaries_include_latest_load(spark, run, tmp_path):
    source_args = "--houses ~/houses --persons ~/persons"
    for cycle in range(2):
        run(f"generate {source_args} --cycles 1 --first-cycle {cycle}")
        run(f"load {source_args} --target ~/target")
        run(
            "sketch-target --target ~/target --sketches versioned:~/days --filter versioned:~/ids"
        )
    run("screen --houses ~/houses --filter versioned:~/ids --output ~/screened")
    assert set(values(spark.read.parquet(f"{tmp_path}/screened"), "maybe_loaded")) == {
        True
    }


def test_cleaning_and_extract_commands(run, count):
    run("quarantine --houses @houses --accepted ~/accepted --rejected ~/rejected")
    run("repair --houses @houses --repaired ~/repaired --output ~/repairs")
    assert (
        count("accepted") + count("rejected")
        == count("repaired")
        > count("repairs")
        > 0
    )
    gated_args = "--target ~/gated --quarantine ~/held --output ~/outcomes"
    run(f"gated-load --houses ~/accepted --persons @persons {gated_args}")
    assert count("gated") + count("held") == count("accepted")
    extract_args = "--extracts @house_extracts --persons @persons"
    run(f"catch-up {extract_args} --target ~/first --history ~/history --output ~/runs")
    assert run(f"load-latest {extract_args} --target ~/latest")[
        "appended_rows"
    ] == count("first")
    assert count("history") == count("runs")


def test_ingest_commands(run, count):
    table_args = "--batches @person_batches --persons ~/persons --refusals ~/refused"
    metrics = run(f"ingest-persons {table_args} --receipts ~/receipts")
    assert metrics["accepted_rows"] == metrics["table_rows"] == count("persons")
    assert sum(metrics["refused_batches"].values()) == count("refused")
    assert (
        run(f"ingest-persons {table_args} --receipts ~/receipts")["accepted_rows"] == 0
    )
    table_args = "--batches @house_batches --persons @persons --houses ~/houses --refusals ~/refused"
    assert run(f"ingest-houses {table_args}")["table_rows"] == count("houses")


def test_stream_commands(run, count):
    run("generate --houses ~/inbox --persons ~/persons --cycles 2")
    run(
        "stream-load --inbox ~/inbox --location ~/load --persons ~/persons --target ~/target"
    )
    run("stream owner-matches --inbox ~/inbox ~/persons --location ~/matches")
    run("stream-result owner-matches --location ~/matches --output ~/matched")
    assert count("matched") == count("target") > 0


def test_report_commands(run, count, odd_folder):
    assert "is_single_unit" in run(f"query house_rule_counts --tables {odd_folder}")
    summary_args = "--sketches versioned:~/days --filter versioned:~/ids"
    run(f"sketch-target --target @loaded_houses {summary_args}")
    date_range_args = "--first-day 2025-01-01 --last-day 2025-01-01"
    assert "|1  |1     |" in run(
        f"estimate-span --sketches versioned:~/days {date_range_args}"
    )
    run("screen --houses @houses --filter versioned:~/ids --output ~/screened")
    run(
        "price --houses @houses --target @loaded_houses --model ~/model --output ~/prices"
    )
    assert count("screened") > count("prices") > 0
