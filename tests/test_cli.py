import inspect

import pytest

from driftline import cli
from driftline.jobs import dashboard, detect, flow, ingest, learn, live, upkeep
from driftline.plans.catalog import QUERIES
from driftline.sources.tables import read_table
from tests.rows import collect_tuples, write_files
from tests.test_files import RAW_EXPORT_HEADER


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_raw_exports_to_suggestion_end_to_end(spark, folder, capsys):
    closes = [100, 100, 100, 100, 100, 110, 111, 112, 113]
    lines = "".join(
        f"2024-01-02 14:3{minute}:00,1,1,1,{close},1\n"
        for minute, close in enumerate(closes)
    )
    write_files(folder("raw"), {"AAA_ohlc.csv": RAW_EXPORT_HEADER + lines})

    cli.main(
        [
            "prepare-feed",
            "--exports",
            folder("raw"),
            "--output",
            folder("feed"),
            "--show",
            "0",
        ]
    )
    path_args = [
        "--source",
        folder("feed"),
        "--output",
        folder("results"),
        "--checkpoint",
        folder("checkpoint"),
    ]
    cli.main(
        ["watch-combined", *path_args, "--length", "6 minutes", "--once", "--show", "0"]
    )
    cli.main(
        ["suggest", "--results", folder("results"), "--save", folder("suggestions")]
    )

    message = "bullish: buy or hold | overbought | anomaly (z=2.04)"
    assert message in capsys.readouterr().out
    assert collect_tuples(
        read_table(spark, folder("suggestions")), "symbol", "message"
    ) == [("AAA", message)]


def test_queries_can_be_listed_and_run(hostile_dir, capsys):
    cli.main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    cli.main(["query", "--name", "signal_status", "--data", hostile_dir])
    assert "waiting for data" in capsys.readouterr().out


def test_invalid_setting_exits_with_error_message(capsys):
    with pytest.raises(SystemExit):
        cli.main(["detect-history", "--bars", "in", "--output", "out", "--alpha", "30"])
    assert "alpha must be above 0 and at most 1" in capsys.readouterr().err


def test_all_jobs_are_registered_as_commands():
    jobs = {
        function
        for module in (dashboard, detect, flow, ingest, learn, live, upkeep)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] in ("DataFrame", "RunningJob")
    }
    assert jobs <= set(cli.JOBS)
