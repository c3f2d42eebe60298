import shlex
from pathlib import Path

import pytest

from coldtrail.cli import main
from tests.scenario import FIRST_RUN, NAMES, SENDS, Inputs, make_listing


@pytest.fixture(scope="module")
def home(spark, tmp_path_factory):
    """Create a directory with input files, one with a custom filename, and the warehouse built from them."""
    path = tmp_path_factory.mktemp("cli")
    Inputs(listings=[make_listing(name) for name in (*NAMES, "zeta")]).write(
        path / "in"
    )
    (path / "in" / "send_log.txt").rename(path / "in" / "outbox.txt")
    options = f"--run-time {FIRST_RUN.isoformat()} --send-log outbox.txt --gated"
    assert run_cli(f"build --input {path}/in --warehouse {path}/wh {options}") == 0
    return path


def run_cli(command_line):
    return main(shlex.split(command_line))


def test_gated_build_exits_nonzero_on_failed_check(spark, tmp_path, capsys):
    Inputs(sends=SENDS * 2, listings=[make_listing("alpha")] * 2).write(tmp_path / "in")
    assert (
        run_cli(f"build --input {tmp_path}/in --warehouse {tmp_path}/wh --gated") == 1
    )
    assert {"failed  stg_sends", "stg_sends: unique send_id (6)"} <= set(
        capsys.readouterr().out.splitlines()
    )


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("manifest", "there is no warehouse"),
        ("build --input nowhere", "lacks listings.json"),
    ],
)
def test_missing_directory_is_reported_without_creating_warehouse(
    spark, tmp_path, capsys, command, message
):
    assert run_cli(f"{command} --warehouse {tmp_path}/wh") == 1
    assert message in capsys.readouterr().err and not (tmp_path / "wh").exists()


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("check", "failures"),
        ("manifest", "mart_weekly_funnel"),
        ("report campaign_performance", "Second pitch"),
        ("sql 'SELECT max(campaign_name) FROM dim_campaign'", "Second pitch"),
        ("stream replies", "auto-ack"),
        ("stream alerts", "demo-delta"),
        ("stream weekly-sends", "pitch-b"),
        ("stream lead-changes", "demo-zeta"),
    ],
)
def test_commands_run_against_existing_warehouse(home, capsys, command, shown):
    assert run_cli(f"{command} --warehouse {home}/wh") == 0
    assert shown in capsys.readouterr().out


def test_score_requires_trained_model(home, capsys):
    assert run_cli(f"score --warehouse {home}/wh") == 1
    assert run_cli(f"train --trees 2 --tasks 3 --warehouse {home}/wh") == 0
    assert "not cross-validated" in capsys.readouterr().out
    assert run_cli(f"score --campaign research --warehouse {home}/wh") == 0
    assert "|demo-zeta|zeta@example.com|research" in capsys.readouterr().out


def test_export_writes_four_csv_directories(home, tmp_path, capsys):
    assert run_cli(f"export --warehouse {home}/wh --output {tmp_path}") == 0
    assert len(list(Path(capsys.readouterr().out.strip()).glob("*.csv/part-*"))) == 4


def test_publish_prints_stable_output_paths(home, tmp_path, capsys):
    assert run_cli(f"publish --warehouse {home}/wh --output {tmp_path}") == 0
    assert (
        sorted(map(Path, capsys.readouterr().out.split()))
        == sorted(tmp_path.glob("*.csv"))
        != []
    )


def test_refresh_replies_replaces_rows_in_lookback_window(home, capsys):
    assert (
        run_cli(
            f"refresh-replies --input {home}/in --warehouse {home}/wh --lookback-days 1"
        )
        == 0
    )
    assert {"|kept    |1    |", "|replaced|1    |"} <= set(
        capsys.readouterr().out.splitlines()
    )


def test_streams_catch_up_on_missed_loads(spark, tmp_path, capsys):
    def run_stream(name):
        capsys.readouterr()
        assert run_cli(f"stream {name} --warehouse {tmp_path}/wh") == 0
        return capsys.readouterr().out

    for day, tier in zip((13, 14, 15), "ABA"):
        replies = [f"2026-09-12 reply only-on-{day}@example.com"]
        Inputs(
            [make_listing("alpha", tier=tier)], sends=SENDS[: day - 10], replies=replies
        ).write(tmp_path / "in")
        run_cli(
            f"build --input {tmp_path}/in --warehouse {tmp_path}/wh --run-time 2026-09-{day} --stop-after stg_leads"
        )
        if day != 14:
            changes_output, replies_output, _ = map(
                run_stream, ("lead-changes", "replies", "weekly-sends")
            )
    assert changes_output.count("demo-alpha") == 3 and "only-on-14" in replies_output
    assert (
        spark.read.parquet(f"{tmp_path}/wh/streams/inbox/send_log/parts/*").count() == 5
    )


def test_query_writes_parquet_output(spark, odd_archive, odd_twin, tmp_path):
    assert (
        run_cli(
            f"query address_to_lead --archive {odd_archive} --output {tmp_path}/out"
        )
        == 0
    )
    odd_twin.assert_same(spark.read.parquet(f"{tmp_path}/out"), "address_to_lead")
