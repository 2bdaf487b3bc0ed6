from decimal import Decimal

import pytest

from tests.support import rows
from tillcraft import Workspace, cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_show_option_limits_printed_rows(tiny, capsys):
    cli.main(
        [
            "channel_revenue_monthly",
            "--source",
            tiny,
            *"--channel web --years 2024 2025 --show 3".split(),
        ]
    )
    assert capsys.readouterr().out.count("|web") == 3


def test_cli_options_are_passed_to_job(spark, make_world, target, tmp_path):
    source = make_world(sales_order=[{"so_value": 60_000}, {}])
    output = str(tmp_path / "result")
    options = [
        "--as-of",
        "2026-02-01",
        "--keys",
        "1",
        "--policy",
        "cz",
        "--price-tolerance",
        "0.5",
        "--output",
        output,
    ]
    cli.main(["release_orders", "--source", source, "--target", target, *options])
    assert rows(spark.read.parquet(output), "so_order_number", "route") == [
        (1, "release")
    ]
    workspace = Workspace(spark, source, target)
    assert rows(workspace.world["outbox"], "sentence") == [
        ('Objednávka {"order_number":1} by šla k expedici',)
    ]
    (run,) = workspace.steps
    assert run.parameters["as_of"].startswith("2026-02-01")
    assert Decimal(run.parameters["policy"]["price_tolerance"]) == Decimal("0.5")


def test_invalid_request_prints_error_and_exits_nonzero(tiny, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["repair_calendar", "--source", tiny, "--countries", "atlantis"])
    assert exc_info.value.code == 1 and "no holiday rules" in capsys.readouterr().err
