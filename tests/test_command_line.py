"""The command line runs jobs and the storing jobs against a table folder."""

from __future__ import annotations

from ledgerline.__main__ import main
from ledgerline.jobs import JOBS

from .conftest import table_set


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(JOBS)


def test_run_writes_result(spark, data_root, tmp_path):
    out = str(tmp_path / "by_nation")
    assert main(["run", "open_orders_by_nation", "--tables", table_set(data_root, "sf0.001"),
                 "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_cleaning_commands_store_tables(spark, data_root, tmp_path):
    tables = table_set(data_root, "odd")
    assert main(["clean-orders", "--tables", tables, "--out", str(tmp_path / "orders")]) == 0
    assert main(["quarantine", "--tables", tables, "--out", str(tmp_path / "q")]) == 0
    assert spark.read.parquet(str(tmp_path / "orders")).count() > 0
    assert spark.read.parquet(str(tmp_path / "q" / "accepted")).count() > 0


def test_reports_command_writes_chosen_reports(spark, data_root, tmp_path):
    out = tmp_path / "reports"
    assert main(["reports", "--tables", table_set(data_root, "sf0.001"), "--out", str(out),
                 "--only", "monthly_orders_by_status", "clerk_open_backlog"]) == 0
    assert sorted(p.name for p in out.iterdir()) == ["clean_orders", "clerk_open_backlog",
                                                     "monthly_orders_by_status"]
