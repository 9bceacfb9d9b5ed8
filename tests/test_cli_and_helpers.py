import os

from tillroll.__main__ import job_names, main


def test_command_line_lists_and_runs_jobs(spark, data_root, capsys):
    names = job_names()
    assert "regional_revenue" in names and "ingest_daily_batch" in names
    assert not any(n.startswith("_") for n in names)
    assert main(["--list"]) == 0
    assert "top_spenders_30d" in capsys.readouterr().out
    tables = os.path.join(data_root, "sf0.001")
    assert main(["monthly_order_trend", tables, "--rows", "3"]) == 0
    assert "orders_count" in capsys.readouterr().out
