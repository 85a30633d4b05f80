"""The command-line entry runs the scheduled jobs."""

from opinion_pulse.__main__ import main
from opinion_pulse.plans.daily import read_daily_view


def test_daily_view_job_from_the_command_line(spark, tables_small, scratch):
    main(["daily-view", "--tables", tables_small, "--out", f"{scratch}/daily"])
    main(["daily-view", "--tables", tables_small, "--out", f"{scratch}/daily"])
    view = read_daily_view(spark, f"{scratch}/daily")
    assert view.count() == 18


def test_quality_report_from_the_command_line(spark, tables_small, scratch):
    main(["quality-report", "--tables", tables_small, "--out", f"{scratch}/report"])
    sections = {r.section for r in spark.read.parquet(f"{scratch}/report").select("section").distinct().collect()}
    assert sections == {"columns", "table", "numeric", "histogram", "frequencies", "text", "correlations"}


def test_tuning_respects_launch_settings(spark, tables_small):
    from opinion_pulse.session import tune_for_input

    applied = tune_for_input(spark, tables_small)
    assert "spark.sql.shuffle.partitions" not in applied  # set when the test session was built
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
