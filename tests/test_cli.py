"""The command-line runner lists every job and runs one."""

from __future__ import annotations

from salesmart.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ["order_revenue_backfill", "top_products_monthly", "date_dimension", "order_revenue_daily_job"]:
        assert name in jobs
    assert "headers" not in jobs


def test_runs_a_job_to_parquet(spark, data_dir):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/cli-out"
    main(["revenue_total", f"{data_dir}/sf0.001", "--output", out])
    assert spark.read.parquet(out).columns == ["TotalRevenue"]
