from wayfare.__main__ import available_jobs, main


def test_every_job_is_offered():
    offered = available_jobs()
    assert {"destination_report", "load_star_schema", "export_snapshot", "daily_run"} <= set(offered)
    assert "Inputs" not in offered


def test_job_writes_its_result(spark, small_tables, scratch):
    out = f"{scratch}/report"
    main(["destination_report_store", small_tables, "--output", out])
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{small_tables}/destination_db.parquet").count()
