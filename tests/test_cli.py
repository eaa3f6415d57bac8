from meterline.cli import QUERIES, main
from tests.support import CSV_HEADER, make_csv_line


def test_registered_queries_have_docstrings():
    assert "fit_zones" in QUERIES and "raw_trips" not in QUERIES
    assert all(query.__doc__ for query in QUERIES.values())


def test_query_command_prints_and_writes_result(spark, one_trip, tmp_path, capsys):
    main(["query", "duration_by_weekday", one_trip, "--output", f"{tmp_path}/result"])
    assert "Monday" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_load_and_validate_commands_process_csv_directory(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    upload_dir.mkdir()
    for month in ("01", "02"):
        (upload_dir / f"yellow_tripdata_2016_{month}.csv").write_text(
            f"{CSV_HEADER}\n{make_csv_line()}\n1,2\n"
        )
        main(["load", str(upload_dir), f"{tmp_path}/archive"])
    assert spark.read.parquet(f"{tmp_path}/archive/trips").count() == 2

    main(["validate", str(upload_dir), f"{tmp_path}/checked", "--pattern", "*_02.csv"])
    [quarantined] = spark.read.parquet(f"{tmp_path}/checked/quarantine").collect()
    assert quarantined[1:] == (3, "1,2", "wrong_width")


def test_sql_training_and_scoring_commands_accept_csv_options(spark, tmp_path):
    upload_dir = tmp_path / "uploads"
    csv_options = ["--sep", ";", "--header", "absent"]
    upload_dir.mkdir()
    pickup_times = (f"2016-02-01 08:{minute:02}:00" for minute in range(14))
    csv_text = "\n".join(
        make_csv_line(tpep_pickup_datetime=time).replace(",", ";")
        for time in pickup_times
    )
    for month in ("02", "03"):
        (upload_dir / f"yellow_tripdata_2016_{month}.csv").write_text(csv_text)

    sql = "SELECT count(*) AS n, max(fare_amount) AS most FROM yellow_taxi"
    main(
        ["sql", str(upload_dir), f"{tmp_path}/answer", "--statement", sql, *csv_options]
    )
    assert spark.read.parquet(f"{tmp_path}/answer").collect() == [(14, 12.5)]

    main(
        [
            "duration",
            str(upload_dir),
            f"{tmp_path}/trained",
            *csv_options,
            "--types",
            "inferred",
        ]
    )
    model_options = ["--models", f"{tmp_path}/trained"]
    main(
        [
            "score-durations",
            str(upload_dir),
            f"{tmp_path}/scored",
            *model_options,
            *csv_options,
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/scored/predictions").dropna().count() == 14


def test_quote_command_uses_trained_models(spark, odd_data, tmp_path):
    main(["train-quotes", f"{odd_data}/yellow_trips.parquet", f"{tmp_path}/models"])
    requests_path = f"{odd_data}/ride_requests.parquet"
    main(
        ["quote", requests_path, f"{tmp_path}/quotes", "--models", f"{tmp_path}/models"]
    )
    assert not spark.read.parquet(f"{tmp_path}/quotes").filter("fare > 0").isEmpty()
