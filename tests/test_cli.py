"""End-to-end CLI tests, from saved API responses to a served forecast."""

import json
import math

import pytest

from surgecast import cli
from surgecast.models.ensemble import TreeEnsemble
from surgecast.models.store import ModelStore
from surgecast.sources.stored import KeyedTable, StoredTable
from tests.builders import (
    make_dataframe,
    make_payload,
    make_record,
    request,
    series,
    seasonal_cases,
    week_keys,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda local_cores: spark)
    return lambda command: cli.main(command.split())


def test_single_city_pipeline_from_ingestion_to_forecast(spark, run, tmp_path):
    weeks = [
        {"SE": se, "casos": seasonal_cases(index), "tempmed": 20 + index % 9}
        for index, se in enumerate(week_keys(202001, 200))
    ]
    for geocode, body in (
        (1, json.dumps(weeks, indent=1)),
        (2, "[]"),
        (3, json.dumps(weeks)),
    ):
        partition_dir = tmp_path / f"pulls/geocode={geocode}/disease=dengue"
        partition_dir.mkdir(parents=True)
        (partition_dir / "pull.json").write_text(body)

    data_arg = f"--data-dir {tmp_path}/data"
    model_arg = f"--model-dir {tmp_path}/models"
    run(f"import-saved-pulls --landing-dir {tmp_path}/pulls {data_arg} --geocodes 1 2")
    run(f"train-production-models {data_arg} {model_arg}")
    protocols_df = spark.createDataFrame(
        [("CRISE", "Act.")], "risk_status string, protocol string"
    )
    protocols_df.write.parquet(f"{tmp_path}/data/risk_protocols.parquet")
    run(f"serve-forecasts {data_arg} {model_arg} --out-dir {tmp_path}/out")

    forecasts = sorted(StoredTable(spark, f"{tmp_path}/out/forecast").read().collect())
    assert [(row.geocode, row.week_label) for row in forecasts] == [
        (1, f"{week}/2023") for week in range(45, 49)
    ]
    expected_cases = [float(seasonal_cases(index)) for index in range(200, 204)]
    assert [row.casos_pred for row in forecasts] == pytest.approx(
        expected_cases, rel=0.2
    )


def test_stream_ingests_json_landing_dir(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    record = make_record(202601) | {"pulled_at": "2026-01-10T12:00:00Z"}
    (tmp_path / "in/1.json").write_text(json.dumps(record))
    run(
        f"follow-series-state --landing-dir {tmp_path}/in --file-format json --out-dir {tmp_path}"
    )
    state_df = KeyedTable(
        spark, f"{tmp_path}/series_state", ["geocode", "disease"]
    ).read()
    assert state_df.first().n_weeks == 1


def test_missing_input_exits_with_error_message(run, tmp_path):
    with pytest.raises(SystemExit, match="cannot read alert_records"):
        run(f"clean-weeks --data-dir {tmp_path}")


def test_commands_respect_geocodes_and_model_dir_options(spark, run, tmp_path):
    level_model = TreeEnsemble(("log_lag1",), math.log(8.5))
    delta_model = TreeEnsemble(("log_lag1",), 0.0)
    models = {
        ("production", horizon): delta_model if horizon else level_model
        for horizon in range(5)
    }
    ModelStore(spark, f"{tmp_path}/models").save(models)
    records = [
        row for n in (1, 2) for row in series(202601, 16, geocode=n, casos_est="60.5")
    ]
    watch_list = [
        {"watch_id": geocode, "geocode": geocode, "disease": "dengue"}
        for geocode in (1, 2)
    ]
    requests = [request(make_payload(casos_lag1=70.5))]
    write_tables(
        tmp_path,
        alert_records=records,
        watch_list=watch_list,
        forecast_requests=requests,
    )
    make_dataframe(spark, "alert_records", records).write.parquet(f"{tmp_path}/in")

    common_args = f"--data-dir {tmp_path} --model-dir {tmp_path}/models"
    run(
        f"follow-outlook {common_args} --geocodes 2 --landing-dir {tmp_path}/in --out-dir {tmp_path}/a"
    )
    run(f"recursive-forecast {common_args} --geocodes 2 --save {tmp_path}/b")
    run(f"score-requests {common_args} --save {tmp_path}/c")

    [outlook] = (
        KeyedTable(spark, f"{tmp_path}/a/outlook", ["geocode", "disease"])
        .read()
        .collect()
    )
    assert (outlook.geocode, outlook.future_casos) == (2, [60] * 4)
    forecasts = StoredTable(spark, f"{tmp_path}/b").read().collect()
    assert [(row.geocode, row.casos_pred) for row in forecasts] == [
        (2, pytest.approx(7.5))
    ] * 4
    assert StoredTable(spark, f"{tmp_path}/c").read().first().casos_sem4 == 70
