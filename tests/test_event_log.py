"""Usage tables from Spark event logs. The event log below is made up for the test."""

import datetime as dt
import json
import os

from shopline.operators import usage
from shopline.operators.event_log import (
    SQL_END,
    SQL_START,
    hourly_compute_from_events,
    query_log_from_events,
    read_event_logs,
)

BASE = int(dt.datetime(2026, 4, 8, 10, 0, tzinfo=dt.timezone.utc).timestamp() * 1000)


def task(stage, launch, run_ms, read_bytes, written):
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage,
        "Task Info": {"Launch Time": launch, "Finish Time": launch + run_ms},
        "Task Metrics": {
            "Executor Run Time": run_ms,
            "Executor Deserialize Time": 10,
            "Result Serialization Time": 5,
            "Input Metrics": {"Bytes Read": read_bytes, "Records Read": 3},
            "Output Metrics": {"Bytes Written": 0, "Records Written": written},
        },
    }


def write_log(folder):
    events = [
        {"Event": "SparkListenerApplicationStart", "App Name": "retail-nightly", "User": "etl"},
        {"Event": SQL_START, "executionId": 0, "description": "SELECT revenue by day", "time": BASE},
        {"Event": "SparkListenerJobStart", "Job ID": 0, "Stage IDs": [0, 1], "Properties": {"spark.sql.execution.id": "0"}},
        task(0, BASE + 10, 1000, 500, 0),
        task(0, BASE + 20, 2000, 700, 0),
        task(1, BASE + 3_600_000, 1000, 0, 4),
        {"Event": SQL_END, "executionId": 0, "time": BASE + 5000, "errorMessage": ""},
        {"Event": SQL_START, "executionId": 1, "description": "insert into marts", "time": BASE + 6000},
        {"Event": SQL_END, "executionId": 1, "time": BASE + 7000, "errorMessage": "boom"},
        {"Event": SQL_START, "executionId": 2, "description": None, "time": BASE + 8000},
    ]
    os.makedirs(os.path.join(folder, "eventlog_v2_app-1"), exist_ok=True)
    with open(os.path.join(folder, "eventlog_v2_app-1", "events_1_app-1"), "w") as f:
        f.write("\n".join(json.dumps(e) for e in events) + "\n")


def test_query_log_and_compute_from_event_log(spark, scratch):
    write_log(scratch)
    events = read_event_logs(spark, scratch)
    log = {r["query_text"]: r for r in query_log_from_events(events).collect()}
    first = log["SELECT revenue by day"]
    assert (first["execution_status"], first["total_elapsed_time"], first["bytes_scanned"], first["rows_produced"]) == (
        "SUCCESS",
        5000,
        1200,
        4,
    )
    assert first["user_name"] == "etl" and first["warehouse_name"] == "retail-nightly" and first["query_type"] == "SELECT"
    assert log["insert into marts"]["execution_status"] == "FAILED_WITH_ERROR"
    assert log[""]["execution_status"] == "RUNNING" and log[""]["end_time"] is None

    history = usage.query_history(query_log_from_events(events), "etl", "retail-nightly", "2026-04-08 16:00:00")
    assert [r["elapsed_seconds"] for r in history.collect()] == [1, 5]

    hourly = sorted(hourly_compute_from_events(events).collect(), key=lambda r: r["start_time"])
    assert [r["start_time"].hour for r in hourly] == [10, 11]
    assert abs(hourly[0]["credits_used_compute"] - 3000 / 3.6e6) < 1e-12
    assert abs(hourly[0]["credits_used"] - (3000 + 30) / 3.6e6) < 1e-12
