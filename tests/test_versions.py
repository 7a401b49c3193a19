import datetime as dt

from pyspark.sql import functions as F

from cobuy.operators.versions import current_rows, rows_as_of, state_at_request

T = dt.datetime


def test_current_rows_keeps_latest_version_and_drops_copies(spark):
    rows = [
        (1, "a", T(2025, 1, 1)),
        (1, "b", T(2025, 2, 1)),
        (1, "b", T(2025, 2, 1)),  # exact re-delivery
        (2, "x", T(2025, 1, 5)),
        (3, None, T(2025, 3, 1)),
    ]
    df = spark.createDataFrame(rows, "k long, v string, updated_ts timestamp_ntz")
    got = sorted(tuple(r) for r in current_rows(df, "k").collect())
    assert got == [(1, "b", T(2025, 2, 1)), (2, "x", T(2025, 1, 5)), (3, None, T(2025, 3, 1))]


def test_rows_as_of_excludes_keys_first_saved_later(spark):
    rows = [(1, "a", T(2025, 1, 1)), (1, "b", T(2025, 3, 1)), (2, "x", T(2025, 4, 1))]
    df = spark.createDataFrame(rows, "k long, v string, updated_ts timestamp_ntz")
    got = [tuple(r) for r in rows_as_of(df, "k", F.lit(T(2025, 2, 1))).collect()]
    assert got == [(1, "a", T(2025, 1, 1))]


def test_state_at_request_picks_version_current_at_submission(spark):
    hist = spark.createDataFrame(
        [(7, "inactive", T(2025, 1, 1)), (7, "active", T(2025, 2, 1)), (7, "inactive", T(2025, 3, 1))],
        "member_id long, status string, updated_ts timestamp_ntz",
    )
    req = spark.createDataFrame(
        [(1, 7, T(2025, 2, 15)), (2, 7, T(2024, 12, 1)), (3, 8, T(2025, 2, 15)), (4, None, T(2025, 2, 15))],
        "request_id long, actor_id long, requested_ts timestamp_ntz",
    )
    got = {
        r.request_id: r.m_status
        for r in state_at_request(req, hist, "actor_id", "member_id", "requested_ts", "m_", ["status"]).collect()
    }
    assert got == {1: "active", 2: None, 3: None, 4: None}
