"""The feed load with a made-up transport: planning, fetching, retries and markers."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import functions as F

from enerlake import jobs, stored
from enerlake.plans.feed_load import current_markers, load_feeds, loaded_observations
from enerlake.sources.fetch import NO_ANSWER, fetch_responses
from enerlake.tables import read_table
from row_sets import rows_of

FEEDS = [("balance", "balance-electrico", 11), ("generacion", "estructura-generacion", None)]


def _server(fail_generation_month: str | None):
    """A made-up feed server: one point per series on the first day of the requested month."""

    def get(url: str):
        start = url.split("start_date=")[1][:10]
        if fail_generation_month and "generacion" in url and start.startswith(fail_generation_month):
            return 500, "made-up server error"
        point = {"value": 1.0, "percentage": 1.0, "datetime": f"{start}T00:00:00.000+01:00"}
        if "balance" in url:
            body = {"included": [{"attributes": {"content": [{"attributes": {"title": "Eólica", "values": [point]}}]}}]}
        else:
            body = {"included": [{"attributes": {"title": "Nuclear", "values": [point]}}]}
        return 200, json.dumps(body)

    return lambda requests: fetch_responses(requests, get, partitions=2)


def test_load_retries_failed_windows_and_moves_markers(spark, scratch):
    feeds = spark.createDataFrame(FEEDS, "category string, widget string, geo_id bigint")
    store = os.path.join(scratch, f"feeds-{uuid.uuid4().hex[:8]}")
    period = ("2023-01-01T00:00", "2023-03-31T23:59")

    first = load_feeds(spark, feeds, store, *period, fetch=_server("2023-02"))
    assert first.count() == 6
    assert first.where(F.col("status") == 500).count() == 1
    obs = loaded_observations(spark, store)
    assert obs.count() == 5
    markers = {r["category"]: r["last_processed"] for r in current_markers(spark, store).collect()}
    assert markers == {"balance": "2023-04-01T00:00", "generacion": "2023-02-01T00:00"}

    second = load_feeds(spark, feeds, store, *period, fetch=_server(None))
    rows = second.collect()
    assert [(r["category"], str(r["window_start"])[:7], r["status"]) for r in rows] == [
        ("generacion", "2023-02", 200)]
    assert loaded_observations(spark, store).count() == 6

    third = load_feeds(spark, feeds, store, *period, fetch=_server(None))
    assert third.count() == 0


def test_month_cut_short_is_completed_by_the_next_load(spark, scratch):
    feeds = spark.createDataFrame(FEEDS[:1], "category string, widget string, geo_id bigint")
    store = os.path.join(scratch, f"feeds-{uuid.uuid4().hex[:8]}")
    load_feeds(spark, feeds, store, "2023-01-01T00:00", "2023-02-15T00:00", fetch=_server(None))
    later = load_feeds(spark, feeds, store, "2023-01-01T00:00", "2023-03-31T23:59", fetch=_server(None))
    assert sorted((str(r["window_start"])[:10], str(r["window_end"])[:10]) for r in later.collect()) == [
        ("2023-02-01", "2023-02-28"), ("2023-03-01", "2023-03-31")]


def _expected(responses: list, first_end: dt.date) -> set:
    """The outcome of both loads by plain loops over months."""
    months = [dt.date(2022 + i // 12, 1 + i % 12, 1) for i in range(32)]
    stored, fetched = {}, set()
    for end, latest in ((first_end, False), (dt.date(2024, 8, 31), True)):
        for feed in {(r["category"], r["widget"], r["geo_id"]) for r in responses}:
            for month in months:
                last = (month + dt.timedelta(31)).replace(day=1) - dt.timedelta(1)
                if month > end or (feed, month) in fetched:
                    continue
                found = [r for r in responses if (r["category"], r["widget"], r["geo_id"]) == feed
                         and r["window_start"].date().replace(day=1) == month]
                answer = (max if latest else min)(found, key=lambda r: (r["fetched_at"], r["response_id"]), default=None)
                if not answer or answer["status"] != 200:
                    continue
                if last <= end:
                    fetched.add((feed, month))
                for item in json.loads(answer["body"]).get("included") or []:
                    inner = (item.get("attributes") or {}).get("content") or [] if feed[0] == "balance" else [item]
                    for series in inner:
                        attributes = series.get("attributes") or {}
                        for point in attributes.get("values") or []:
                            day = dt.date.fromisoformat(point["datetime"][:10])
                            if month <= day <= min(last, end):
                                key = (feed, point["datetime"], attributes.get("title"))
                                stored.setdefault(key, (point.get("value"), answer["response_id"]))
    return {(*feed, when, title, *rest) for (feed, when, title), rest in stored.items()}


FOUND = ["category", "widget", "geo_id", "datetime", "type", "value", "response_id"]


def test_two_loads_store_every_observation_once(spark, sf_small, scratch):
    store = os.path.join(scratch, f"feeds-{uuid.uuid4().hex[:8]}")
    found = jobs.resume_feed_load(spark, sf_small, store).select(*FOUND).collect()
    expected = _expected(read_table(spark, sf_small, "feed_responses").collect(), dt.date(2024, 2, 15))
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_month_that_failed_after_being_cut_short_is_fetched_again(spark, scratch):
    feeds = spark.createDataFrame(FEEDS[1:], "category string, widget string, geo_id bigint")
    store = os.path.join(scratch, f"feeds-{uuid.uuid4().hex[:8]}")

    def days(failing):  # a made-up server with one point for each day asked for
        def get(url: str):
            start, end = (dt.date.fromisoformat(url.split(f"{name}_date=")[1][:10]) for name in ("start", "end"))
            if start.month == failing:
                return 500, "made-up server error"
            points = [{"value": 1.0, "percentage": 1.0, "datetime": f"{start + dt.timedelta(i)}T00:00:00.000+01:00"}
                      for i in range((end - start).days + 1)]
            return 200, json.dumps({"included": [{"attributes": {"title": "Nuclear", "values": points}}]})
        return lambda requests: fetch_responses(requests, get, partitions=2)

    load_feeds(spark, feeds, store, "2023-01-01T00:00", "2023-02-15T23:59", fetch=days(None))
    load_feeds(spark, feeds, store, "2023-01-01T00:00", "2023-03-31T23:59", fetch=days(2))
    assert current_markers(spark, store).first()["last_processed"] == "2023-02-16T00:00"
    load_feeds(spark, feeds, store, "2023-01-01T00:00", "2023-03-31T23:59", fetch=days(None))
    assert loaded_observations(spark, store).where("month(dataDate) = 2").count() == 28
    assert current_markers(spark, store).first()["last_processed"] == "2023-04-01T00:00"


def test_a_stop_at_every_write_loses_and_repeats_nothing(spark, sf_small, scratch, monkeypatch):
    responses = read_table(spark, sf_small, "feed_responses").where("month(window_start) < 4").where("coalesce(geo_id, 11) = 11")
    folder = os.path.join(scratch, f"some-{uuid.uuid4().hex[:8]}")
    responses.write.parquet(os.path.join(folder, "feed_responses.parquet"))
    want = rows_of(jobs.resume_feed_load(spark, folder))
    store, record, stops, found = os.path.join(scratch, f"feeds-{uuid.uuid4().hex[:8]}"), stored._record, 0, None
    while found is None and stops < 20:
        done = []

        def some_writes(*args):  # every run completes one write more than the last one and is stopped within the next
            if len(done) >= stops:
                raise InterruptedError
            record(*args)
            done.append(args)

        monkeypatch.setattr(stored, "_record", some_writes)
        try:
            found = rows_of(jobs.resume_feed_load(spark, folder, store))
        except InterruptedError:
            stops += 1
    assert found == want and stops > 3


def test_unreachable_server_is_recorded_not_raised(spark, scratch):
    from enerlake.sources.fetch import http_get
    # A port nothing listens on: the request fails without any answer.
    status, _ = http_get("http://127.0.0.1:9/unused", timeout=2)
    assert status == NO_ANSWER
