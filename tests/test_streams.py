"""Streaming jobs: any micro-batch split, restarts and replays give the batch result."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from enerlake.plans.feeds import ingest_feed_observations
from enerlake.plans.tariff import monthly_tariff_energy
from enerlake.plans.versions import current_tariff_days
from enerlake.streaming import markers, tariff
from enerlake.tables import read_table

from row_sets import rows_of

TARIFF_SCHEMA = ("dataDate date, community string, province string, municipality string, sector string, "
                 "fare string, sumContracts bigint, sumEnergy_kWh double, source_file string, loaded_at timestamp")
RESPONSES_SCHEMA = ("response_id long, category string, widget string, geo_id long, window_start timestamp, window_end timestamp, "
                    "request_url string, fetched_at timestamp, status long, body string")


def _t(day, hour):
    return dt.datetime(2024, 1, day, hour)


# Made-up tariff deliveries: a revision, an exact repeat, a late row for an
# old month, a null figure and a second municipality.
TARIFF_ROWS = [
    (dt.date(2023, 7, 1), "C1", "P1", "M1", "Residencial", "2.0TD", 10, 100.0, "f1", _t(1, 1)),
    (dt.date(2023, 7, 2), "C1", "P1", "M1", "Residencial", "2.0TD", 10, 110.0, "f1", _t(1, 1)),
    (dt.date(2023, 7, 2), "C1", "P1", "M2", "Residencial", "2.0TD", 5, None, "f1", _t(1, 1)),
    (dt.date(2023, 8, 1), "C1", "P1", "M1", "Industria", "3.0TD", 2, 500.0, "f2", _t(2, 1)),
    (dt.date(2023, 7, 1), "C1", "P1", "M1", "Residencial", "2.0TD", 12, 130.0, "f3", _t(3, 1)),  # revision
    (dt.date(2023, 8, 1), "C1", "P1", "M1", "Industria", "3.0TD", 2, 500.0, "f2", _t(2, 1)),     # repeat
    (dt.date(2023, 6, 30), "C1", "P1", "M1", "Residencial", "2.0TD", 9, 90.0, "f4", _t(4, 1)),   # late
    (dt.date(2023, 7, 3), "C2", "P2", "M9", "Residencial", "2.0TD", 3, 30.0, "f4", _t(4, 1)),
]


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _land_chunks(spark, df, folder, order_col, chunks):
    """Append ``df`` to ``folder`` in ``chunks`` files, in ``order_col`` order; yield after each."""
    rows = sorted(df.collect(), key=lambda r: (r[order_col] is None, r[order_col]))
    size = -(-len(rows) // chunks)
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.mode("append").parquet(folder)
        yield


def test_tariff_batch_replay_changes_nothing(spark, scratch):
    rows = spark.createDataFrame(TARIFF_ROWS, TARIFF_SCHEMA)
    store = _fresh(scratch, "store")
    tariff.apply_tariff_batch(spark, rows, store)
    first = rows_of(tariff.read_tariff_totals(spark, store))
    tariff.apply_tariff_batch(spark, rows, store)
    assert rows_of(tariff.read_tariff_totals(spark, store)) == first


def test_late_answer_that_fills_a_gap_moves_the_marker_past_it(spark, scratch):
    def answer(i, start, end, status):
        return (i, "balance", "balance-electrico", 11, dt.datetime(2023, *start), dt.datetime(2023, *end), "url", _t(1, i), status, None)

    store = _fresh(scratch, "mstore")
    seen = []
    for row in (answer(1, (3, 1), (3, 31), 200), answer(2, (1, 1), (1, 31), 200), answer(3, (2, 1), (2, 28), 500),
                answer(4, (2, 1), (2, 15), 200), answer(5, (2, 10), (2, 28), 200)):
        markers.apply_marker_batch(spark, spark.createDataFrame([row], RESPONSES_SCHEMA), store)
        seen.append(markers.read_markers(spark, store).first()["last_processed"][:10])
    assert seen == ["2023-04-01", "2023-02-01", "2023-02-01", "2023-02-16", "2023-04-01"]


def test_stream_reads_a_table_stored_as_a_folder(spark, scratch, sf_small):
    from enerlake import jobs
    from enerlake.tables import read_table
    folder = os.path.join(scratch, "as-folder")
    read_table(spark, sf_small, "tariff_days").repartition(3).write.parquet(os.path.join(folder, "tariff_days.parquet"))
    assert jobs.stream_tariff_monthly_totals(spark, folder).count() == jobs.monthly_tariff_energy(spark, folder).count() > 0
