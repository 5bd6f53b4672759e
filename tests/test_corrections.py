"""Stored daily sales across repeated, stopped and late loads; the rows are made up for the tests."""

from __future__ import annotations

import datetime

import pytest

from tillroll.plans.corrections import DailySales, late_corrections
from tillroll.sources.schemas import TRANSACTIONS


def at(day: int, hour: int = 12) -> datetime.datetime:
    return datetime.datetime(2026, 3, day, hour)


def sale(sold: int, arrived: int, price: float = 10.0, category: str = "toys", discount: float | None = 0.5):
    return (1, 2, 1, price, discount, category, "card", "Alpine", at(sold), at(arrived, 13))


@pytest.fixture
def feed(spark):
    rows = [sale(1, 1), sale(1, 1), sale(1, 3, 4.0), sale(2, 2), sale(1, 2, category="tea"), sale(3, 3, discount=0.1), sale(2, 3, discount=None)]
    return spark.createDataFrame(rows, TRANSACTIONS)


def log(store: DailySales) -> list[tuple]:
    rows = late_corrections(store.changes()).collect()
    return sorted((r.sale_date.day, r.category, r.arrival_date.day, r.added_count, r.added_revenue, r.known_count, r.known_revenue, r.is_correction) for r in rows)


WANT = [(1, "tea", 2, 1, 5.0, 1, 5.0, True), (1, "toys", 1, 2, 10.0, 2, 10.0, False),
        (1, "toys", 3, 1, 2.0, 3, 12.0, True), (2, "toys", 2, 1, 5.0, 1, 5.0, False)]


def test_late_rows_correct_earlier_days_and_loading_again_changes_nothing(spark, feed, tmp_path):
    store = DailySales(spark, str(tmp_path))
    assert [d.day for d in store.load_new(feed)] == [1, 2, 3]
    assert log(store) == WANT
    assert not store.load(feed, datetime.date(2026, 3, 1)) and store.load_new(feed) == []
    again = DailySales(spark, str(tmp_path))  # another run
    assert again.load_new(feed) == [] and log(again) == WANT
    assert sorted((r.sale_date.day, r.category, r["count"], float(r.revenue)) for r in again.sales().collect()) == [
        (1, "tea", 1, 5.0), (1, "toys", 3, 12.0), (2, "toys", 1, 5.0)]


def test_a_stop_before_the_commit_leaves_no_trace(spark, feed, tmp_path, monkeypatch):
    store = DailySales(spark, str(tmp_path))
    store.load(feed, datetime.date(2026, 3, 1))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(store.table, "commit", stop)
        with pytest.raises(RuntimeError):
            store.load(feed, datetime.date(2026, 3, 2))
    after = DailySales(spark, str(tmp_path))
    assert log(after) == [row for row in WANT if row[2] == 1]
    after.load_new(feed)
    assert log(after) == WANT


def test_an_empty_feed(spark, feed, tmp_path):
    store = DailySales(spark, str(tmp_path))
    assert store.load_new(feed.limit(0)) == [] and store.changes().isEmpty() and store.sales().isEmpty()
