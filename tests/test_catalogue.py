"""Product versions from nightly copies, sales as sold, and shops and buyers over
months, on made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from nightjar.plans import catalogue, trends

DAY = dt.date(2020, 10, 1)
COPIES = "copied_on date, product_id long, sku string, product_name string, category string, list_price double, is_active boolean"
ORDERS = "order_id long, order_no string, order_ts timestamp_ntz, status string, buyer_id long, shop_id int, manager_code string, deleted_at timestamp_ntz"
LINES = "order_id long, line_no int, product_id long, qty double, price double, discount_pct double, amount double, vat_rate double, loaded_at timestamp_ntz"


def night(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def copy(n: int, product: int, price: float | None = 1.0, name: str = "nail") -> tuple:
    return night(n), product, "s", name, "c", price, True


def test_versions_end_with_a_change_a_gap_or_never(spark):
    # night 2 has no copy at all, so 1 and 3 are neighbours
    rows = [copy(0, 1), copy(1, 1), copy(3, 1), copy(4, 1, 2.0), copy(0, 2, None), copy(1, 2, None), copy(4, 2, None), copy(0, 3, float("nan")), copy(1, 3, float("nan"))]
    found = catalogue.product_versions(spark.createDataFrame(rows + rows[:3], COPIES)).select("product_id", "valid_from", "valid_to").collect()
    assert sorted(map(tuple, found), key=str) == [
        (1, night(0), night(4)), (1, night(4), None), (2, night(0), night(3)), (2, night(4), None), (3, night(0), night(3))]


def test_nights_added_one_by_one_give_the_whole_history(spark, tmp_path):
    rng = random.Random(5)
    rows = [copy(n, p, rng.choice([1.0, 1.0, 2.0, None]), rng.choice(["a", "a", "A"])) for n in (0, 1, 2, 30, 31) for p in range(30) if rng.random() < 0.8]
    copies = spark.createDataFrame(rows, COPIES)
    history = catalogue.ProductHistory(spark, str(tmp_path))
    assert history.read() is None
    for n in (0, 1, 2, 30, 31, 31, 1):
        history.add(copies.filter(copies.copied_on == night(n)))
    whole = sorted(map(str, catalogue.product_versions(copies).select(*catalogue.HISTORY_COLUMNS).collect()))
    assert sorted(map(str, history.read().collect())) == whole and history.table.current().number == 5


@pytest.fixture
def shop(spark, tmp_path):
    """Writes tables with one line per order: (order, month, day, buyer, shop, product, amount)."""
    def write(rows, **more):
        at = [dt.datetime(2020, m, d, 23, 59) for _, m, d, *_ in rows]
        frames = {"sale_orders": spark.createDataFrame([(r[0], "n", t, "new", r[3], r[4], "m", None) for r, t in zip(rows, at)], ORDERS),
                  "order_lines": spark.createDataFrame([(r[0], 1, r[5], 1.0, r[6], 0.0, r[6], 0.2, t) for r, t in zip(rows, at)], LINES), **more}
        for name, df in frames.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


def test_sales_keep_the_product_of_their_day(spark, shop):
    copies = [(dt.date(2020, 9, 1), 1, "s", "old", "c", 1.0, True), (dt.date(2020, 9, 2), 1, "s", "older name", "c", None, True), copy(4, 1, 3.0), copy(4, 2), copy(90, 1, 9.0)]
    folder = shop([(1, 10, 1, 7, 1, 1, 5.0), (2, 10, 4, 7, 1, 1, 5.0), (3, 10, 5, 7, 1, 1, 5.0), (4, 11, 30, 7, 1, 1, 5.0), (5, 10, 4, 7, 1, 2, 5.0), (6, 10, 9, 7, 1, None, 5.0)],
                  product_copies=spark.createDataFrame(copies + copies[:3], COPIES))
    found = {r.order_id: (r.copied_on, r.product_name, r.list_price) for r in catalogue.sales_as_sold(spark, folder).collect()}
    september = (dt.date(2020, 9, 2), "older name", None)
    assert found == {1: september, 2: september, 3: (night(4), "nail", 3.0), 4: (night(4), "nail", 3.0), 5: (None,) * 3, 6: (None,) * 3}


def test_a_shop_that_stops_shows_its_fall_once(spark, shop):
    folder = shop([(1, 1, 5, 7, 1, 1, 50.0), (2, 2, 5, 7, 1, 1, 75.0), (3, 4, 5, 7, 2, 1, 5.0)],
                  shops=spark.createDataFrame([(1, "one"), (3, "new")], "shop_id int, shop_name string"))
    found = sorted((r.shop_id, r.month.month, r.revenue, r.prev_revenue, r.change_pct) for r in trends.shop_month_over_month(spark, folder).collect())
    assert found[:4] == [(1, 1, 50.0, None, None), (1, 2, 75.0, 50.0, 50.0), (1, 3, 0.0, 75.0, -100.0), (1, 4, 0.0, 0.0, None)]
    assert [r[2] for r in found[4:]] == [0.0, 0.0, 0.0, 5.0] + [0.0] * 4


def test_buyers_churn_after_three_empty_months(spark, shop, tmp_path):
    folder = shop([(1, 1, 5, 7, 1, 1, 1.0), (2, 1, 9, 7, 1, 1, 1.0), (3, 4, 30, 7, 1, 1, 1.0), (4, 8, 1, 7, 1, 1, 1.0), (5, 1, 1, 8, 1, 1, 1.0), (6, 9, 1, 8, 1, 1, 1.0), (7, 8, 1, None, 1, 1, 1.0)],
                  buyers=spark.createDataFrame([(7, "retail")], "buyer_id long, segment string"))
    found = {(r.month.month, r.segment): (r.n_buyers, r.n_churned, r.churn_rate) for r in trends.buyer_churn(spark, folder, out_root=f"{tmp_path}/out").collect()}
    assert found == {(1, "retail"): (1, 0, 0.0), (4, "retail"): (1, 1, 1.0), (8, "retail"): (1, 1, 1.0), (1, None): (1, 1, 1.0)}
    gone = spark.read.parquet(f"{tmp_path}/out/buyers/churned=true").collect()
    assert sorted((r.month.month, r.buyer_id) for r in gone) == [(1, 8), (4, 7), (8, 7)]
