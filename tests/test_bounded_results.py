"""Queries whose result is not a single exact answer: approximate and sampled
reports, learned scores, entity groups, parsed XML and publishing.  Each is
checked against a brute-force computation in pandas over the same tables, an
exact round trip or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import xml.etree.ElementTree as ET

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from nightjar.plans import approx, jobs, models
from nightjar.sinks.publish import PublishError, publish, read_published


def _pd(folder, name, columns=None):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"), columns=columns)


def _sales_rows(folder):
    """Sales rows by brute force: latest load per line, live orders with a time."""
    lines = _pd(folder, "order_lines")
    orders = _pd(folder, "sale_orders")
    lines = lines.sort_values("loaded_at", ascending=False, na_position="last", kind="stable")
    current = lines.drop_duplicates(["order_id", "line_no"], keep="first")
    live = orders[orders["deleted_at"].isna() & orders["order_ts"].notna()]
    rows = current.merge(live[["order_id", "order_ts"]], on="order_id")
    rows["month"] = rows["order_ts"].dt.to_period("M").dt.start_time.dt.date
    return rows


def _auc(labels, scores):
    """Area under the ROC curve from average ranks (ties share a rank)."""
    ranks = pd.Series(scores).rank(method="average").to_numpy()
    labels = np.asarray(labels, dtype=bool)
    pos, neg = labels.sum(), (~labels).sum()
    return (ranks[labels].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_distinct_buyers_within_five_percent(spark, sf_mid):
    orders = _pd(sf_mid, "sale_orders")
    live = orders[orders["deleted_at"].isna() & orders["order_ts"].notna() & orders["buyer_id"].notna()]
    exact = live.groupby(live["order_ts"].dt.to_period("M").dt.start_time.dt.date)["buyer_id"].nunique()
    got = {r["month"]: r["n_buyers"] for r in approx.approx_distinct_buyers_per_month(spark, sf_mid).collect()}
    assert set(got) == set(exact.index)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_order_value_quantiles_rank_bound(spark, sf_mid):
    rows = _sales_rows(sf_mid)
    values = rows.groupby(["month", "order_id"])["amount"].sum(min_count=0).fillna(0.0)
    got = {r["month"]: r for r in approx.approx_order_value_quantiles(spark, sf_mid).collect()}
    months = values.index.get_level_values(0).unique()
    assert set(got) == set(months)
    for month in months:
        v = np.sort(values.loc[month].to_numpy())
        n = len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            x = got[month][col]
            lo = np.searchsorted(v, x - 1e-9, "left") + 1      # smallest 1-based rank of x
            hi = np.searchsorted(v, x + 1e-9, "right")         # largest
            assert hi >= lo, (month, col, x)                   # x is an order value
            target = q * n
            nearest = min(max(target, lo), hi)
            assert abs(nearest - target) <= 0.01 * n + 1, (month, col, x, lo, hi, target)


def test_top_products_heavy_hitters(spark, sf_mid):
    lines = _pd(sf_mid, "order_lines", ["product_id"])
    share = lines["product_id"].value_counts(dropna=True) / len(lines)
    got = {r["product_id"]: r["share"] for r in approx.approx_top_products(spark, sf_mid).collect()}
    for pid, s in share.items():
        if s >= 0.015:
            assert pid in got, pid
        if s < 0.005:
            assert pid not in got, pid
    for pid, s in got.items():
        assert abs(s - share[pid]) <= 0.005


def test_sample_is_stratified_unique_and_repeatable(spark, sf_mid):
    rows = _sales_rows(sf_mid)
    sample = approx.sample_sales_rows(spark, sf_mid)
    got = sample.toPandas()
    assert not got.duplicated(["order_id", "line_no"]).any()
    keyed = rows.set_index(["order_id", "line_no"])
    for r in got.itertuples(index=False):
        src = keyed.loc[(r.order_id, r.line_no)]
        for col in ("product_id", "qty", "price", "discount_pct", "amount"):
            a, b = getattr(r, col), src[col]
            assert (pd.isna(a) and pd.isna(b)) or a == b, (r, col)
    got["month"] = pd.to_datetime(got["order_date"]).dt.to_period("M").dt.start_time.dt.date
    per_month = got.groupby("month").size()
    for month, n in rows.groupby("month").size().items():
        k = per_month.get(month, 0)
        mean = 0.01 * n
        assert mean - 3 * math.sqrt(mean) - 1 <= k <= mean + 3 * math.sqrt(mean) + 1, (month, k, n)
    again = approx.sample_sales_rows(spark, sf_mid).select("order_id", "line_no").collect()
    assert sorted(again) == sorted(sample.select("order_id", "line_no").collect())


def _norm_name(name):
    if name is None:
        return None
    s = name.lower()
    for ch in '«»"':
        s = s.replace(ch, "")
    s = " ".join(s.split())
    return s or None


def _parse_delivery(doc):
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return (None,) * 5
    city = root.findtext("city")
    slot = root.find("slot")
    floor = root.findtext("floor")
    try:
        floor = int(floor) if floor is not None else None
    except ValueError:
        floor = None
    lift = {"да": True, "нет": False}.get(root.findtext("lift"))
    return (city, slot.get("from") if slot is not None else None,
            slot.get("to") if slot is not None else None, floor, lift)


def test_publish_round_trip_and_failed_upload(spark, sf_small, tmp_path):
    published = jobs.publish_run(spark, sf_small)
    rows = _sales_rows(sf_small)
    window = rows[(rows["order_ts"] >= "2020-10-01") & (rows["order_ts"] < "2020-11-01")]
    assert published.count() == len(window)
    assert {(r[0], r[1]) for r in published.select("order_id", "line_no").collect()} == \
        set(zip(window["order_id"], window["line_no"]))

    root = str(tmp_path / "pub")
    first = spark.createDataFrame([(1,), (2,)], "x int")

    def write_first(path):
        first.write.parquet(path)
        return 2

    publish(spark, root, "run1", write_first)

    def write_second(path):
        spark.createDataFrame([(3,)], "x int").write.parquet(path)
        return 1

    def failing_upload(path):
        raise OSError("423 Locked")

    with pytest.raises(PublishError):
        publish(spark, root, "run2", write_second, failing_upload)
    assert sorted(r[0] for r in read_published(spark, root).collect()) == [1, 2]


def test_pickup_classifier_held_out_auc(spark, sf_mid):
    scores = models.pickup_tag_classifier(spark, sf_mid).toPandas()
    orders = _pd(sf_mid, "sale_orders", ["order_id", "order_ts", "deleted_at"])
    live = orders[orders["deleted_at"].isna() & orders["order_ts"].notna()]
    later = live[live["order_ts"] >= "2020-07-01"]
    assert set(scores["order_id"]) == set(later["order_id"])
    assert scores["score"].between(0, 1).all()
    tags = _pd(sf_mid, "order_tags", ["order_id", "tag"])
    norm = tags["tag"].str.strip().str.lower()
    pickup = set(tags.loc[norm == "самовывоз", "order_id"])
    labels = scores["order_id"].isin(pickup)
    assert _auc(labels, scores["score"]) >= 0.65


def test_revenue_forecast_beats_bound_of_last_month(spark, sf_mid):
    rows = _sales_rows(sf_mid)
    orders = _pd(sf_mid, "sale_orders", ["order_id", "shop_id"])
    rows = rows.merge(orders, on="order_id")
    rows = rows[rows["shop_id"].notna()]
    monthly = rows.groupby(["shop_id", "month"])["amount"].sum(min_count=0).fillna(0.0)
    import datetime as dt
    history = monthly[monthly.index.get_level_values(1) < dt.date(2020, 11, 1)]
    counts = history.groupby(level=0).size()
    shops = set(counts[counts >= 6].index)
    got = {r["shop_id"]: r["forecast"] for r in models.monthly_revenue_forecast(spark, sf_mid).collect()}
    assert set(got) == shops

    def actual(shop, month):
        return float(monthly.get((shop, month), 0.0))

    err = np.mean([abs(got[s] - actual(s, dt.date(2020, 11, 1))) for s in shops])
    naive = np.mean([abs(actual(s, dt.date(2020, 10, 1)) - actual(s, dt.date(2020, 11, 1))) for s in shops])
    assert err <= 1.5 * naive


def test_buyer_clusters_one_row_per_buyer(spark, sf_small):
    clusters = models.buyer_clusters(spark, sf_small).toPandas()
    assert not clusters.duplicated("buyer_id").any()
    assert clusters["cluster"].notna().all()
    assert clusters["cluster"].nunique() >= 2


def test_run_failure_risk_is_a_probability(spark, sf_small):
    risk = models.run_failure_risk(spark, sf_small).toPandas()
    assert len(risk) > 0
    score = [c for c in risk.columns if c not in ("host", "line_no", "command", "fire_ts")]
    assert score
    for c in score:
        if pd.api.types.is_float_dtype(risk[c]):
            assert risk[c].dropna().between(0, 1).all(), c


def test_abc_classes_on_small_month(spark, sf_small, tmp_path):
    from nightjar.plans import reports

    # made-up orders and line loads for one month
    orders_schema = spark.read.parquet(os.path.join(sf_small, "sale_orders.parquet")).schema
    lines_schema = spark.read.parquet(os.path.join(sf_small, "order_lines.parquet")).schema
    ts = dt.datetime(2020, 10, 5, 12, 0)
    later = dt.datetime(2020, 10, 6, 9, 0)

    def order(order_id, deleted_at=None):
        row = dict.fromkeys(orders_schema.fieldNames())
        row.update(order_id=order_id, order_no=str(order_id), manager_code="m1", order_ts=ts,
                   status="new", currency="RUB", updated_at=ts, deleted_at=deleted_at)
        return row

    def line(order_id, line_no, product_id, amount, loaded_at=ts):
        row = dict.fromkeys(lines_schema.fieldNames())
        row.update(order_id=order_id, line_no=line_no, product_id=product_id, qty=1.0, price=amount,
                   discount_pct=0.0, amount=amount, vat_rate=20, loaded_at=loaded_at)
        return row

    orders = [order(1), order(2), order(3, deleted_at=later)]
    lines = [
        line(1, 1, 10, 50.0), line(1, 2, 11, 30.0),
        line(1, 3, 12, 4.0), line(1, 3, 12, 5.0, later),      # corrected load: 5 counts
        line(2, 1, 12, 5.0), line(2, 1, 12, 5.0),              # repeated load counts once
        line(2, 2, 13, 10.0), line(2, 3, 14, -5.0),            # product 14 only returned
        line(2, 4, None, 7.0), line(3, 1, 15, 99.0),           # no product; deleted order
    ]
    folder = tmp_path / "tables"
    spark.createDataFrame(orders, orders_schema).write.parquet(str(folder / "sale_orders.parquet"))
    spark.createDataFrame(lines, lines_schema).write.parquet(str(folder / "order_lines.parquet"))

    got = sorted((r.product_id, r.rank, r.revenue, round(r.cum_share, 9), r.abc_class)
                 for r in reports.product_abc_classes(spark, str(folder)).collect())
    assert got == [(10, 1, 50.0, 0.5, "A"), (11, 2, 30.0, 0.8, "A"),
                   (12, 3, 10.0, 0.9, "B"), (13, 4, 10.0, 1.0, "B")]
