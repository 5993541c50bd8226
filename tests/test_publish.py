"""Publishes that are counted first, and tables with several writers."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest

from nightjar.plans import nightly
from nightjar.sinks import publish as P
from nightjar.sinks.files import create_once, file_names, read_file


def test_a_job_whose_count_is_off_fails_alone(spark, sf_small, tmp_path, monkeypatch):
    out, night = str(tmp_path), dt.date(2020, 10, 31)
    first = nightly.run_night(spark, sf_small, out, night).collect()
    assert {r.status for r in first} == {"published"} and len(first) == 6 and all(r.n_rows for r in first)
    whole = P.write_sheets
    monkeypatch.setattr(P, "write_sheets", lambda df, path, order: whole(df.limit(3) if "orders_with_tags" in path else df, path, order))
    second = nightly.run_night(spark, sf_small, out, dt.date(2020, 11, 30)).collect()
    assert [(r.job, r.n_rows) for r in second if r.status == "failed"] == [("orders_with_tags", None)]
    dates = {job: nightly.read_job_table(spark, out, job, job).agg({"order_date": "max"}).first()[0] for job in ("sales", "orders_with_tags")}
    assert dates["sales"].month == 11 and dates["orders_with_tags"].month == 10
    failed = P.manifest(spark, f"{out}/orders_with_tags").filter("status = 'failed'").collect()
    assert len(failed) == 1 and "3 in the sheets" in failed[0].error


def test_a_file_is_created_once(spark, tmp_path):
    path = f"{tmp_path}/folder/a.json"
    with ThreadPoolExecutor(8) as pool:
        made = list(pool.map(lambda i: create_once(spark, path, f"«{i}»"), range(8)))
    assert made.count(True) == 1 and read_file(spark, path) == f"«{made.index(True)}»"
    assert file_names(spark, f"{tmp_path}/folder") == ["a.json"] and file_names(spark, f"{tmp_path}/none") == []


def test_an_empty_extract_is_published(spark, sf_small, tmp_path):
    found = nightly.run_night(spark, sf_small, str(tmp_path), dt.date(1999, 1, 1)).collect()
    assert {(r.job, r.status) for r in found if r.n_rows == 0} == {(j, "published") for j in ("sales", "sales_last2month", "orders_with_tags")}


def test_a_job_name_is_checked(spark, sf_small, tmp_path):
    with pytest.raises(KeyError):
        nightly.run_job(spark, sf_small, str(tmp_path), "unknown", dt.date(2020, 10, 31))
