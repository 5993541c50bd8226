"""Windows of a run, exact sheets and whole documents, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparison import assert_same_rows, duck, rows_of_duck, rows_of_spark
from nightjar.functions.logs import console_text
from nightjar.operators.sales import lines_of
from nightjar.plans import extracts, jobs
from nightjar.plans.jobs import run_window
from nightjar.sinks.sheets import read_sheets, write_sheets


def test_a_run_without_dates_takes_the_month_of_its_date():
    assert run_window(None, None, dt.date(2024, 2, 10)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert run_window("2024-01-05", "2024-01-06") == (dt.date(2024, 1, 5), dt.date(2024, 1, 6))
    for lone in (("2024-01-05", None), (None, "2024-01-05")):
        with pytest.raises(ValueError):
            run_window(*lone)


def test_texts_like_the_null_mark_survive_a_sheet(spark, tmp_path):
    texts = ["\\N", "\\\\N", "\\\\\\N", "N", "", None, "a\\N", "x\ny"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_sheets(df, f"{tmp_path}/sheets", [F.col("id")])
    assert [r.text for r in read_sheets(spark, f"{tmp_path}/sheets", df.schema).orderBy("id").collect()] == texts


def test_the_tags_job_publishes_its_window(spark, sf_small):
    df = jobs.orders_with_tags_job(spark, sf_small)
    rows = rows_of_spark(df)
    assert rows
    assert_same_rows(rows, rows_of_duck(duck(sf_small), extracts.ORDERS_WITH_TAGS_SQL, df.columns))


def test_a_run_restarted_after_midnight_keeps_its_month(spark, sf_small, tmp_path):
    said = []
    rows = jobs.run_sales_extract(spark, sf_small, f"{tmp_path}/out", run_date=dt.date(2020, 10, 31), echo=said.append)
    assert said[0] == "2020-10-01 || 2020-10-31"
    assert rows.count() == extracts.sales_source_extract(spark, sf_small).count() > 0


def test_a_console_line_loses_one_carriage_return(spark):
    df = spark.createDataFrame([("a\r\r",), ("a\r",), ("a\r\n",), ("a",)], "line string")
    assert [r[0] for r in df.select(console_text("line")).collect()] == ["a\r", "a", "a\r\n", "a"]


def test_lines_of_other_orders_are_left_out_before_the_join(spark):
    lines = spark.range(60_000).selectExpr("id div 3 as order_id", "cast(id % 3 as int) as line_no")
    for step in (1, 7, 40_000):
        orders = spark.range(0, 20_000, step).withColumnRenamed("id", "order_id")
        n = orders.count()
        found = lines_of(lines, orders, n)
        assert found.columns == lines.columns and found.distinct().count() == found.count()
        assert found.join(orders, "order_id").count() == 3 * n
        assert found.count() <= 3 * n + 60_000 // 5
