"""Learned reports read the large tables once and train on what they keep of them.
Orders, hosts, commands and console lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from nightjar.plans import models

AT = dt.datetime(2020, 10, 5, 12, 0)


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_buyer_features_keep_one_row_per_buyer(spark, tmp_path):
    day = dt.timedelta(days=1)
    folder = _write(
        spark, tmp_path,
        sale_orders=([(1, "a", 7, 1, "m", AT, "new", None), (2, "b", 7, 1, "m", AT + day, "new", None), (3, "c", 8, 1, "m", AT + 3 * day, "new", None)],
                     "order_id bigint, order_no string, buyer_id bigint, shop_id int, manager_code string, order_ts timestamp_ntz, status string, deleted_at timestamp_ntz"),
        order_lines=([(1, 1, 10, 1.0, 5.0, 0.0, 5.0, 20, AT), (1, 2, 11, 1.0, 3.0, 0.0, 3.0, 20, AT), (2, 1, 10, 1.0, 4.0, 0.0, 4.0, 20, AT),
                      (3, 1, 99, 1.0, 6.0, 0.0, 6.0, 20, AT)],
                     "order_id bigint, line_no int, product_id bigint, qty double, price double, discount_pct double, amount double, vat_rate int, loaded_at timestamp_ntz"),
        products=([(10, "tea"), (11, "mugs")], "product_id bigint, category string"),
        buyers=([(7, "retail"), (8, None)], "buyer_id bigint, segment string"))
    found = models.buyer_features(spark, folder)
    assert {(r.buyer_id, r.recency_days, r.frequency, r.monetary, r.n_categories, r.segment) for r in found.collect()} == {
        (7, 2, 2, 12.0, 2, "retail"), (8, 0, 1, 6.0, 0, "unknown")}
    assert not [f for f in found.inputFiles() if "order_lines" in f]


def test_run_failure_risk_parses_the_console_once(spark, tmp_path):
    def run(host, day, command, *lines):
        log = f"/var/log/bi/{host}/load/202010{day:02d}_000100.log"
        return [(log, i, line) for i, line in enumerate((f"[etl@{host} ~]$ {command}", *lines), 1)]

    console = [row for day in range(1, 9) for row in run("one", day, "/opt/load.sh", "✔ .to_csv") + run("two", day, "/opt/load.sh", "ValueError: no rows")]
    folder = _write(spark, tmp_path, job_console=(console, "log_file string, line_no int, line string"),
                    schedule_lines=([("one", 1, "1 0 * * * /opt/load.sh"), ("two", 1, "1 0 * * * /opt/load.sh")], "host string, line_no int, line string"))
    risk = models.run_failure_risk(spark, folder)
    rows = risk.collect()
    assert len(rows) == 14 and {(r.host, r.n_past_runs, r.past_failure_rate) for r in rows} == {("one", 8, 0.0), ("two", 8, 1.0)}
    assert max(r.p_fail for r in rows if r.host == "one") < min(r.p_fail for r in rows if r.host == "two")
    assert not [f for f in risk.inputFiles() if "job_console" in f]
