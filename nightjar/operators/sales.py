"""The sales fact: current order lines of live orders, flattened with order,
buyer, shop and product attributes.

Plan shape (checked with ``explain``): the orders are filtered at the scan
(window, live, non-null time), lines and orders are both hash-partitioned on
``order_id`` for the join, and the "latest load per (order_id, line_no)"
step reuses that partitioning (hash on ``order_id`` satisfies a clustering on
``(order_id, line_no)``), so the largest table is shuffled once.  The
reference tables are joined last; Catalyst broadcasts them when their
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and falls back
to a sort-merge join (split by adaptive skew handling) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightjar.functions.dates import in_window
from nightjar.functions.text import norm_code

LINE_COLUMNS = ("order_id", "line_no", "product_id", "qty", "price", "discount_pct",
                "amount", "vat_rate", "loaded_at")

SALES_COLUMNS = ("order_id", "line_no", "order_no", "order_date", "status", "buyer_id",
                 "buyer_name", "shop_id", "shop_name", "product_id", "product_name",
                 "category", "qty", "price", "discount_pct", "amount")


def latest_per_key(df: DataFrame, keys, order_col: str, earliest: bool = False) -> DataFrame:
    """Per key the row with the greatest ``order_col`` (the least when
    ``earliest``); ties must be copies.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated loads are reduced map-side.
    """
    order = F.col(order_col).asc() if earliest else F.col(order_col).desc()
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def current_lines(lines: DataFrame, as_of=None) -> DataFrame:
    """Current state of each order line: the load with the greatest
    ``loaded_at`` per (order_id, line_no), optionally as the source stood at
    ``as_of`` (loads at or before it)."""
    if as_of is not None:
        lines = lines.filter(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    return latest_per_key(lines, ["order_id", "line_no"], "loaded_at")


def live_orders(orders: DataFrame, date_start=None, date_end=None, as_of=None) -> DataFrame:
    """Orders that qualify for the extract: not deleted (or, as of a time,
    not yet deleted then), with an order time, optionally within a window."""
    if as_of is None:
        cond = F.col("deleted_at").isNull()
    else:
        t = F.lit(as_of).cast("timestamp_ntz")
        cond = F.col("deleted_at").isNull() | (F.col("deleted_at") > t)
    cond = cond & F.col("order_ts").isNotNull()
    if date_start is not None or date_end is not None:
        cond = cond & in_window("order_ts", date_start, date_end)
    return orders.filter(cond)


# The most words of 64 bits that go to every task.
MOST_WORDS = 1 << 20


def lines_of(lines: DataFrame, orders: DataFrame, n_orders: int) -> DataFrame:
    """``lines`` without most of those whose order is not in ``orders``, so that a join
    with ``orders`` shuffles little else.  No line of these orders is lost.

    Every order sets one of about eight bits an order, chosen by a hash of its id, and a
    line stays if its order's bit is set.  The bits don't grow beyond ``MOST_WORDS``;
    more orders let more other lines pass.
    """
    at = F.pmod(F.xxhash64("order_id"), F.lit(64 * min(MOST_WORDS, n_orders // 8 + 1)))
    place = {"_word": F.shiftright(at, 6), "_bit": at.bitwiseAND(F.lit(63)).cast("int")}
    words = orders.select(*(c.alias(name) for name, c in place.items())).groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    return (lines.withColumns(place).join(F.broadcast(words), "_word")
            .filter(F.getbit("_bits", F.col("_bit")) == 1).select(*lines.columns))


def sales_lines(orders: DataFrame, lines: DataFrame, date_start=None, date_end=None,
                as_of=None, line_columns=LINE_COLUMNS) -> DataFrame:
    """Current lines of qualifying orders with the order's own columns.

    Lines are joined to the orders first and reduced to the latest load
    afterwards: all loads of a line share its order, so the result equals
    reducing first, and the reduction then runs on the join's partitioning.
    With a window, the span of its order ids is looked up at once, and lines of
    other orders are left out before the join.
    """
    o = (live_orders(orders, date_start, date_end, as_of)
         .select("order_id", "order_no", "order_ts", "status", "buyer_id", "shop_id",
                 "manager_code"))
    ln = lines.select(*line_columns)
    if date_start is not None or date_end is not None:
        # Order ids rise with time, so the window's span of ids lets the scan of the
        # lines skip most of the table.
        low, high, n_orders = o.agg(F.min("order_id"), F.max("order_id"), F.count("*")).first()
        ln = ln.filter(F.lit(False) if low is None else F.col("order_id").between(low, high))
        ln = lines_of(ln, o, n_orders)
    if as_of is not None:
        ln = ln.filter(F.col("loaded_at") <= F.lit(as_of).cast("timestamp_ntz"))
    joined = ln.join(o, "order_id")
    return latest_per_key(joined, ["order_id", "line_no"], "loaded_at")


def with_names(rows: DataFrame, buyers: DataFrame, shops: DataFrame,
               products: DataFrame) -> DataFrame:
    """Attach buyer, shop and product names (null when the id is null or
    unknown).  Reference ids are unique, so left joins keep the row count."""
    b = buyers.select("buyer_id", "buyer_name")
    s = shops.select("shop_id", "shop_name")
    p = products.select("product_id", "product_name", "category")
    return (rows.join(b, "buyer_id", "left")
            .join(s, "shop_id", "left")
            .join(p, "product_id", "left"))


def sales_rows(orders: DataFrame, lines: DataFrame, buyers: DataFrame, shops: DataFrame,
               products: DataFrame, date_start=None, date_end=None, as_of=None) -> DataFrame:
    """The sales extract: one row per current line of a qualifying order.

    ``order_date`` is the date of ``order_ts``; ``status`` is trimmed and
    lower-cased; names come from the reference tables; ``qty``, ``price``,
    ``discount_pct`` and ``amount`` are as stored.
    """
    base = sales_lines(orders, lines, date_start, date_end, as_of)
    named = with_names(base, buyers, shops, products)
    return named.select(
        "order_id", "line_no", "order_no",
        F.to_date("order_ts").alias("order_date"),
        norm_code("status").alias("status"),
        "buyer_id", "buyer_name", "shop_id", "shop_name",
        "product_id", "product_name", "category",
        "qty", "price", "discount_pct", "amount")


def sales_fact(orders: DataFrame, lines: DataFrame, date_start=None, date_end=None) -> DataFrame:
    """Sales rows without names, for reports that aggregate: the order's
    columns plus ``order_date`` and ``month`` and the line's values."""
    base = sales_lines(orders, lines, date_start, date_end)
    return (base.withColumn("order_date", F.to_date("order_ts"))
            .withColumn("month", F.trunc(F.to_date("order_ts"), "MM")))


def revenue(amount_col: str = "amount"):
    """Sum of non-null amounts, 0 when none."""
    return F.coalesce(F.sum(amount_col), F.lit(0.0))
