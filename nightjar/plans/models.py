"""Learned reports: pickup classifier, shop revenue forecast, buyer segments
and run failure risk.

Features are built with DataFrame aggregations; training and scoring use
Spark ML (``pyspark.ml``), which fits on the executors and never pulls
the training rows to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightjar.functions.dates import add_months
from nightjar.operators import runlog as R
from nightjar.operators.sales import current_lines, revenue
from nightjar.operators.tags import normalised_tags
from nightjar.plans import audit
from nightjar.plans.reports import DELIVERY_PRODUCT_ID, _fact
from nightjar.sources.tables import Tables, read_table

PICKUP_TAG = "самовывоз"


# --- pickup tag classifier --------------------------------------------------------------

def order_features(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per live order: numeric features from the order and its current lines."""
    cur = current_lines(lines)
    per_order = (cur.groupBy("order_id")
                 .agg(F.count(F.lit(1)).alias("n_lines"),
                      F.max((F.col("product_id") == DELIVERY_PRODUCT_ID).cast("int")).alias("has_delivery_line"),
                      F.max((F.col("qty") < 0).cast("int")).alias("has_return"),
                      F.coalesce(F.sum("amount"), F.lit(0.0)).alias("lines_amount"),
                      F.max(F.col("qty") % 1 != 0).cast("int").alias("has_weighed")))
    live = orders.filter(F.col("deleted_at").isNull() & F.col("order_ts").isNotNull())
    return (live.join(per_order, "order_id", "left")
            .select("order_id", "order_ts",
                    F.coalesce("n_lines", F.lit(0)).cast("double").alias("n_lines"),
                    F.coalesce("has_delivery_line", F.lit(0)).cast("double").alias("has_delivery_line"),
                    F.coalesce("has_return", F.lit(0)).cast("double").alias("has_return"),
                    F.coalesce("has_weighed", F.lit(0)).cast("double").alias("has_weighed"),
                    F.log1p(F.greatest(F.coalesce("lines_amount", F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
                    F.col("delivery_xml").isNotNull().cast("double").alias("has_delivery_doc"),
                    F.col("shop_id").isNull().cast("double").alias("no_shop"),
                    F.col("buyer_id").isNull().cast("double").alias("no_buyer"),
                    (F.col("buyer_id") == 1).cast("double").alias("walk_in"),
                    F.hour("order_ts").cast("double").alias("hour")))


PICKUP_FEATURES = ["n_lines", "has_delivery_line", "has_return", "has_weighed", "log_amount",
                   "has_delivery_doc", "no_shop", "no_buyer", "walk_in", "hour"]


def pickup_tag_classifier(spark: SparkSession, tables_dir: str,
                          split=dt.datetime(2020, 7, 1)) -> DataFrame:
    """Score live orders from ``split`` on by the chance of the pickup tag,
    with a logistic regression trained on earlier orders."""
    t = Tables(spark, tables_dir)
    feats = order_features(t.sale_orders, t.order_lines).fillna(0.0, subset=PICKUP_FEATURES)
    tagged = (normalised_tags(t.order_tags).filter(F.col("tag") == PICKUP_TAG)
              .select("order_id").distinct().withColumn("label", F.lit(1.0)))
    data = feats.join(tagged, "order_id", "left").fillna(0.0, subset=["label"])
    cut = F.lit(split).cast("timestamp_ntz")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=PICKUP_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(data.filter(F.col("order_ts") < cut))
    scored = model.transform(data.filter(F.col("order_ts") >= cut))
    return scored.select("order_id", vector_to_array("probability")[1].alias("score"))


# --- shop revenue forecast ------------------------------------------------------------------

def shop_month_revenue(fact: DataFrame, before) -> DataFrame:
    """Dense monthly revenue per non-null shop from its first month to the
    month before ``before`` (0 for months without sales)."""
    per = (fact.filter(F.col("shop_id").isNotNull() & (F.col("month") < F.lit(before)))
           .groupBy("shop_id", "month").agg(revenue().alias("revenue")))
    last = add_months(before, -1)
    cal = (per.groupBy("shop_id").agg(F.min("month").alias("lo"))
           .select("shop_id", F.explode(F.sequence("lo", F.lit(last), F.expr("interval 1 month"))).alias("month")))
    return (cal.join(per, ["shop_id", "month"], "left")
            .select("shop_id", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue")))


def _lag_features(series: DataFrame) -> DataFrame:
    w = Window.partitionBy("shop_id").orderBy("month")
    out = series
    for k in (1, 2, 3, 12):
        out = out.withColumn(f"lag{k}", F.lag("revenue", k).over(w))
    return out.withColumn("mean3", (F.col("lag1") + F.col("lag2") + F.col("lag3")) / 3)


def monthly_revenue_forecast(spark: SparkSession, tables_dir: str, target=dt.date(2020, 11, 1),
                             min_months: int = 6) -> DataFrame:
    """Next-month revenue per shop from its monthly history.

    A linear model over the last three months' revenue is fitted across all
    shops on every month with three months of history before ``target``;
    shops with sales in at least ``min_months`` months get a forecast for
    ``target``.  The per-shop series has one row per month, so the lag
    windows are small whatever the sales volume.
    """
    fact = _fact(spark, tables_dir)
    series = shop_month_revenue(fact, target)
    active = (fact.filter(F.col("shop_id").isNotNull() & (F.col("month") < F.lit(target)))
              .groupBy("shop_id").agg(F.countDistinct("month").alias("n"))
              .filter(F.col("n") >= min_months).select("shop_id"))
    # one extra row per shop for the target month, whose lags are known
    target_rows = series.select("shop_id").distinct().select(
        "shop_id", F.lit(target).alias("month"), F.lit(None).cast("double").alias("revenue"))
    lagged = _lag_features(series.unionByName(target_rows))
    train = lagged.filter(F.col("lag3").isNotNull() & F.col("revenue").isNotNull())
    assembler = VectorAssembler(inputCols=["lag1", "lag2", "lag3"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="revenue", regParam=0.1, elasticNetParam=0.0)
    model = lr.fit(assembler.transform(train))
    todo = (lagged.filter(F.col("month") == F.lit(target)).join(active, "shop_id", "left_semi")
            .fillna(0.0, subset=["lag1", "lag2", "lag3"]))
    pred = model.transform(assembler.transform(todo))
    # revenue forecasts are never negative
    bounded = F.greatest(F.lit(0.0), F.col("prediction"))
    return pred.select(F.col("shop_id").cast("int"), bounded.alias("forecast"))


# --- buyer clusters -------------------------------------------------------------------------

def buyer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per buyer: recency, frequency, monetary value, order size, delivery
    share, category breadth and segment, from the sales rows.

    The figures are kept in a checkpoint, so what reads them again, as training does,
    finds one row per buyer and not the sales rows.
    """
    t = Tables(spark, tables_dir)
    fact = _fact(spark, tables_dir).filter(F.col("buyer_id").isNotNull())
    bought = (fact.join(t.products.select("product_id", "category"), "product_id").select("buyer_id", "category").distinct()
              .groupBy("buyer_id").agg(F.count("category").cast("int").alias("n_categories")))
    per_order = (fact.groupBy("buyer_id", "order_id")
                 .agg(F.max("order_date").alias("d"), revenue().alias("v"),
                      F.max((F.col("product_id") == DELIVERY_PRODUCT_ID).cast("int")).alias("deliv")))
    feats = (per_order.groupBy("buyer_id")
             .agg(F.count(F.lit(1)).alias("frequency"), F.sum("v").alias("monetary"),
                  F.max("d").alias("last_order"), F.avg("deliv").alias("delivery_share"))
             .join(bought, "buyer_id", "left").checkpoint())
    last_day = feats.agg(F.max("last_order")).first()[0]
    feats = (feats.withColumn("n_categories", F.coalesce("n_categories", F.lit(0)))
             .withColumn("recency_days", F.datediff(F.lit(last_day), "last_order"))
             .withColumn("avg_order_value", F.col("monetary") / F.col("frequency")))
    seg = t.buyers.select("buyer_id", F.coalesce("segment", F.lit("unknown")).alias("segment"))
    return feats.join(seg, "buyer_id", "left").fillna("unknown", subset=["segment"])


def buyer_clusters(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Behavioural buyer segments by k-means on scaled purchase features."""
    feats = buyer_features(spark, tables_dir)
    numeric = (feats.withColumn("log_monetary", F.log1p(F.greatest("monetary", F.lit(0.0))))
               .withColumn("log_frequency", F.log1p("frequency"))
               .withColumn("log_aov", F.log1p(F.greatest("avg_order_value", F.lit(0.0))))
               .withColumn("recency", F.col("recency_days").cast("double")))
    cols = ["log_monetary", "log_frequency", "log_aov", "recency", "delivery_share", "n_categories"]
    numeric = numeric.withColumn("n_categories", F.col("n_categories").cast("double")).fillna(0.0, subset=cols)
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(numeric)
    return model.transform(numeric).select(
        "buyer_id", F.col("cluster").cast("int"), "segment", "recency_days", "frequency", "monetary",
        "avg_order_value", "delivery_share", "n_categories")


# --- run failure risk -----------------------------------------------------------------------

def run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past runs with host, command, start hour and weekday, and whether they failed."""
    typed = R.typed_lines(read_table(spark, tables_dir, "job_console"))
    files = R.console_files(typed).select("log_file", "host", "started_at")
    return (R.run_outcomes(typed).filter(F.col("command").isNotNull()).join(files, "log_file")
            .select("host", "command", F.hour("started_at").alias("hour"),
                    (F.dayofweek("started_at") - 1).alias("day_of_week"),
                    (F.col("status") != "ok").cast("double").alias("failed")))


def run_failure_risk(spark: SparkSession, tables_dir: str, horizon_from=dt.date(2020, 12, 1),
                     horizon_to=dt.date(2020, 12, 7)) -> DataFrame:
    """Chance that each scheduled fire in the horizon fails, from a logistic
    regression on the host, command, hour and weekday of past runs.  Only
    commands with past runs are scored.

    The history is read by every step of the training and again for the past rates, so
    the console lines are parsed once, into a checkpoint.
    """
    history = run_history(spark, tables_dir).checkpoint()
    stages = [
        StringIndexer(inputCols=["host", "command"], outputCols=["host_i", "command_i"], handleInvalid="keep"),
        OneHotEncoder(inputCols=["host_i", "command_i", "hour", "day_of_week"],
                      outputCols=["host_v", "command_v", "hour_v", "dow_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["host_v", "command_v", "hour_v", "dow_v"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="failed", maxIter=50, regParam=0.05),
    ]
    model = Pipeline(stages=stages).fit(history)
    known = history.select("host", "command").distinct()
    fires = (audit.schedule_expand(spark, tables_dir, horizon_from, horizon_to)
             .join(known, ["host", "command"], "left_semi")
             .withColumn("hour", F.hour("fire_ts"))
             .withColumn("day_of_week", F.dayofweek("fire_ts") - 1))
    past = history.groupBy("host", "command").agg(F.count(F.lit(1)).alias("n_past_runs"),
                                                  F.avg("failed").alias("past_failure_rate"))
    return (model.transform(fires).join(past, ["host", "command"], "left")
            .select("host", "line_no", "command", "fire_ts",
                    vector_to_array("probability")[1].alias("p_fail"), "n_past_runs", "past_failure_rate"))
