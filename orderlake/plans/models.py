"""Models over orders: a cancellation classifier and a regression that
fills missing delivery costs from delivery distance."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.operators.dedup import keep_one_order
from orderlake.plans import duck
from orderlake.plans.relations import distinct_deliveries
from orderlake.sources.files import read_table


def order_features(orders: DataFrame) -> DataFrame:
    """One row per order id with the label and raw features."""
    one = keep_one_order(orders)
    return one.select(
        T.whole_number("order_id").alias("order_id"),
        T.whole_number("store_id").alias("store_id"),
        F.coalesce(T.whole_number("channel_id"), F.lit(0)).alias("channel"),
        F.coalesce(T.whole_int("order_created_hour"), F.hour(T.moment("order_moment_created")), F.lit(0)).alias("hour"),
        F.coalesce(T.double_number("order_amount"), F.lit(0.0)).alias("amount"),
        T.is_canceled("order_status").cast("double").alias("label"),
    ).where(F.col("order_id").isNotNull())


def store_cancel_rates(train: DataFrame, prior_weight: float = 20.0) -> tuple[DataFrame, float]:
    """Smoothed cancellation rate per store, learned on the training rows."""
    base = train.agg(F.avg("label")).first()[0] or 0.0
    rates = train.groupBy("store_id").agg(
        ((F.sum("label") + F.lit(prior_weight * base)) / (F.count(F.lit(1)) + F.lit(prior_weight))).alias("store_rate")
    )
    return rates, base


def cancellation_model(
    spark: SparkSession, data_dir: str, seed: int = 5, holdout: float = 0.25, model_dir: str | None = None
) -> DataFrame:
    """Train a logistic model predicting cancellation from store, channel,
    hour and amount; report its quality on held-out orders.

    Stores enter through a smoothed cancellation rate learned on the
    training split (a store id per column would not scale), channels and
    hours one-hot.  Returns one row: training and held-out order counts,
    held-out area under the ROC curve, accuracy and the base rate.  With
    `model_dir`, the fitted pipeline is saved there for later scoring (its
    store rates are needed alongside; `store_cancel_rates` rebuilds them).
    """
    # Features are one row per order; kept while the model trains on them.
    rows = order_features(read_table(spark, data_dir, "raw_orders")).persist()
    train, test = rows.randomSplit([1.0 - holdout, holdout], seed=seed)
    rates, base = store_cancel_rates(train)

    # A store listed again with other details counts once.
    segments = (
        read_table(spark, data_dir, "raw_stores")
        .select(T.whole_number("store_id").alias("store_id"), F.upper(F.trim("store_segment")).alias("segment"))
        .groupBy("store_id")
        .agg(F.max("segment").alias("segment"))
    )

    def with_rate(df: DataFrame) -> DataFrame:
        known = df.join(rates, "store_id", "left").join(segments, "store_id", "left")
        return known.withColumn("store_rate", F.coalesce("store_rate", F.lit(base)))

    # Ids are indexed by frequency, so any channel id may occur.
    stages = [
        StringIndexer(
            inputCols=["channel", "segment"], outputCols=["channel_nr", "segment_nr"], handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCols=["channel_nr", "segment_nr", "hour"],
            outputCols=["channel_vec", "segment_vec", "hour_vec"],
            handleInvalid="keep",
        ),
        VectorAssembler(inputCols=["store_rate", "amount"], outputCol="dense"),
        StandardScaler(inputCol="dense", outputCol="dense_scaled"),
        VectorAssembler(inputCols=["dense_scaled", "channel_vec", "segment_vec", "hour_vec"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01),
    ]
    # Every stage that is fitted reads the joined rows again.
    joined = with_rate(train).persist()
    try:
        model = Pipeline(stages=stages).fit(joined)
        if model_dir:
            model.write().overwrite().save(model_dir)
        scored = model.transform(with_rate(test)).persist()
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
        stats = scored.agg(
            F.count(F.lit(1)).alias("test_orders"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg("label").alias("test_cancel_rate"),
        ).first()
        train_orders = train.count()
        scored.unpersist()
    finally:
        joined.unpersist()
        rows.unpersist()
    return spark.range(1).select(
        F.lit(train_orders).cast("bigint").alias("train_orders"),
        F.lit(stats["test_orders"]).cast("bigint").alias("test_orders"),
        F.lit(float(auc)).alias("auc"),
        F.lit(stats["accuracy"]).cast("double").alias("accuracy"),
        F.lit(stats["test_cancel_rate"]).cast("double").alias("test_cancel_rate"),
    )


def order_distances(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """One row per whole-number order id (cancellation wins) with its cost
    and the summed distance of its distinct deliveries in km."""
    one = keep_one_order(orders).select(
        T.whole_number("order_id").alias("order_id"), T.decimal_number("order_delivery_cost").cast("double").alias("cost")
    ).where(F.col("order_id").isNotNull())
    dist = distinct_deliveries(deliveries).groupBy(F.col("delivery_order_id").alias("order_id")).agg(
        (F.sum("delivery_distance_meters") / F.lit(1000.0)).alias("distance_km")
    )
    return one.join(dist, "order_id").where(F.col("distance_km").isNotNull())


def fitted_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares y = start + slope*x, as one struct in one row.

    Uses Spark's covariance and variance aggregates, which merge partial
    results stably instead of summing raw squares.  Without two different x
    the line is flat; without any pair its start is NULL.
    """
    spread = F.var_samp(x)
    slope = F.when(spread > 0, F.covar_samp(x, y) / spread).otherwise(F.lit(0.0))
    line = F.struct((F.avg(y) - slope * F.avg(x)).alias("start"), slope.alias("slope"))
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(line.alias("line"))


def delivery_cost_regression_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delivery cost for orders missing one, from a line fitted on
    delivery distance over orders that have a cost.

    The line is a subquery of the same plan, so both parts share the shuffled
    orders and deliveries.
    """
    rows = order_distances(read_table(spark, data_dir, "raw_orders"), read_table(spark, data_dir, "deliveries"))
    line = fitted_line(rows, "distance_km", "cost").scalar()
    predicted = line["start"] + line["slope"] * F.col("distance_km")
    return rows.where(F.col("cost").isNull()).select("order_id", "distance_km", predicted.alias("predicted_cost"))


DELIVERY_COST_REGRESSION_IMPUTE_SQL = f"""
WITH o AS (SELECT {duck.whole('order_id')} AS order_id, CAST({duck.num('order_delivery_cost')} AS DOUBLE) AS cost
           FROM {duck.one_order_per_id()}),
d AS (SELECT delivery_order_id AS order_id, sum(delivery_distance_meters) / 1000.0 AS distance_km
      FROM (SELECT DISTINCT * FROM deliveries) GROUP BY 1),
j AS (SELECT o.order_id, o.cost, d.distance_km FROM o JOIN d ON o.order_id = d.order_id
      WHERE o.order_id IS NOT NULL AND d.distance_km IS NOT NULL),
f AS (SELECT regr_intercept(cost, distance_km) AS a, regr_slope(cost, distance_km) AS b FROM j)
SELECT j.order_id, j.distance_km, f.a + f.b * j.distance_km AS predicted_cost FROM j, f WHERE j.cost IS NULL
"""
