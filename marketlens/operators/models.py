"""Learned models at order grain: delivery time at purchase, and low review scores.

Features are assembled with DataFrame aggregates (one row per order) and the models are
Spark ML gradient-boosted trees, trained and scored in parallel. Orders purchased
before the cutoff train; the later ones are held out for testing, so the test error
measures prediction of future orders.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import haversine_km
from marketlens.operators.revenue import delivered

DEFAULT_CUTOFF = "2018-05-01"
MISSING = -999.0

# Known when the order is placed: time, places, basket, money and the promised date.
PURCHASE_FEATURES = (
    "est_days",
    "n_items",
    "n_sellers",
    "total_price",
    "total_freight",
    "total_weight",
    "distance_km",
    "customer_lat",
    "customer_lng",
    "seller_lat",
    "seller_lng",
    "hour",
    "day_of_week",
    "month",
)


def order_features(fact: DataFrame, customers: DataFrame, sellers: DataFrame,
                   products: DataFrame) -> DataFrame:
    """One row per delivered order with a delivery time: purchase-time features, outcomes.

    Outcome columns (days_to_deliver, delay_days, review_score) are kept for labels and
    evaluation only; they are not in PURCHASE_FEATURES.
    """
    c = customers.select("customer_key", F.col("geo_lat").alias("_clat"), F.col("geo_lng").alias("_clng"))
    s = sellers.select("seller_key", F.col("geo_lat").alias("_slat"), F.col("geo_lng").alias("_slng"))
    p = products.select("product_key", F.col("product_weight_g").alias("_w"))
    f = (
        delivered(fact)
        .where(F.col("days_to_deliver").isNotNull())
        .join(c, "customer_key", "left")
        .join(s, "seller_key", "left")
        .join(p, "product_key", "left")
        .withColumn("_dist", haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng")))
    )
    ts = F.col("order_purchase_timestamp")
    g = f.groupBy("order_id").agg(
        F.first(ts).alias("purchased_at"),
        F.first("days_to_deliver").alias("days_to_deliver"),
        F.first("delay_days").alias("delay_days"),
        F.first("review_score").alias("review_score"),
        F.first(F.datediff(F.to_date("order_estimated_delivery_date"), F.to_date(ts))).alias("est_days"),
        F.count(F.lit(1)).alias("n_items"),
        F.countDistinct("seller_key").alias("n_sellers"),
        F.sum("price").cast("double").alias("total_price"),
        F.sum("freight_value").cast("double").alias("total_freight"),
        F.sum("_w").cast("double").alias("total_weight"),
        F.avg("_dist").alias("distance_km"),
        F.first("_clat").alias("customer_lat"),
        F.first("_clng").alias("customer_lng"),
        F.avg("_slat").alias("seller_lat"),
        F.avg("_slng").alias("seller_lng"),
    )
    return g.select(
        "*",
        F.hour("purchased_at").alias("hour"),
        F.dayofweek("purchased_at").alias("day_of_week"),
        F.month("purchased_at").alias("month"),
    )


def _assembler(cols) -> VectorAssembler:
    return VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="keep")


def _filled(df: DataFrame, cols) -> DataFrame:
    return df.fillna(MISSING, subset=list(cols))


def split_by_time(df: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    before = F.col("purchased_at") < F.lit(cutoff).cast("timestamp_ntz")
    return df.where(before), df.where(~before)


def fit_delivery_model(train: DataFrame, max_iter: int = 40, max_depth: int = 5) -> PipelineModel:
    """Gradient-boosted trees on absolute error, so predictions track the median day."""
    gbt = GBTRegressor(featuresCol="features", labelCol="label", lossType="absolute", maxIter=max_iter,
                       maxDepth=max_depth, stepSize=0.1, seed=7)
    data = _filled(train, PURCHASE_FEATURES).withColumn("label", F.col("days_to_deliver").cast("double"))
    return Pipeline(stages=[_assembler(PURCHASE_FEATURES), gbt]).fit(data)


def predict_delivery(model: PipelineModel, orders: DataFrame) -> DataFrame:
    scored = model.transform(_filled(orders, PURCHASE_FEATURES))
    return scored.select("order_id", F.col("prediction").cast("double").alias("predicted_days"))


def delivery_time_model(features: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                        model_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Train on orders before the cutoff; predict the later ones.

    Returns (predictions: order_id, predicted_days; evaluation: test MAE of the model,
    of the shop's promise and of the mean training delivery time as a constant).
    The fitted model is saved at model_path when given.
    """
    train, test = split_by_time(features, cutoff)
    model = fit_delivery_model(train)
    if model_path:
        model.write().overwrite().save(model_path)
    predictions = predict_delivery(model, test)
    mean_days = train.agg(F.avg("days_to_deliver")).scalar()
    scored = test.select("order_id", "days_to_deliver", "est_days").join(predictions, "order_id")
    actual = F.col("days_to_deliver")
    evaluation = scored.agg(
        F.count(F.lit(1)).alias("test_orders"),
        F.avg(F.abs(F.col("predicted_days") - actual)).alias("mae_model"),
        F.avg(F.abs(F.col("est_days") - actual)).alias("mae_promise"),
        F.avg(F.abs(mean_days - actual)).alias("mae_constant"),
    )
    return predictions, evaluation


# Low review scores ------------------------------------------------------------------

# Known once the order is delivered: how late and how long, plus the basket.
DELIVERY_FEATURES = PURCHASE_FEATURES + ("days_to_deliver", "delay_days")
LOW_SCORE = 2


def low_review_classifier(features: DataFrame, cutoff: str = DEFAULT_CUTOFF,
                          model_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Probability that a delivered order gets a low review (score at most 2).

    Trained on reviewed orders before the cutoff, evaluated on the later ones. Returns
    (predictions: order_id, low_review_probability, predicted_low, actual_low;
    evaluation: test orders, area under ROC, accuracy and the low-score base rate).
    """
    reviewed = features.where(F.col("review_score").isNotNull()).withColumn(
        "label", (F.col("review_score") <= LOW_SCORE).cast("double")
    )
    train, test = split_by_time(reviewed, cutoff)
    gbt = GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4, seed=7)
    model = Pipeline(stages=[_assembler(DELIVERY_FEATURES), gbt]).fit(_filled(train, DELIVERY_FEATURES))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(_filled(test, DELIVERY_FEATURES))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
    predictions = scored.select(
        "order_id",
        vector_to_array("probability")[1].alias("low_review_probability"),
        (F.col("prediction") == 1.0).alias("predicted_low"),
        (F.col("label") == 1.0).alias("actual_low"),
    )
    evaluation = predictions.agg(
        F.count(F.lit(1)).alias("test_orders"),
        F.lit(auc).alias("auc"),
        F.avg((F.col("predicted_low") == F.col("actual_low")).cast("double")).alias("accuracy"),
        F.avg(F.col("actual_low").cast("double")).alias("low_rate"),
    )
    return predictions, evaluation
