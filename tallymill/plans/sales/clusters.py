"""Customer segmentation by k-means clustering of purchase behaviour rather than by fixed thresholds."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_distinct,
    datediff,
    greatest,
    isnotnull,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from tallymill.functions.dates import as_of_date
from tallymill.plans.sales.trends import filter_dated_lines
from tallymill.sources.scratch import materialize


def compute_rfm_features(fact: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return each customer's days since last order, distinct order count and total sales."""
    return (
        filter_dated_lines(fact)
        .filter(isnotnull("customer_key"))
        .groupBy("customer_key")
        .agg(
            datediff(as_of_date(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_number").alias("orders"),
            zeroifnull(F.sum("sales_amount")).alias("total_sales"),
        )
    )


def cluster_customers(
    fact: DataFrame, as_of: date | None = None, k: int = 4, num_runs: int = 2
) -> DataFrame:
    """Return each customer's RFM features with a k-means ``cluster_id``.

    Orders and sales are log-transformed so that a few very large accounts do not form their own clusters,
    and all three features are scaled to unit variance. The lowest-cost model from ``num_runs`` fits is used.
    """
    customers = materialize(compute_rfm_features(fact, as_of))
    features = [
        F.col("recency_days"),
        log1p("orders"),
        log1p(greatest("total_sales", lit(0))),
    ]
    stddevs = customers.agg(
        *(when(F.max(col) > F.min(col), stddev_pop(col)) for col in features)
    ).first()
    scaled_features = [col / stddev for col, stddev in zip(features, stddevs) if stddev]
    if not scaled_features:
        return customers.withColumn("cluster_id", lit(0))

    training = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    kmeans = KMeans(k=k, tol=0.01, maxIter=100, predictionCol="cluster_id")
    models = [kmeans.setSeed(seed).fit(training) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(training).drop("features")
