"""Customer segmentation with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_marts.functions.money import money_sum_or_zero
from commerce_marts.operators.retention import select_customer_orders
from commerce_marts.session import cached, materialize

FEATURES = ("recency_days", "log_orders", "log_revenue")
CUSTOMERS_PER_TASK = 10_000
MAX_TASKS = 20_000
SEED = 7


def customer_behavior(orders: DataFrame, year: int) -> DataFrame:
    """Compute RFM features per customer for ``year``: recency at year end, log orders, log spend."""
    last_order_date = F.max(F.col("order_date").cast("date"))
    spend = F.greatest(money_sum_or_zero("order_total"), F.lit(0.0))
    return (
        select_customer_orders(orders)
        .filter(F.col("order_year").cast("int") == year)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(date(year + 1, 1, 1)), last_order_date).alias(
                "recency_days"
            ),
            F.log(F.count("*")).alias("log_orders"),
            F.log1p(spend).alias("log_revenue"),
        )
    )


def cluster_customers(behavior: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add each customer's k-means ``cluster``, fitted on features scaled to unit variance."""
    behavior = materialize(behavior, "customer-behavior")
    num_customers, *stddevs = behavior.agg(
        F.count("*"), *map(F.stddev_pop, FEATURES)
    ).first()
    if not any(stddevs):
        return behavior.withColumn("cluster", F.lit(0))
    scaled = (F.col(name) / (stddev or 1.0) for name, stddev in zip(FEATURES, stddevs))
    vectorized = behavior.withColumn("features", array_to_vector(F.array(*scaled)))
    # Seeded sampling depends on partitioning and row order, so derive both from the data alone.
    num_partitions = min(math.ceil(num_customers / CUSTOMERS_PER_TASK), MAX_TASKS)
    partitioned = vectorized.repartition(
        num_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    k_means = KMeans(k=num_clusters, seed=SEED, maxIter=50, tol=0.01, solver="row")
    with cached(partitioned.select("features")) as training_data:
        model = k_means.fit(training_data).setPredictionCol("cluster")
    return model.transform(vectorized).drop("features")
