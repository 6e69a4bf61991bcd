"""User segmentation by sending and receiving behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions.money import sum_where
from txmetrics.plans.metrics.lifetime import summarise_lifetime
from txmetrics.schemas import RECEIVED, SENT
from txmetrics.sources.scratch import materialize
from txmetrics.sources.tables import load

_FEATURE_COLUMNS = {
    "count": "lifetime_tx_count",
    "amount": "lifetime_total_amount",
    "counterparties": "lifetime_distinct_counterparties",
}


def segment_users(legs: DataFrame, num_segments: int = 5, seed: int = 1) -> DataFrame:
    """Return each non-null user's `segment` and sent and received count, amount and counterparties.

    Segments come from k-means on the six features, log-transformed and standardised. Without the
    log transform, the few largest businesses would each form their own cluster.
    """
    feature_exprs = {
        f"{direction}_{name}": sum_where(F.col("direction") == direction, metric)
        for direction in (SENT, RECEIVED)
        for name, metric in _FEATURE_COLUMNS.items()
    }
    users = (
        summarise_lifetime(legs.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(*[expr.alias(name) for name, expr in feature_exprs.items()])
    )
    users = materialize(users, "users")
    single_segment = users.withColumn("segment", F.lit(0))
    if users.isEmpty():
        return single_segment

    # Use single precision so that scaling does not amplify rounding noise in a constant feature.
    log_features = F.array(*[F.log1p(name).cast("float") for name in feature_exprs])
    user_vectors = users.withColumn("point", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        user_vectors
    )
    if scaler.std.numNonzeros() == 0:
        return single_segment
    scaled = scaler.transform(user_vectors)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        scaled
    )
    return model.transform(scaled).select(*users.columns, "segment")


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the activity log's users into five segments for peer comparison."""
    return segment_users(load(spark, data_dir, "activity_log"))
