"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.reports.buyers import rfm_metrics

RFM_COLUMNS = ("recency_days", "invoices", "amount")


def segment_customers(
    lines: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM metrics and ``segment``, with segments numbered by ascending spend.

    Runs k-means on the standardized, log-transformed metrics, which prevents a few very large
    accounts from forming their own clusters.
    """
    rfm_df = rfm_metrics(lines)
    log_metrics = [F.log1p(F.greatest(name, F.lit(0))) for name in RFM_COLUMNS]
    moments = [F.array(*map(moment, log_metrics)) for moment in (F.avg, F.stddev_pop)]
    count, means, stddevs = rfm_df.agg(F.count("*"), *moments).first()
    if not count:
        return rfm_df.withColumn("segment", F.lit(0))
    z_scores = [
        (x - mean) / stddev if stddev else F.lit(0.0)
        for x, mean, stddev in zip(log_metrics, means, stddevs)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*z_scores)))
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02, solver="row").fit(
        features_df
    )
    centroid_spend = [
        center[RFM_COLUMNS.index("amount")] for center in model.clusterCenters()
    ]
    clusters_by_spend = F.lit(
        sorted(range(len(centroid_spend)), key=centroid_spend.__getitem__)
    )
    segment = (F.array_position(clusters_by_spend, F.col("prediction")) - 1).cast("int")
    return model.transform(features_df).select(
        *rfm_df.columns, segment.alias("segment")
    )
