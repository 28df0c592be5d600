"""Market segments by price, size and location."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.homes import get_geolocated_home_sales
from homeledger.runtime import checkpoint
from homeledger.sources.tables import Tables, load_table

FEATURE_COLUMNS = ("log_price", "log_area", "latitude", "longitude")

# k-means can converge to a poor local optimum. Retry if the fraction of unexplained variance exceeds this threshold.
MAX_UNEXPLAINED_VARIANCE = 0.36
MAX_ATTEMPTS = 4
CONVERGENCE_TOLERANCE = 0.005


def _mean_and_stddev(col_name: str) -> Column:
    return F.struct(
        F.avg(col_name),
        F.when(F.min(col_name) < F.max(col_name), F.stddev_pop(col_name)).otherwise(0),
    )


def _fit_best_kmeans(
    features_df: DataFrame, segments: int, total_sum_of_squares: float
) -> KMeansModel:
    models = []
    for seed in range(MAX_ATTEMPTS):
        models.append(
            KMeans(k=segments, seed=seed, maxIter=200, tol=CONVERGENCE_TOLERANCE).fit(
                features_df
            )
        )
        if (
            models[-1].summary.trainingCost
            <= MAX_UNEXPLAINED_VARIANCE * total_sum_of_squares
        ):
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def market_segments(
    spark: SparkSession, tables: Tables, segments: int = 8
) -> DataFrame:
    """Cluster geolocated home sales into segments with k-means, numbered by descending size.

    Log price, log area, latitude and longitude are standardized so that they have equal weight.
    """
    sold = load_table(spark, tables, "sold_history")
    moments = {name: _mean_and_stddev(name) for name in FEATURE_COLUMNS}
    sales = checkpoint(
        get_geolocated_home_sales(
            sold, log_price=F.log("closeprice"), log_area=F.log("livingarea")
        ),
        **moments,
    )
    nonconstant_stats = {
        name: sales.measured[name]
        for name in FEATURE_COLUMNS
        if sales.measured[name][1]
    }
    if not nonconstant_stats:
        return sales.frame.selectExpr(
            "listingkey", "1 AS segment", f"{sales.rows}L AS segment_size"
        )

    standardized = F.array(
        *(
            (F.col(name) - mean) / stddev
            for name, (mean, stddev) in nonconstant_stats.items()
        )
    )
    features_df = sales.frame.select(
        "listingkey", array_to_vector(standardized).alias("features")
    )
    assignments = _fit_best_kmeans(
        features_df, segments, sales.rows * len(nonconstant_stats)
    ).transform(features_df)

    clusters = assignments.groupBy("prediction").agg(
        F.count("*").alias("size"), F.min("listingkey").alias("first_key")
    )
    ranked = sorted(
        clusters.collect(), key=lambda cluster: (-cluster.size, cluster.first_key)
    )
    segment = F.array_position(
        F.lit([cluster.prediction for cluster in ranked]), F.col("prediction")
    ).cast("int")
    segment_size = F.element_at(
        F.lit([cluster.size for cluster in ranked]), segment
    ).cast("bigint")
    return assignments.select(
        "listingkey", segment.alias("segment"), segment_size.alias("segment_size")
    )
