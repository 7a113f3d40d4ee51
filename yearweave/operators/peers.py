"""Find similar countries by emissions trajectory or fuel mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_positive, present
from yearweave.operators.groups import filter_leaf_rows
from yearweave.operators.layout import latest_year
from yearweave.operators.nearest import find_nearest_neighbours
from yearweave.operators.trends import co2_per_capita
from yearweave.schema import FUEL_COLUMNS, KEY_COLUMNS

# k-means can converge to a poor local optimum, so it is restarted until at most this fraction of
# the variance is unexplained. If no attempt qualifies, the lowest-cost one is used.
_GOOD_FIT_THRESHOLD = 0.3
_MAX_ATTEMPTS = 6


def find_similar_countries(
    panel: DataFrame, entities: DataFrame, n_years: int = 10, n_peers: int = 5
) -> DataFrame:
    """Find each country's nearest neighbours by log per-capita CO2 over the last `n_years`."""
    recent = filter_leaf_rows(panel, entities).filter(
        (F.col("year") > latest_year(panel) - n_years) & is_positive(co2_per_capita())
    )
    yearly_levels = F.collect_list(
        F.struct("year", F.log(co2_per_capita()).alias("level"))
    )
    trajectories = (
        recent.groupBy(F.col("country").alias("name"))
        .agg(F.sort_array(yearly_levels)["level"].alias("vector"))
        .filter(F.size("vector") == n_years)
    )
    return find_nearest_neighbours(trajectories, n_peers).withColumnRenamed(
        "name", "country"
    )


def compute_fuel_shares(panel: DataFrame) -> DataFrame:
    """Compute the `shares` of the six fuels, treating missing values as zero.

    Rows with a negative fuel value or without a positive total are dropped.
    """
    fuels = [F.zeroifnull(present(name)) for name in FUEL_COLUMNS]
    total = sum(fuels)
    return panel.filter((F.least(*fuels) >= 0) & is_positive(total)).select(
        *KEY_COLUMNS, F.array(*(fuel / total for fuel in fuels)).alias("shares")
    )


def cluster_fuel_mix(panel: DataFrame, n_clusters: int = 5) -> DataFrame:
    """Return each row's fuel `shares` and k-means `cluster`, numbered by ascending coal share."""
    fuel_shares = compute_fuel_shares(panel)

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col("shares")[axis] - value) ** 2 for axis, value in enumerate(centroid)
        )

    distances = F.array(*map(squared_distance, _fit_centroids(fuel_shares, n_clusters)))
    nearest_index = F.array_position(distances, F.array_min(distances)) - 1
    return fuel_shares.withColumn("cluster", nearest_index.cast("int"))


def _fit_centroids(fuel_shares: DataFrame, n_clusters: int) -> list[list[float]]:
    variance = sum(
        F.var_pop(F.col("shares")[axis]) for axis in range(len(FUEL_COLUMNS))
    )
    total_sum_squares, n_distinct = fuel_shares.agg(
        variance * F.count("*"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("shares"))),
    ).first()
    if not total_sum_squares:
        return [[0.0] * len(FUEL_COLUMNS)]

    features = fuel_shares.select(array_to_vector("shares").alias("features"))
    fits = []
    for attempt in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=n_clusters, seed=attempt, initSteps=2 + attempt, maxIter=100
        ).fit(features)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        fits.append((model.summary.trainingCost, centroids))
        if (
            len(centroids) >= min(n_clusters, n_distinct)
            and fits[-1][0] <= _GOOD_FIT_THRESHOLD * total_sum_squares
        ):
            return centroids
    return min(fits)[1]
