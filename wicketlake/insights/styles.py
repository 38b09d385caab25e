"""Cluster players by match statistics, since many have no role in the player feed."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit

from wicketlake.parallel import JobPool
from wicketlake.storage.scratch import materialize

_MEAN_FEATURES = {
    "mean_runs": "runs_scored",
    "mean_balls_faced": "balls_faced",
    "mean_wickets": "wickets",
    "mean_balls_bowled": "balls_bowled",
}


def cluster_playing_styles(
    performances: DataFrame, n_styles: int = 4, min_matches: int = 3, n_init: int = 4
) -> DataFrame:
    """Return per-match means and a k-means cluster for players with at least ``min_matches``.

    The means are standardized before clustering. K-means can converge to a poor local optimum, so
    it is fitted with ``n_init`` seeds and the model with the lowest training cost is used.
    """
    players = materialize(
        performances.groupBy("player_name")
        .agg(
            count("*").alias("matches"),
            *(avg(column).alias(feature) for feature, column in _MEAN_FEATURES.items()),
        )
        .filter(col("matches") >= min_matches),
        "player-means",
    )
    n_clusters = players.select(*_MEAN_FEATURES).distinct().limit(n_styles).count()
    if n_clusters < 2:
        return players.withColumn("style", lit(0))

    vectors_df = players.withColumn("means", array_to_vector(array(*_MEAN_FEATURES)))
    scaler = StandardScaler(inputCol="means", outputCol="features", withMean=True)
    scaled_df = scaler.fit(vectors_df).transform(vectors_df)

    def fit_model(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=n_clusters, predictionCol="style", maxIter=100, tol=0.01, seed=seed
        )
        return k_means.fit(scaled_df)

    with JobPool(players.sparkSession, n_init) as pool:
        best_model = min(
            pool.map(fit_model, range(n_init)), key=lambda m: m.summary.trainingCost
        )
    return best_model.transform(scaled_df).drop("means", "features")
