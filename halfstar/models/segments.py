"""User segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from halfstar.functions.sql import array, aliased_columns, number, struct
from halfstar.models.bias import BiasModel
from halfstar.operators.ordering import sort_across_partitions, with_positions
from halfstar.operators.profiles import USER_SUPPORT
from halfstar.operators.skew import lookup
from halfstar.sources.scratch import WriteResult, materialize

N_SEGMENTS = 8
# Clustering has converged once this fraction of users is closest to their own cluster's centroid.
MIN_CONVERGED_SHARE = 0.97
# The first attempt stops at this iteration limit, or when no centroid moves by more than this
# fraction of the RMS vector norm. Each retry has 10x the iterations and a tenth of the tolerance.
INITIAL_MAX_ITERATIONS = 100
INITIAL_TOLERANCE = 0.01


def cluster_users_by_genre(
    model: BiasModel,
    n_segments: int = N_SEGMENTS,
    support: int = USER_SUPPORT,
    seed: int = 1,
) -> DataFrame:
    """Run k-means on the genre effects of users with more than ``support`` ratings.

    Feature vectors are sparse, so any number of genres is supported. Returns ``user_id``,
    ``n_ratings``, ``cluster`` and the ``distance`` to the cluster centroid.
    """
    squared_norm = (
        "aggregate(map_values(tastes).b_g_u, 0D, (so_far, x) -> so_far + x * x)"
    )
    active_users = materialize(
        model.users.frame.filter(f"user_n > {support}").selectExpr(
            "user_id", "user_n AS n_ratings", "tastes"
        ),
        typical_length=f"sqrt(avg({squared_norm}))",
    )
    if not active_users.figures["typical_length"]:
        return active_users.frame.selectExpr(
            "user_id", "n_ratings", "0 AS cluster", "0D AS distance"
        )
    features = _build_sparse_features(active_users.frame)
    for retry_factor in (1, 10, 100, 1000):
        kmeans = KMeans(
            k=n_segments,
            maxIter=INITIAL_MAX_ITERATIONS * retry_factor,
            tol=INITIAL_TOLERANCE
            * active_users.figures["typical_length"]
            / retry_factor,
            seed=seed,
            solver="row",
            predictionCol="cluster",
        )
        users = _compute_centroid_distances(
            kmeans.fit(features).transform(features), n_segments
        )
        if users.figures["settled_share"] >= MIN_CONVERGED_SHARE:
            return users.frame.drop("nearest")
    raise ArithmeticError(
        f"The segments did not settle in {INITIAL_MAX_ITERATIONS * retry_factor} steps"
    )


def _build_sparse_features(users: DataFrame) -> DataFrame:
    """Encode each user's genre effects as (index, value) ``entries`` and a ``features`` vector."""
    effects = users.selectExpr(
        "user_id", "n_ratings", "explode_outer(tastes) AS (genre, taste)"
    )
    genre_names = effects.filter("genre IS NOT NULL").select("genre").distinct()
    genres = with_positions(sort_across_partitions(genre_names, ["genre"]))
    entry = struct(index="CAST(position - 1 AS INT)", value="taste.b_g_u")
    vector = struct(
        type="0Y", size=genres.rows, indices="entries.index", values="entries.value"
    )
    features = materialize(
        lookup(effects, genres, ["genre"])
        .groupBy("user_id", "n_ratings")
        .agg(
            *aliased_columns(
                entries=f"sort_array(collect_list({entry}) FILTER (WHERE position > 0))"
            )
        )
        .selectExpr("*", f"{vector} AS features")
    )
    # The struct matches the Parquet layout of a sparse vector, so it can be read back as VectorUDT.
    schema = StructType(features.frame.schema.fields[:-1]).add("features", VectorUDT())
    return users.sparkSession.read.schema(schema).parquet(features.path)


def _compute_centroid_distances(assignments: DataFrame, n_segments: int) -> WriteResult:
    """Compute each user's ``distance`` to their own centroid and to the ``nearest`` centroid."""
    sizes = dict(assignments.groupBy("cluster").count().collect())
    entries = assignments.selectExpr(
        "user_id", "n_ratings", "cluster", "inline_outer(entries)"
    )
    mean_exprs = {
        f"mean_{c}": f"sum(if(cluster = {c}, value, 0)) / {n}" for c, n in sizes.items()
    }
    centroids = materialize(
        entries.filter("index IS NOT NULL")
        .groupBy("index")
        .agg(*aliased_columns(**mean_exprs)),
        **{name: f"sum({name} * {name})" for name in mean_exprs},
    )

    def distance_sql(cluster: int) -> str:
        centroid_col = f"mean_{cluster}"
        user_term = f"coalesce(sum(value * (value - 2 * {centroid_col})), 0D)"
        return f"sqrt(greatest({number(centroids.figures[centroid_col])} + {user_term}, 0D))"

    distances = array(
        distance_sql(c) if c in sizes else number(None) for c in range(n_segments)
    )
    return materialize(
        lookup(entries, centroids, ["index"])
        .groupBy("user_id", "n_ratings", "cluster")
        .agg(
            *aliased_columns(
                distance=f"{distances}[cluster]", nearest=f"array_min({distances})"
            )
        ),
        settled_share="avg(int(distance <= nearest + 1E-9))",
    )
