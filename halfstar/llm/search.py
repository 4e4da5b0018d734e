"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, row_number, transform, when

from halfstar.functions.sql import bucket, aliased_columns
from halfstar.llm.batches import to_padded_matrix
from halfstar.llm.kd_tree import HIGHEST, LOWEST, KdTree
from halfstar.sources.scratch import WriteResult, materialize, scratch_scope

# Ratio of the number of shards in a wave to the number in all previous waves combined.
WAVE_GROWTH = 16
HITS_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, or null if it is not finite."""

    def quantise_component(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * scale))

    return transform(vector, quantise_component)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the ``k`` vectors with the highest inner product for each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs hold integer vectors. Each task searches one shard's tree for one block of queries.
    Shards are processed in waves of increasing size. A query's current kth result is the lower
    bound for the next wave, so bounding boxes are pruned early and only better hits are returned.

    A query never matches its own id, and ties are broken by the smaller id. Rows with a null id,
    vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to the
    range of a long. Duplicate rows in ``vectors`` are separate candidates; a duplicate query id is
    searched once, using its smallest vector. Other columns are ignored, and the result is empty if
    either input is empty.
    """

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        return df.select(
            col(id_column).cast("long").alias("id"),
            col(vector_column).cast("array<long>").alias("vector"),
        ).filter("id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")

    max_width_expr = "coalesce(max(size(vector)), 0)"
    row_id_expr = "monotonically_increasing_id() AS serial"
    queries_by_id = select_valid_vectors(queries).groupBy(
        *aliased_columns(query_id="id")
    )
    with scratch_scope(vectors.sparkSession) as keep:
        points = materialize(
            select_valid_vectors(vectors).selectExpr("*", row_id_expr),
            width=max_width_expr,
        )
        unique_queries = materialize(
            queries_by_id.agg(*aliased_columns(vector="min(vector)")),
            width=max_width_expr,
        )
        n_shards = max(1, math.ceil(points.rows / shard_rows))
        n_blocks = max(1, math.ceil(unique_queries.rows / block_rows))
        top_hits = keep(
            _search_in_waves(points, n_shards, unique_queries, n_blocks, k, leaf_size)
        )
    return top_hits.frame.select("query_id", "rank", "vec_id", "score")


def _search_in_waves(
    points: WriteResult,
    n_shards: int,
    queries: WriteResult,
    n_blocks: int,
    k: int,
    leaf_size: int,
) -> WriteResult:
    width = max(points.figures["width"], queries.figures["width"], 1)

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        hit_columns = [pa.array([], pa.int64())] * 3
        if len(shard) and len(block):
            tree = KdTree(
                shard["id"].to_numpy(),
                to_padded_matrix(shard["vector"], width),
                leaf_size,
            )
            hit_columns = tree.search(
                block["query_id"].to_numpy(),
                to_padded_matrix(block["vector"], width),
                k,
                block["floor"].fill_null(LOWEST).to_numpy(),
                block["floor_id"].fill_null(HIGHEST).to_numpy(),
            )
        return pa.table(list(hit_columns), names=["query_id", "vec_id", "score"])

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    running_top_k = points.frame.sparkSession.range(0).select(
        *aliased_columns(query_id="id", vec_id="id", score="id", rank="CAST(id AS INT)")
    )
    first_shard = 0
    while first_shard < n_shards:
        last_shard = min(first_shard * (WAVE_GROWTH + 1), n_shards - 1)
        shards = (
            points.frame.selectExpr(
                "id", "vector", f"{bucket(n_shards, 'serial')} AS shard"
            )
            .filter(f"shard BETWEEN {first_shard} AND {last_shard}")
            .selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS block")
        )
        kth_hits = running_top_k.filter(f"rank = {k}")
        lower_bounds = kth_hits.select(
            "query_id", *aliased_columns(floor="score", floor_id="vec_id")
        )
        blocks = queries.frame.join(lower_bounds, "query_id", "left").selectExpr(
            "*",
            f"explode(sequence({first_shard}, {last_shard})) AS shard",
            f"{bucket(n_blocks, 'query_id')} AS block",
        )
        tiles = shards.groupBy("shard", "block").cogroup(
            blocks.groupBy("shard", "block")
        )
        hits = tiles.applyInArrow(search_shard, HITS_SCHEMA).union(
            running_top_k.drop("rank")
        )
        top_hits = materialize(hits.withColumn("rank", rank).filter(f"rank <= {k}"))
        running_top_k = top_hits.frame
        first_shard = last_shard + 1
    return top_hits
