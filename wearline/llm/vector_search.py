"""Exact top-k search for a set of query vectors, by inner product or squared Euclidean distance.

Queries are hash-partitioned into batches whose size is measured and bounded. Each batch is broadcast in turn and the
candidates are scanned within their partitions, so they are shuffled only once, for deduplication. Segment means and
deviations bound each pair's score, from coarse segments to fine ones, and only pairs that could still beat the
query's current k-th best score in the task are scored exactly. Spark then merges the per-task results.

Edge cases: rows with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors are
zero-padded. A query never matches a row with its own id. Ties go to the smaller id. A duplicate candidate is returned
once per occurrence, while duplicate queries run only once. Other columns are ignored, and the result is empty if
there are no queries or no candidates.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from wearline.llm.frames import scratch_tables
from wearline.llm.kernels.segments import search_candidates
from wearline.sources.storage import create_scratch_folder, write_parquet

METRICS = ("inner_product", "squared_distance")


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "inner_product",
    segment_lengths: tuple[int, ...] = (16, 4, 2),
    block_values: int = 2**21,
) -> DataFrame:
    """Return each query's top `k` candidates as (query_id, rank, vec_id, score), with ranks starting at 1.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are doubles, or exact longs if both hold integers, in
    which case an overflow fails the query. Each batch has about `block_values` vector components. That setting and
    `segment_lengths` affect only performance.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "long" if is_integral else "double"
    by_distance = metric == "squared_distance"
    spark = queries.sparkSession
    folder = create_scratch_folder(queries.sparkSession)
    schema = f"query_id long, query_hash long, vec_id long, copies long, score {element_type}"
    with scratch_tables() as stage:
        query_vectors, candidate_vectors = (
            stage(_deduplicate_vectors(df, element_type)) for df in inputs
        )
        query_vectors, n_batches = query_vectors.withColumn(
            "query_hash", F.xxhash64("vector")
        ), _batch_count(query_vectors, block_values)
        for batch in range(n_batches):
            batch_queries = query_vectors.where(
                f"pmod(xxhash64(vec_id, query_hash), {n_batches}) = {batch}"
            )
            queries_broadcast = spark.sparkContext.broadcast(batch_queries.toArrow())
            kernel = partial(
                search_candidates,
                queries=queries_broadcast,
                k=k,
                by_distance=by_distance,
                lengths=segment_lengths,
            )
            write_parquet(
                _rank_top_k(
                    candidate_vectors.mapInArrow(kernel, schema), k, by_distance
                ),
                f"{folder}/{batch}",
            )
            queries_broadcast.destroy()
    return spark.read.parquet(folder, recursiveFileLookup=True)


def _rank_top_k(matches: DataFrame, k: int, by_distance: bool) -> DataFrame:
    score_order = F.asc("score") if by_distance else F.desc("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy(score_order, "vec_id")
    )
    exploded = matches.selectExpr(
        "*", f"explode(sequence(1, least(copies, {k}))) AS copy"
    )
    return exploded.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _deduplicate_vectors(df: DataFrame, element_type: str) -> DataFrame:
    """Return the distinct valid (vec_id, vector) rows with their counts, so duplicates cannot inflate a batch."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{element_type}>) AS vector",
    )
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(double(x)) < double('inf'))"
    )
    return valid_vectors.groupBy("vec_id", "vector").agg(F.count("*").alias("copies"))


def _batch_count(vectors: DataFrame, block_values: int) -> int:
    (n_values,) = vectors.selectExpr(
        "count(*) * greatest(max(size(vector)), 16)"
    ).first()
    return max(math.ceil(n_values / block_values), 1)
