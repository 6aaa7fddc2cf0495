"""Exact top-k search by inner product, pruned with segment statistics.

Each vector is split into segments and summarized by their means and standard deviations. The
distance between two summaries is a lower bound on the distance between the vectors (Hwang, Han and
Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012). A summary preserves
its vector's norm, so this also gives an upper bound on the inner product. Shorter segments give
tighter bounds. Candidates are pruned from coarse to fine, and the remainder are scored exactly.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterfold.llm.arrays import flatten_lists, expand_lengths
from rosterfold.operators.windows import top_per_key
from rosterfold.runtime import limits

# Approximate vector components per block. A task compares one query block with one candidate block.
BLOCK_COMPONENTS = limits.Limit("spark.rosterfold.llm.blockComponents", 2**21)

SEGMENT_LENGTHS = (32, 8, 2)
# Blocks shrink to increase parallelism, but not below this fraction of the full block size.
_MIN_SHARE = 1 / 32
# Bounds are padded by this fraction of the product of the norms, well above any rounding error.
_EPSILON = 1e-9


def quantize_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to an integer `vector`: floor(scale * x).

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def search(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """Return each query's top `k` candidates as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. The score is the
    exact inner product, clamped to the bigint range. Ties are broken by the smaller id. A query
    never matches its own id, and returns fewer rows if there are fewer candidates. Shorter vectors
    are zero-padded. Rows with a null in either column are ignored. Duplicate candidates are ranked
    separately, and queries with the same id share one ranking. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries = _filter_valid_vectors(queries).distinct()
    candidates = _filter_valid_vectors(candidates)
    num_tasks = limits.get_shuffle_partitions(queries)
    full_blocks = _estimate_block_count(candidates)
    grid_rows = math.ceil(_estimate_block_count(queries))
    grid_cols = math.ceil(
        max(full_blocks, min(num_tasks / grid_rows, full_blocks / _MIN_SHARE))
    )

    def assign_block(num_blocks: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))

    tiled_queries = queries.select(
        "*",
        assign_block(grid_rows).alias("row"),
        explode_blocks(grid_cols).alias("column"),
    )
    tiled_candidates = candidates.select(
        "*",
        explode_blocks(grid_rows).alias("row"),
        assign_block(grid_cols).alias("column"),
    )
    tile_results = (
        tiled_queries.withColumn("asks", F.lit(True))
        .unionByName(tiled_candidates.withColumn("asks", F.lit(False)))
        .repartition(num_tasks, "row", "column")
        .groupBy("row", "column")
        .applyInArrow(
            lambda tile: _search_tile(tile, k), "query_id long, vec_id long, score long"
        )
    )
    ranked = top_per_key(
        tile_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def summarize_segments(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return each segment's mean and standard deviation, scaled to preserve the vector's norm."""
    segments = vectors.reshape(len(vectors), vectors.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


class CandidateBlock:
    """Candidate vectors with precomputed summaries for each segment length.

    The vector width must be a multiple of every segment length.
    """

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self._levels = {
            length: summarize_segments(vectors, length) for length in SEGMENT_LENGTHS
        }

    def survivors(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """Return the `rows` whose upper bounds do not rule them out of the top `k`."""
        margin = _EPSILON * np.linalg.norm(query)
        cutoff = -math.inf
        for length, summaries in self._levels.items():
            if len(rows) <= k:
                break
            upper_bounds = (
                summaries[rows] @ summarize_segments(query[None], length)[0]
                + margin * self._norms[rows]
            )
            top_rows = rows[np.argpartition(upper_bounds, -k)[-k:]]
            cutoff = max(cutoff, self.scores(query, top_rows).min())
            rows = rows[np.maximum(upper_bounds, -(2.0**63)) >= cutoff]
        return rows

    def scores(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact inner products of the query with `rows`, clamped to the int64 range."""
        if np.linalg.norm(query) * self._norms[rows].max(initial=0) < 2.0**62:
            return self._vectors[rows] @ query
        exact_scores = self._vectors[rows].astype(object) @ query.astype(object)
        return np.clip(exact_scores, -(2**63), 2**63 - 1).astype(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid = vectors.where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )


def _estimate_block_count(vectors: DataFrame) -> float:
    """Estimate how many blocks the vectors fill when padded to the same width. Always positive."""
    count, max_length = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(count, 1) * _padded_width(max_length or 0) / BLOCK_COMPONENTS.of(vectors)


def _padded_width(width: int) -> int:
    return max(math.ceil(width / SEGMENT_LENGTHS[0]), 1) * SEGMENT_LENGTHS[0]


def _search_tile(tile: pa.Table, k: int) -> pa.Table:
    components, offsets = flatten_lists(tile["vector"].combine_chunks())
    vectors = np.zeros((len(tile), _padded_width(np.diff(offsets).max())), np.int64)
    vectors[expand_lengths(np.diff(offsets))] = components
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    block = CandidateBlock(vectors[~is_query])
    candidate_ids = ids[~is_query]

    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(ids[is_query], vectors[is_query]):
        rows = block.survivors(query, np.flatnonzero(candidate_ids != query_id), k)
        scores = block.scores(query, rows)
        top_k = np.lexsort((candidate_ids[rows], ~scores))[:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_k), query_id),
                    candidate_ids[rows[top_k]],
                    scores[top_k],
                ]
            )
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])
