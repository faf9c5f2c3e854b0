"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

All vectors are sorted along several Hilbert curves. Each query is compared with the vectors in a window around its
position on each curve, and the top results of all its windows are merged. The required window size depends on the
data, so it is calibrated: exact neighbours are computed for a sample of the queries, and the windows are sized to
reach the target recall on that sample. Structured data gets narrow windows; uniform noise approaches a full scan.

Identical vectors are deduplicated, so they are indexed and queried once. A large group of duplicates would otherwise
fill the windows around it and increase the window size for all queries.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import is_true
from tallyhouse.llm.batches import limit_batch_bytes
from tallyhouse.llm.hilbert import Curve
from tallyhouse.operators.joins import lookup_join, with_group_aggregates
from tallyhouse.operators.numbering import number_rows
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.workspace import materialize_as_parquet

BLOCK_ROWS = 2048
NEIGHBOUR_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

_SCORED_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_MATMUL = 256
# Well above the rounding error of a matrix product of unit vectors.
_ROUNDING_TOLERANCE = 1e-9

logger = logging.getLogger(__name__)


def find_nearest_neighbours(
    vectors_df: DataFrame,
    is_query: Column,
    k: int = 5,
    num_curves: int = 8,
    recall: float = 0.95,
    sample_size: int = 256,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each ``is_query`` row of ``vectors_df`` (``vec_id``, ``embedding``).

    Returns ``query_id, rank, vec_id, score``, ranked by exact double-precision cosine similarity in descending order,
    with ties broken by the smaller id. A query is not its own neighbour, and gets fewer than ``k`` results only if the
    table has too few vectors. Every row is indexed; ``sample_size`` queries are used to scale the curves and to
    calibrate the window size for the target ``recall``.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or have a null or non-finite component.
    Shorter vectors are zero-padded. If several rows share an id, one of their vectors is chosen deterministically.
    """
    spark = vectors_df.sparkSession
    limit_batch_bytes(spark)
    members, distinct_df = _deduplicate_vectors(
        _filter_valid_vectors(vectors_df, is_query)
    )
    sample = (
        distinct_df.filter("is_query")
        .orderBy(F.xxhash64("vec_id"), "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    if not sample.num_rows:
        return create_empty_df(spark, StructType.fromDDL(NEIGHBOUR_SCHEMA))
    size, width = distinct_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    sample_queries = _Vectors(sample.combine_chunks().to_batches()[0], width)
    rng = np.random.default_rng(seed)
    positions_df = materialize_as_parquet(
        _compute_curve_positions(
            distinct_df,
            [Curve.through(sample_queries.units, rng) for _ in range(num_curves)],
            size,
            width,
        )
    )
    search_radius = max(
        k, _estimate_search_radius(distinct_df, positions_df, sample_queries, k, recall)
    )
    logger.info(
        "A recall of %s takes %d of %d places to each side, on %d curves.",
        recall,
        search_radius,
        size,
        num_curves,
    )
    # Fetch k + 1 results, since each query also matches itself.
    candidates_df = _search_windows(
        distinct_df.join(positions_df, "vec_id"),
        search_radius,
        size,
        width,
        k + 1,
        block_rows,
    )
    return _expand_duplicates(
        _select_top_k(candidates_df.distinct(), k + 1), members, k
    )


def _filter_valid_vectors(vectors_df: DataFrame, is_query: Column) -> DataFrame:
    # Spark orders NaN above infinity, and a null component makes the predicate null, so both are filtered out.
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    return vectors_df.filter(
        F.col("vec_id").isNotNull() & is_finite & is_nonzero
    ).select(
        F.col("vec_id").cast("bigint"), "embedding", is_true(is_query).alias("is_query")
    )


def _deduplicate_vectors(vectors_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize a mapping from each id to its canonical id, and the distinct vectors keyed by canonical id.

    The canonical id (``original``) is the minimum id among identical vectors.
    """
    hashed_df = vectors_df.withColumn(
        "digest", F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
    )
    unique_ids_df = hashed_df.groupBy("vec_id").agg(
        F.min("digest").alias("digest"), F.bool_or("is_query").alias("is_query")
    )
    aggregates = {"original": F.min("vec_id"), "is_asked": F.bool_or("is_query")}
    members = materialize_as_parquet(
        with_group_aggregates(unique_ids_df, ["digest"], aggregates, salt_by="vec_id")
    )
    canonical_df = members.filter("vec_id = original").select(
        "digest", "vec_id", F.col("is_asked").alias("is_query")
    )
    distinct_df = (
        hashed_df.select("digest", "embedding")
        .dropDuplicates(["digest"])
        .join(canonical_df, "digest")
    )
    return members, materialize_as_parquet(distinct_df.drop("digest"))


def _expand_duplicates(
    neighbours_df: DataFrame, members: DataFrame, k: int
) -> DataFrame:
    """Expand the results for canonical ids to all duplicate queries and neighbours.

    Ties are broken by id, so only the first ``k + 1`` duplicates of a vector can appear as neighbours.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("original").orderBy("vec_id")
    )
    top_duplicates_df = members.select(
        "original", "vec_id", duplicate_rank.alias("place")
    ).filter(F.col("place") <= k + 1)
    expanded_df = lookup_join(
        neighbours_df.withColumnRenamed("vec_id", "original"),
        top_duplicates_df,
        ["original"],
        "inner",
    )
    results_df = _select_top_k(expanded_df, k + 1).withColumnRenamed(
        "query_id", "original"
    )
    queries_df = members.filter("is_query").select(
        F.col("vec_id").alias("query_id"), "original"
    )
    return _select_top_k(
        lookup_join(queries_df, results_df, ["original"], "inner").filter(
            "query_id != vec_id"
        ),
        k,
    )


def _compute_curve_positions(
    vectors_df: DataFrame, curves: Sequence[Curve], size: int, width: int
) -> DataFrame:
    """Return each vector's zero-based position on each curve.

    Only the keys are sorted, not the embeddings. Including the id spreads a skewed cell across partitions.
    """

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _Vectors(batch, width)
            for curve_id, curve in enumerate(curves):
                columns = [
                    np.full(len(vectors.ids), curve_id),
                    pa.array(curve.keys(vectors.units), pa.binary()),
                    vectors.ids,
                ]
                yield pa.record_batch(columns, ["curve", "key", "vec_id"])

    keys_df = vectors_df.mapInArrow(
        compute_curve_keys, "curve bigint, key binary, vec_id bigint"
    )
    numbered_df = number_rows(
        keys_df, ["curve", "key", "vec_id"], "number", start=0
    ).rows
    sorted_row_numbers = F.sort_array(F.collect_list("number"))
    return numbered_df.groupBy("vec_id").agg(
        F.transform(sorted_row_numbers, lambda row_number: row_number % size).alias(
            "places"
        )
    )


def _estimate_search_radius(
    vectors_df: DataFrame,
    positions_df: DataFrame,
    sample_queries: "_Vectors",
    k: int,
    recall: float,
) -> int:
    """Estimate the window radius that covers a ``recall`` fraction of the sample's true neighbours on at least one curve."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _Vectors(batch, sample_queries.units.shape[1]).nearest_to(
                sample_queries, k + 1
            )

    # Both broadcasts have at most k rows per sampled query.
    ground_truth_df = F.broadcast(
        _select_top_k(
            vectors_df.mapInArrow(brute_force_search, _SCORED_SCHEMA).filter(
                "query_id != vec_id"
            ),
            k,
        )
    ).join(positions_df, "vec_id")
    pairs_df = F.broadcast(ground_truth_df).join(
        positions_df.toDF("query_id", "query_places"), "query_id"
    )
    min_distance = F.array_min(
        F.zip_with(
            "places",
            "query_places",
            lambda neighbour_pos, query_pos: F.abs(neighbour_pos - query_pos),
        )
    )
    return math.ceil(pairs_df.agg(F.percentile(min_distance, recall)).first()[0] or 0)


def _search_windows(
    index: DataFrame, reach: int, size: int, width: int, k: int, block_rows: int
) -> DataFrame:
    """Split each curve into blocks, and search the blocks within ``reach`` positions of each query.

    A task holds one block in memory at a time and streams that block's queries, so their number is not limited.
    """

    def get_block_id(position: Column) -> Column:
        return F.floor(
            F.least(F.greatest(position, F.lit(0)), F.lit(size - 1)) / block_rows
        )

    exploded_df = index.select(
        "vec_id",
        "embedding",
        "is_query",
        F.posexplode("places").alias("curve", "place"),
    )
    position = F.col("place")
    candidates_df = exploded_df.withColumns(
        {"block": get_block_id(position), "is_query": F.lit(False)}
    )
    window_blocks = F.sequence(
        get_block_id(position - reach), get_block_id(position + reach)
    )
    queries_df = exploded_df.filter("is_query").withColumn(
        "block", F.explode(window_blocks)
    )
    return (
        candidates_df.unionByName(queries_df)
        .drop("place")
        .repartition("curve", "block")
        .sortWithinPartitions("curve", "block", "is_query")
        .mapInArrow(partial(_search_blocks, width=width, k=k), _SCORED_SCHEMA)
    )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], width: int, k: int
) -> Iterator[pa.RecordBatch]:
    current_block, candidate_batches = None, []
    for batch in batches:
        keys = np.column_stack(
            [batch[name].cast(pa.int64()) for name in ("curve", "block", "is_query")]
        )
        boundaries = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            *block, is_query = keys[start]
            if block != current_block:
                current_block, candidate_batches = block, []
            group = batch.slice(start, end - start)
            if is_query:
                yield from _Vectors(
                    pa.concat_batches(candidate_batches), width
                ).nearest_to(_Vectors(group, width), k)
            else:
                candidate_batches.append(group)


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class _Vectors:
    """A batch of valid vectors, L2-normalised in double precision."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids = batch["vec_id"].to_numpy()
        matrix = np.zeros((len(batch), width))
        matrix[
            np.arange(width) < batch["embedding"].value_lengths().to_numpy()[:, None]
        ] = batch["embedding"].flatten()
        # Divide by the largest component first so that the squares neither overflow nor underflow.
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        self.units = matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))

    def nearest_to(self, queries: "_Vectors", k: int) -> Iterator[pa.RecordBatch]:
        """Yield each query's ``k`` nearest neighbours among these vectors.

        A matrix product selects the candidates. Its rounding depends on a vector's position in the matrix, so they are
        rescored pair by pair. This gives a pair the same score in every block, and makes duplicates tie exactly.
        """
        effective_k = min(k, len(self.ids))
        for start in range(0, len(queries.ids), _QUERIES_PER_MATMUL):
            query_ids, query_vectors = (
                values[start : start + _QUERIES_PER_MATMUL]
                for values in (queries.ids, queries.units)
            )
            approx_scores = query_vectors @ self.units.T
            thresholds = (
                np.partition(approx_scores, -effective_k, axis=1)[:, [-effective_k]]
                - _ROUNDING_TOLERANCE
            )
            results = []
            for query_id, query_vector, is_candidate in zip(
                query_ids, query_vectors, approx_scores >= thresholds
            ):
                candidate_ids = self.ids[is_candidate]
                scores = (self.units[is_candidate] * query_vector).sum(axis=1)
                top_k = np.lexsort((candidate_ids, -scores))[:k]
                results.append(
                    (np.full(len(top_k), query_id), candidate_ids[top_k], scores[top_k])
                )
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*results)],
                ["query_id", "vec_id", "score"],
            )
