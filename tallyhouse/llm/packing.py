"""Length bucketing: batch sequences of similar length, with bucket boundaries chosen to minimise padding."""

from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import integer_divide
from tallyhouse.operators.numbering import number_rows
from tallyhouse.workspace import materialize_as_parquet, delete_materialized


def pack_by_length(
    lengths_df: DataFrame,
    max_length: int = 4096,
    buckets: int = 16,
    batch_tokens: int = 65536,
    seed: int = 0,
) -> DataFrame:
    """Plan the training batches for the documents in ``lengths_df`` (``doc_id``, ``n_tokens``).

    A document longer than ``max_length`` is split into several sequences, so no token is lost. Each sequence is padded
    to the length of its bucket, and the ``buckets`` lengths minimise total padding over the corpus. Within a bucket,
    sequences are shuffled by ``seed`` and assigned to batches of at most ``batch_tokens``, including padding; only a
    bucket's last batch can be partial.

    Returns one row per sequence: ``doc_id, piece, token_start, n_tokens, bucket, padded_length, batch_id, slot``.
    A document with a null, negative or zero length yields one empty sequence. Rows with null or duplicate ids are kept.
    Only the length histogram, of at most ``max_length`` + 1 rows, is collected to the driver. A skewed bucket is sorted
    across multiple range partitions.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must hold a sequence of max_length."
        )
    sequences_df = materialize_as_parquet(_split_into_sequences(lengths_df, max_length))
    histogram = dict(sequences_df.groupBy("n_tokens").count().collect())
    limits = find_optimal_bucket_limits(histogram, buckets) or [max_length]
    bucket_sizes = [
        sum(n for length, n in histogram.items() if low < length <= high)
        for low, high in pairwise([-1, *limits])
    ]
    batch_sizes = [batch_tokens // max(limit, 1) for limit in limits]
    batch_counts = [
        -(-bucket_size // batch_size)
        for bucket_size, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    bucket = F.size(F.filter(F.lit(limits), lambda limit: limit < F.col("n_tokens")))
    sort_keys = [
        "bucket",
        F.xxhash64("doc_id", "piece", F.lit(seed)),
        "doc_id",
        "piece",
        "n_tokens",
    ]
    numbered_df = number_rows(
        sequences_df.withColumn("bucket", bucket), sort_keys, "place", start=0
    ).rows
    delete_materialized(sequences_df)
    position_in_bucket = F.col("place") - _lookup_by_bucket(
        [0, *accumulate(bucket_sizes)]
    )
    batch_in_bucket = F.call_function(
        "div", position_in_bucket, _lookup_by_bucket(batch_sizes)
    )
    return numbered_df.withColumns(
        {
            "padded_length": _lookup_by_bucket(limits),
            "batch_id": _lookup_by_bucket([0, *accumulate(batch_counts)])
            + batch_in_bucket,
            "slot": (position_in_bucket % _lookup_by_bucket(batch_sizes)).cast("int"),
        }
    ).drop("place")


def fill_batches(plan_df: DataFrame, encoded_df: DataFrame, pad_id: int) -> DataFrame:
    """Add padded ``input_ids`` to each sequence in ``plan_df``. ``encoded_df`` has one row of ``ids`` per ``doc_id``."""
    token_ids = F.slice(
        "ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("padded_length") - F.col("n_tokens")).cast("int")
    )
    joined_df = plan_df.join(encoded_df.select("doc_id", "ids"), "doc_id", "left")
    return joined_df.withColumn("input_ids", F.concat(token_ids, padding)).drop("ids")


def find_optimal_bucket_limits(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending length limits that minimise total padding, by dynamic programming.

    ``cost[b, end]`` is the minimum number of tokens, including padding, for the ``end`` shortest lengths in ``b``
    buckets. The last of these buckets starts at the index that minimises the cost, and ends at an observed length.
    """
    lengths = sorted(histogram)
    buckets = min(buckets, len(lengths))
    cumulative_counts = np.array(
        [0, *accumulate(histogram[length] for length in lengths)], np.int64
    )
    cost = np.full((buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_start = np.zeros(cost.shape, int)
    for end, limit in enumerate(lengths, start=1):
        candidate_costs = (
            cost[:-1, :end] + (cumulative_counts[end] - cumulative_counts[:end]) * limit
        )
        cost[1:, end], best_start[1:, end] = candidate_costs.min(
            axis=1
        ), candidate_costs.argmin(axis=1)
    limits, end = [], len(lengths)
    for bucket in range(buckets, 0, -1):
        limits.append(lengths[end - 1])
        end = best_start[bucket, end]
    return limits[::-1]


def _split_into_sequences(lengths_df: DataFrame, max_length: int) -> DataFrame:
    total_tokens = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0))
    piece_index = F.explode(
        F.sequence(
            F.lit(0), integer_divide(F.greatest(total_tokens - 1, F.lit(0)), max_length)
        )
    )
    token_start = F.col("piece") * max_length
    return lengths_df.select(
        "doc_id", total_tokens.alias("total"), piece_index.alias("piece")
    ).select(
        "doc_id",
        F.col("piece").cast("int"),
        token_start.alias("token_start"),
        F.least(F.col("total") - token_start, F.lit(max_length)).alias("n_tokens"),
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.lit(values).cast("array<bigint>")[F.col("bucket")]
