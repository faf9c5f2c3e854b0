import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tallyhouse.llm.packing import (
    fill_batches,
    find_optimal_bucket_limits,
    pack_by_length,
)
from tallyhouse.llm.queries import document_lengths
from tests.support import NO_COALESCE_CONF, create_df, settings, collect_tuples


def compute_padded_size(histogram, limits):
    return sum(
        count * min(limit for limit in limits if limit >= length)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("seed", range(20))
def test_bucket_limits_minimize_padding(seed):
    rng = random.Random(seed)
    histogram = {
        length: rng.choice([1, 7, 10**11])
        for length in rng.sample(range(60), rng.randint(1, 11))
    }
    num_buckets = rng.randint(1, 5)
    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    limits = find_optimal_bucket_limits(histogram, num_buckets)
    assert len(limits) <= num_buckets
    assert compute_padded_size(histogram, limits) == min(
        compute_padded_size(histogram, [*candidate, max_length])
        for candidate in candidates
    )


def test_assigns_every_token_to_one_batch_within_token_budget(spark):
    rng = random.Random(1)
    lengths = [(n, rng.choice([17, rng.randint(1, 150)])) for n in range(900)]
    lengths += [
        (-1, None),
        (-2, 0),
        (-3, 64),
        (-4, 10_000),
        (-5, 9),
        (-5, 9),
        (None, 3),
    ]
    with settings(spark, NO_COALESCE_CONF):
        rows = pack_by_length(
            create_df(spark, "doc_id bigint, n_tokens int", lengths),
            64,
            5,
            batch_tokens=256,
        ).collect()

    expected_chunks = [
        (n, offset // 64, offset, min(64, (size or 0) - offset))
        for n, size in lengths
        for offset in range(0, size or 1, 64)
    ]
    assert Counter(row[:4] for row in rows) == Counter(expected_chunks)
    histogram = Counter(row.n_tokens for row in rows)
    assert all(row.n_tokens <= row.padded_length for row in rows)
    assert sum(row.padded_length for row in rows) == compute_padded_size(
        histogram, find_optimal_bucket_limits(histogram, 5)
    )

    batches = defaultdict(list)
    for row in rows:
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    assert all(sorted(slots) == list(range(len(slots))) for slots in batches.values())
    spare_capacity = [
        (256 // length - len(slots), length) for (_, length), slots in batches.items()
    ]
    assert (
        min(spare_capacity)[0] == 0
        and max(
            Counter(
                length for free_slots, length in spare_capacity if free_slots
            ).values()
        )
        == 1
    )


def test_batches_are_filled_with_padded_ids(spark):
    documents = [(1, 4, [1, 2, 3, 4]), (2, 2, [5, 6]), (3, 0, [])]
    encoded_df = create_df(
        spark, "doc_id bigint, n_tokens int, ids array<int>", documents
    )
    batches_df = fill_batches(
        pack_by_length(encoded_df, max_length=3, buckets=2), encoded_df, pad_id=-1
    )
    assert sorted(row.input_ids for row in batches_df.collect()) == [
        [-1],
        [1, 2, 3],
        [4],
        [5, 6, -1],
    ]


def test_document_lengths_count_words_or_tokenizer_tokens(spark, tokenizer_file):
    documents_df = create_df(
        spark, "doc_id bigint, text string", [(1, "Hello, big world")]
    )
    assert collect_tuples(document_lengths(documents_df)) == [(1, 3)]
    assert collect_tuples(document_lengths(documents_df, tokenizer_file)) == [(1, 4)]
