import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tallyhouse.llm import tiles
from tallyhouse.llm.components import find_component_roots, find_local_roots
from tallyhouse.llm.lsh_forest import LSHForest
from tallyhouse.llm.similarity import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tests.llm.support import generate_text
from tests.support import (
    NO_COALESCE_CONF,
    assert_same_rows,
    create_df,
    settings,
    read_table_rows,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def compute_expected_edges(texts, threshold=0.8, shingle_size=5):
    def build_shingles(text):
        words = (text or "").split()
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }

    shingle_sets = {
        doc_id: build_shingles(text) for doc_id, text in sorted(texts.items())
    }
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    jaccard_edges = (
        (a, b, overlap / (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
    )
    return [edge for edge in jaccard_edges if edge[2] >= threshold]


def compute_expected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def compute_expected_clusters(texts):
    edges = [edge[:2] for edge in compute_expected_edges(texts)]
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, root, degrees[doc_id])
        for doc_id, root in compute_expected_components(texts, edges).items()
    ]


def mutate_text(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


def test_lsh_prefix_depth_is_limited_by_target_recall():
    assert LSHForest().depth == 5 < LSHForest(recall=0.9).depth
    with pytest.raises(ValueError, match="too few"):
        LSHForest(threshold=0.1, trees=4).depth


def test_clusters_and_edge_counts_match_brute_force(spark, small_dir):
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")]
    texts += [mutate_text(generate_text(1, 120), seed, seed % 4) for seed in range(150)]
    texts += [
        " ".join(generate_text(2, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 25)}" for seed in range(10, 50)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g",
        "a b",
        " a\tb\n",
        "a b c",
        "A b",
        None,
        "",
        " ",
    ]
    texts += [
        generate_text(4, 40_000),
        mutate_text(generate_text(4, 40_000), 0, 500),
        generate_text(4, 40_000) + " " + generate_text(5, 20_000),
    ]
    texts_by_id = dict(enumerate(texts, start=-5))
    documents_df = create_df(
        spark,
        DOCUMENT_SCHEMA,
        [*texts_by_id.items(), (7, texts_by_id[7]), (None, texts_by_id[7])],
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_same_rows(
            cluster_near_duplicates(documents_df, block_texts=20),
            compute_expected_clusters(texts_by_id),
        )


@pytest.mark.parametrize("counts_links", [True, False])
def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch, counts_links):
    base_text = generate_text(1, 400)
    texts = {
        seed: mutate_text(base_text, seed, 1 if counts_links else 4)
        for seed in range(400)
    }
    texts |= {
        400: mutate_text(base_text, 400, 7),
        401: mutate_text(base_text, 401, 14),
        402: texts[3],
    }
    original_fn = tiles.deal_to_tiles
    tiled_row_counts = []
    monkeypatch.setattr(
        tiles,
        "deal_to_tiles",
        lambda *args: tiled_row_counts.append(original_fn(*args).count())
        or original_fn(*args),
    )
    documents_df = create_df(spark, DOCUMENT_SCHEMA, texts.items())
    expected = compute_expected_clusters(texts)
    if counts_links:
        assert_same_rows(cluster_near_duplicates(documents_df, block_texts=8), expected)
    else:
        root_ids = {root for _, root, _ in expected}
        assert_same_rows(
            drop_near_duplicates(documents_df, block_texts=8),
            [(n, texts[n]) for n in root_ids],
        )
    # Each text belongs to several LSH buckets. Without the core optimization, it would be replicated to 50 tiles in each.
    assert tiled_row_counts[0] < 10 * len(texts)


def test_similar_pairs_with_custom_threshold_and_shingle_size(spark):
    texts = {
        seed: mutate_text(generate_text(seed % 3, 50), seed, 1 + seed % 7)
        for seed in range(60)
    }
    pairs_df = find_similar_pairs(
        create_df(spark, DOCUMENT_SCHEMA, texts.items()),
        LSHForest(threshold=0.6, shingle_words=3),
        block_texts=8,
    )
    assert_same_rows(pairs_df, compute_expected_edges(texts, 0.6, 3))


def test_connected_components_of_shuffled_path_star_and_random_graph(spark):
    rng = random.Random(0)
    edges = list(pairwise(rng.sample(range(150), 150))) + [
        (299, leaf) for leaf in range(150, 299)
    ]
    edges += [rng.sample(range(300, 400), 2) for _ in range(70)]
    expected_roots = compute_expected_components(range(400), edges)
    assert find_local_roots(400, *np.array(edges).T).tolist() == list(
        expected_roots.values()
    )
    edges_df = create_df(
        spark, "high bigint, low bigint", [(max(edge), min(edge)) for edge in edges]
    )
    assert_same_rows(
        find_component_roots(edges_df),
        [pair for pair in expected_roots.items() if pair[0] != pair[1]],
    )
