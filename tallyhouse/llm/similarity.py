"""Similarity join and near-duplicate removal based on the Jaccard similarity of word shingles.

1. Exact duplicates are collapsed into one text by SHA-256 digest.
2. An LSH forest finds candidate texts. Only these are re-read and shuffled.
3. Candidates are verified exactly in tiles, which emit each text's link count and a spanning tree of the links.
4. The connected components of those trees are the clusters.

Tokenization splits on ASCII whitespace and is case-sensitive. A text with fewer words than a shingle is one shingle,
and a null text is treated as empty. Rows with a null ``doc_id`` are ignored; of rows that share an id, one is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import quoted
from tallyhouse.llm.batches import limit_batch_bytes, sanitize_text
from tallyhouse.llm.components import find_component_roots
from tallyhouse.llm.lsh_forest import LSHForest, match_prefixes
from tallyhouse.llm.tiles import BLOCK_TEXTS, Tile, find_cores, map_tiles, empty_cores
from tallyhouse.operators.joins import (
    broadcast_if_small,
    lookup_join,
    with_group_aggregates,
)
from tallyhouse.workspace import materialize_as_parquet, delete_materialized


def cluster_near_duplicates(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``doc_id, class_id, n_links`` for each document in ``documents`` (``doc_id``, ``text``).

    ``n_links`` counts the other documents, exact duplicates included, whose similarity meets the forest's threshold.
    A cluster is a connected component of these links, and ``class_id`` is its minimum ``doc_id``.
    """
    # Jaccard distance is a metric, so texts within half the allowed distance of one text are all linked to each other.
    clique_threshold = (1 + forest.threshold) / 2 + 1e-12
    return _assign_clusters(documents, forest, block_texts, clique_threshold).select(
        "doc_id", "class_id", "n_links"
    )


def find_similar_pairs(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return ``left_id < right_id, jaccard`` for similar pairs of distinct texts, each under its minimum ``doc_id``.

    A cluster of n near duplicates can have n * (n - 1) / 2 such pairs; ``cluster_near_duplicates`` never lists them.
    """
    members, candidates = _find_members_and_candidates(documents, forest)
    delete_materialized(members)
    schema = "left_id bigint, right_id bigint, jaccard double"
    return map_tiles(
        candidates, empty_cores(candidates), forest, block_texts, Tile.pairs, schema
    )


def drop_near_duplicates(
    documents: DataFrame,
    forest: LSHForest = LSHForest(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep one row per cluster, the one with the minimum ``doc_id``, with all its columns. Null-id rows are kept."""
    # Link counts are not needed here, so the texts of a core only have to be connected, not form a clique.
    clusters = _assign_clusters(
        documents, forest, block_texts, core_closeness=forest.threshold
    )
    duplicates = materialize_as_parquet(
        clusters.filter("doc_id != class_id OR n_rows > 1").select("doc_id", "class_id")
    )
    deduplicated_df = documents.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("doc_id = class_id").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_rows = documents.join(
            broadcast_if_small(repeated_ids), "doc_id", "left_semi"
        )
        deduplicated_df = deduplicated_df.union(
            repeated_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated_df.select(*map(quoted, documents.columns))


def _assign_clusters(
    documents: DataFrame, forest: LSHForest, block_texts: int, core_closeness: float
) -> DataFrame:
    members, candidates = _find_members_and_candidates(documents, forest)
    cores = find_cores(candidates, forest, block_texts, core_closeness)
    schema = "id bigint, partners bigint, joined_to bigint"
    tile_links = map_tiles(candidates, cores, forest, block_texts, Tile.report, schema)
    core_totals = with_group_aggregates(
        cores, ["core"], {"total": F.sum("copies")}, salt_by="id"
    )
    links = materialize_as_parquet(
        tile_links.union(
            core_totals.select("id", F.col("total") - F.col("copies"), "core")
        )
    )
    delete_materialized(candidates)

    edge_cols = F.greatest("id", "joined_to").alias("high"), F.least(
        "id", "joined_to"
    ).alias("low")
    roots = find_component_roots(links.filter("id != joined_to").select(*edge_cols))
    linked_texts = (
        links.groupBy("id")
        .agg(F.sum("partners").alias("partners"))
        .join(roots, "id", "full")
    )
    return lookup_join(members, linked_texts, ["id"]).select(
        "doc_id",
        F.coalesce("root", "id").alias("class_id"),
        (F.col("copies") - 1 + F.zeroifnull("partners")).alias("n_links"),
        "n_rows",
    )


def _find_members_and_candidates(
    documents: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Materialize each document with the ``id`` and ``copies`` count of its text, and the LSH candidate texts."""
    limit_batch_bytes(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    ).dropna(subset="doc_id")
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    signatures = materialize_as_parquet(
        texts.select("doc_id", "digest", forest.labels(F.col("text")).alias("labels"))
    )
    members = materialize_as_parquet(_group_exact_duplicates(signatures))
    representatives = members.filter("doc_id = id")
    matches = match_prefixes(
        _select_member_rows(representatives, signatures).select("id", "labels"), forest
    )
    matched_texts = texts.join(
        broadcast_if_small(matches.select(F.col("id").alias("doc_id"))),
        "doc_id",
        "left_semi",
    )
    candidate_rows = _select_member_rows(
        representatives.join(matches, "id"), matched_texts
    ).withColumn("n_bytes", F.octet_length("text"))
    candidates = materialize_as_parquet(
        candidate_rows.select("id", "copies", "leaders", "text", "n_bytes")
    )
    delete_materialized(signatures, matches)
    return members, candidates


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    unique_docs = signatures.groupBy("doc_id").agg(
        F.min("digest").alias("digest"), F.count("*").alias("n_rows")
    )
    return with_group_aggregates(
        unique_docs,
        ["digest"],
        {"id": F.min("doc_id"), "copies": F.count("*")},
        salt_by="doc_id",
    )


def _select_member_rows(members: DataFrame, df: DataFrame) -> DataFrame:
    """Deduplicate ``df`` on ``doc_id`` and ``digest``, and join it to ``members`` on those keys."""
    return df.dropDuplicates(["doc_id", "digest"]).join(members, ["doc_id", "digest"])
