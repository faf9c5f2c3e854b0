"""Extract the main text of web pages using per-host template voting.

Scoring a page in isolation is unreliable: a long comment thread can outscore a short article. Pages from the same
host share a template, so each page votes for the tag-and-class path of its highest-scoring container. A second pass
then extracts the text of every page using its host's top paths.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.batches import limit_batch_bytes, sanitize_text
from tallyhouse.llm.html_page import Page
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.workspace import materialize_as_parquet


def extract_main_text(
    pages_df: DataFrame, paths_df: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``pages_df`` (``page_id``, ``url``, ``html``).

    ``text`` is the article without boilerplate, markup or reader comments: one line per block, in document order, with
    character references decoded and whitespace collapsed. It is empty for null, empty and boilerplate-only pages. A
    page that has no host, or matches none of its host's paths, falls back to its own best container. Duplicate rows
    and null ids are kept. Pass ``paths_df`` from an earlier crawl to skip the voting pass.

    Pages are shuffled only if the paths table is too large to broadcast, in which case Spark splits skewed hosts.
    """
    limit_batch_bytes(pages_df.sparkSession)

    @F.arrow_udf("string")
    def main_text(htmls: pa.Array, host_paths: pa.Array) -> pa.Array:
        texts = [
            Page(html).main_text(paths or ())
            for html, paths in zip(htmls.to_pylist(), host_paths.to_pylist())
        ]
        return pa.array(texts, pa.string())

    paths_df = (
        materialize_as_parquet(select_top_paths(pages_df))
        if paths_df is None
        else paths_df
    )
    with_host_df = pages_df.select(
        "page_id", "url", "html", extract_host("url").alias("host")
    )
    with_paths_df = lookup_join(with_host_df, broadcast_if_small(paths_df), ["host"])
    return with_paths_df.select(
        "page_id", "url", main_text(sanitize_text("html"), "paths").alias("text")
    )


def select_top_paths(
    pages_df: DataFrame,
    min_votes: int = 2,
    min_share: float = 0.2,
    max_per_host: int = 4,
) -> DataFrame:
    """Return ``host, paths`` with each host's top paths in descending vote order. A host can have several templates.

    A path needs at least ``min_votes`` votes and at least ``min_share`` of the top path's votes. Votes are partially
    aggregated before the shuffle.
    """
    limit_batch_bytes(pages_df.sparkSession)

    @F.arrow_udf("string")
    def best_path(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [Page(html).best_path() for html in htmls.to_pylist()], pa.string()
        )

    page_paths_df = pages_df.select(
        extract_host("url").alias("host"),
        best_path(sanitize_text("html")).alias("path"),
    )
    vote_counts_df = page_paths_df.groupBy("host", "path").agg(
        F.count("path").alias("votes")
    )
    rank_window = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    return (
        vote_counts_df.filter(F.col("host").isNotNull() & (F.col("votes") >= min_votes))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= max_per_host)
        .withColumn("most", F.first("votes").over(rank_window))
        .filter(F.col("votes") >= min_share * F.col("most"))
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "path")))["path"].alias(
                "paths"
            )
        )
    )


def extract_host(url: ColumnOrName) -> Column:
    """Return the lowercase host of a URL without ``www.``, user info or port, or null if it has no host."""
    host = F.regexp_extract(
        F.lower(url),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)",
        1,
    )
    return F.nullif(host, F.lit(""))
