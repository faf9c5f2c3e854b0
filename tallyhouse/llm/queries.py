"""Entry points that apply each operator to a full corpus table, with the signature ``(spark, data_dir, ...)``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.bpe import Tokenizer, decode_ids, encode_texts
from tallyhouse.llm.chat import format_conversations, text_parts
from tallyhouse.llm.corpus import is_held_out, load, sample_training_data
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.neighbours import find_nearest_neighbours
from tallyhouse.llm.packing import pack_by_length
from tallyhouse.llm.quality_model import QualityModel, fit_quality
from tallyhouse.llm.quality_rules import WORD, evaluate_quality_by_host
from tallyhouse.llm.sharding import assign_kd_shards
from tallyhouse.llm.similarity import cluster_near_duplicates
from tallyhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tallyhouse.sources.tables import repartition_for_parallelism

# Maximum number of labelled documents used to train a model.
TRAINING_ROWS = 10_000
# Inclusive score thresholds for classifying a document as good and as toxic, respectively.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def embedding_neighbours(
    spark: SparkSession, data_dir: str, query_every: int = 50, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each embedding whose id is divisible by ``query_every``."""
    return find_nearest_neighbours(
        load(spark, data_dir, "embeddings"), F.col("vec_id") % query_every == 0, k
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with a loss mask."""
    return format_conversations(
        load(spark, data_dir, "conversations").withColumn("parts", text_parts("text"))
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS
) -> ToxicityModel:
    return fit_toxicity(_load_training_sample(spark, data_dir, "toxic", training_rows))


def toxicity_scores(
    spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score each document's toxicity with a model trained on at most ``training_rows`` non-held-out documents."""
    score = train_toxicity_model(spark, data_dir, training_rows).assess("text")["score"]
    return _predict_labels(_load_documents(spark, data_dir), score, TOXIC_FROM)


def train_quality_model(
    spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS
) -> QualityModel:
    """Train the quality model with a log2 length bucket as its only metadata. Language and source are not features."""
    length_bucket = F.floor(
        F.log2(F.greatest(F.coalesce("n_chars", F.length("text")), F.lit(1)))
    )
    return fit_quality(
        _load_training_sample(spark, data_dir, "quality", training_rows),
        [length_bucket],
    )


def quality_scores(
    spark: SparkSession, data_dir: str, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score each document's quality with a model trained on at most ``training_rows`` non-held-out documents."""
    score = train_quality_model(spark, data_dir, training_rows).score("text")
    return _predict_labels(_load_documents(spark, data_dir), score, GOOD_FROM)


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, and whether it and its source pass the quality rules."""
    return evaluate_quality_by_host(_load_documents(spark, data_dir), host="source")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at a five-word shingle similarity of at least 0.8."""
    return cluster_near_duplicates(load(spark, data_dir, "documents"))


def document_lengths(
    documents_df: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_tokens``, counting BPE tokens if ``tokenizer_file`` is given and words otherwise."""
    if tokenizer_file is None:
        return documents_df.select(
            "doc_id", F.regexp_count("text", F.lit(WORD)).alias("n_tokens")
        )
    encoded_df = encode_texts(
        documents_df.select("doc_id", "text"), Tokenizer.from_file(tokenizer_file)
    )
    return encoded_df.select("doc_id", F.size("ids").alias("n_tokens"))


def length_bucket_batches(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Assign every sequence of every document to a training batch and slot."""
    return pack_by_length(
        document_lengths(load(spark, data_dir, "documents"), tokenizer_file)
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Build a manifest of shards of nearly equal byte size, clustered by language, source and length.

    A document's size is its UTF-8 length plus a separator, and identical texts go to the same shard. ``law`` names the
    balanced quantity. ``grown_shard`` is null, since balancing by bytes doesn't determine where a row would go if one
    more shard were added.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    sharded_df = assign_kd_shards(
        load(spark, data_dir, "documents"),
        size=F.length(text_bytes) + 1,
        dimensions=["lang", "source", F.log1p("n_chars")],
        shards=shards,
        group=F.unhex(F.md5(text_bytes)),
        keep=["doc_id", F.crc32(text_bytes).alias("text_crc32")],
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages_df = repartition_for_parallelism(load(spark, data_dir, "pages"))
    return extract_main_text(pages_df).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return SHA-256 digests of its token ids and of the decoded text.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    encoded_df = encode_texts(
        _load_documents(spark, data_dir).select("doc_id", "text"), tokenizer
    )
    return decode_ids(encoded_df, tokenizer).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents, repartitioned for compute-heavy work that costs far more than the scan."""
    return repartition_for_parallelism(load(spark, data_dir, "documents"))


def _load_training_sample(
    spark: SparkSession, data_dir: str, label: str, max_rows: int
) -> DataFrame:
    return sample_training_data(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels"),
        label,
        max_rows,
    )


def _predict_labels(
    documents_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
