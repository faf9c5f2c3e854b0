"""Load corpus tables and sample labelled training data.

documents      doc_id, text, lang, source, n_chars
labels         doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
pages          page_id, url, html
conversations  conv_id, turn, role, text
embeddings     vec_id, embedding
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FOLDS = 5


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<table_name>.parquet``, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which is excluded from training and used for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def sample_training_data(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents outside the holdout set, with the binary ``label_col`` as column ``label``.

    Sampling is deterministic by id. Null ids and null labels are skipped, conflicting labels resolve to the maximum,
    and documents are deduplicated by id. Only the sampled texts are shuffled.
    """
    sampled_labels_df = (
        labels_df.filter(~is_held_out() & F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents_df.drop("label")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .dropDuplicates(["doc_id"])
    )
