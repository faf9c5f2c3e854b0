"""Build training batches from raw documents: filter by quality and toxicity, remove near duplicates, and pack.

Each stage takes the session, the previous stage's output, and the corpus directory, whose labelled documents are used
to train the two classifiers. Filters preserve the input schema. Null text is scored as an empty string, and duplicate
rows pass through the filters until the near-duplicate stage removes them.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///batches
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import build_session
from tallyhouse.llm.corpus import load
from tallyhouse.llm.packing import pack_by_length
from tallyhouse.llm.queries import (
    GOOD_FROM,
    TOXIC_FROM,
    document_lengths,
    train_quality_model,
    train_toxicity_model,
)
from tallyhouse.llm.similarity import drop_near_duplicates
from tallyhouse.workspace import materialize_as_parquet, delete_materialized


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(train_quality_model(spark, sf_dir).score("text") >= GOOD_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(
        train_toxicity_model(spark, sf_dir).assess("text")["score"] < TOXIC_FROM
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_by_length(document_lengths(docs))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_class),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_as_parquet(stage(spark, docs, sf_dir))
        delete_materialized(docs)
        docs = result
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the plan of batches")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
