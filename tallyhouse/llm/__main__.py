"""Command-line entry point for the corpus queries: ``python -m tallyhouse.llm --help``."""

from tallyhouse.cli import main
from tallyhouse.llm import queries

QUERIES = [
    queries.page_texts,
    queries.host_quality_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_classes,
    queries.embedding_neighbours,
    queries.formatted_conversations,
    queries.bpe_round_trip,
    queries.length_bucket_batches,
    queries.document_shards,
]

if __name__ == "__main__":
    main(jobs={query.__name__: query for query in QUERIES})
