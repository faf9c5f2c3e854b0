"""Test the pipeline and every query on edge-case and empty tables. The spam and toxic texts are synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.cli import main
from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import QUERIES
from tallyhouse.llm.corpus import load
from tallyhouse.workspace import materialize_as_parquet
from tests.llm.support import generate_text, write_corpus

TOXIC_TEXT = "You are an idiot. You stupid moron."
CLEAN_DOCUMENTS = {
    1000: generate_text(1000, 200),
    1001: generate_text(1001, 9000),
    1002: "Short.",
}
BAD_DOCUMENTS_BY_STAGE = {
    "quality": {1003: "BUY!! NOW!! " * 40},
    "toxicity": {1004: f"{generate_text(1004, 150)} {TOXIC_TEXT}"},
    "near_duplicates": {
        1005: CLEAN_DOCUMENTS[1000],
        1006: CLEAN_DOCUMENTS[1000] + " postscript",
    },
}
DOCUMENT_QUERIES = [
    queries.toxicity_scores,
    queries.quality_scores,
    queries.host_quality_verdicts,
    queries.document_shards,
    queries.bpe_round_trip,
]
OTHER_QUERIES = [
    queries.embedding_neighbours,
    queries.page_texts,
    queries.length_bucket_batches,
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    def build_text(n):
        high_quality_text = f"{generate_text(n, 5 + n)} {TOXIC_TEXT * (n % 7 == 0)}"
        return (
            high_quality_text
            if n % 4
            else "!! ".join(generate_text(n, 4).upper().split() * 20)
        )

    texts = {n: build_text(n) for n in range(120)} | CLEAN_DOCUMENTS
    for bad_documents in BAD_DOCUMENTS_BY_STAGE.values():
        texts |= bad_documents
    documents = [(n, text, "en", f"s{n % 3}", len(text)) for n, text in texts.items()]
    documents += [
        documents[120],
        (2000, None),
        (2001, ""),
        (None, generate_text(2002, 50)),
    ]
    labels = [(n, int(n % 4 > 0), int(n % 7 == 0 < n % 4)) for n in range(120)]
    labels += [(1, 1, 0), (2000, None, None), (None, 0, 1)]
    other_tables = {
        "pages": [(1, None, "text")],
        "embeddings": [(0, [1.0]), (1, [2.0])],
    }
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=documents,
        labels=labels,
        **other_tables,
    )


def test_each_stage_drops_its_bad_documents_and_keeps_clean_ones(spark, odd_corpus):
    input_df = current_df = load(spark, odd_corpus, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        ids_before, current_df = {
            row.doc_id for row in current_df.collect()
        }, materialize_as_parquet(stage(spark, current_df, odd_corpus))
        ids_after = [row.doc_id for row in current_df.collect()]
        assert current_df.schema == input_df.schema and set(
            current_df.collect()
        ) <= set(input_df.collect())
        assert (ids_before - set(ids_after)) & set(range(1000, 2000)) == set(
            BAD_DOCUMENTS_BY_STAGE[name]
        )
    assert len(ids_after) == len(set(ids_after)) and None in ids_after
    sequences = pack_stage(spark, current_df, odd_corpus).collect()
    assert {row.doc_id for row in sequences} == set(ids_after)
    assert sum(row.n_tokens for row in sequences) == sum(
        len((row.text or "").split()) for row in current_df.collect()
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES + OTHER_QUERIES)
def test_no_rows_lost_with_nulls_duplicates_and_column_name_collisions(
    spark, odd_corpus, query
):
    document_count = load(spark, odd_corpus, "documents").count()
    expected_count = dict(zip(OTHER_QUERIES, [1, 1, document_count + 2])).get(
        query, document_count
    )
    assert len(query(spark, odd_corpus).collect()) == expected_count


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_cli_prints_query_results(spark, small_dir, capsys, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    main(
        ["formatted_conversations", small_dir, "--show", "1"],
        {query.__name__: query for query in QUERIES},
    )
    assert "<turn>" in capsys.readouterr().out
