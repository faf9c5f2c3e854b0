import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.quality_rules import fit_beta_prior, evaluate_quality_by_host
from tests.llm.support import generate_text
from tests.support import assert_same_rows, create_df, read_table_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_expected_quality(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_word_count = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    metrics = (
        len(words),
        len("".join(words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated_word_count,
    )
    return *metrics, len(words) < 20 or 100 * repeated_word_count > 30 * len(words)


def test_quality_metrics_match_reference_implementation(spark, small_dir):
    rng = random.Random(5)
    texts = [row["text"] for row in read_table_rows(small_dir, "documents")]
    texts += [
        None,
        "",
        " \n \n",
        "a\n\na\na \n\x0b\n\x0b",
        "a\xa0b\x1c 🙂 <#>",
        "x " * 8,
        "x " * 9,
        "x " * 9,
    ]
    texts += [" ".join(rng.choices("ab", k=length)) for length in range(60)] + [
        generate_text(1, 30_000) * 2
    ]
    quality_df = evaluate_quality_by_host(
        create_df(
            spark, DOCUMENT_SCHEMA, [(n, text, "host") for n, text in enumerate(texts)]
        )
    )
    expected = [
        (n, *compute_expected_quality(text or "")) for n, text in enumerate(texts)
    ]
    assert_same_rows(quality_df.drop("kept", "host", "host_failure_rate"), expected)


def test_drops_all_documents_from_bad_host_but_smooths_small_host_failure_rate(spark):
    fail_pass_counts = {"spam": (90, 10), "tiny": (2, 1), None: (90, 10)} | {
        f"h{n}": (n % 4, 20) for n in range(30)
    }
    documents = []
    for host, (num_failing, num_passing) in fail_pass_counts.items():
        documents += [("", host)] * num_failing + [
            (generate_text(1, 40), host)
        ] * num_passing
    results = evaluate_quality_by_host(
        create_df(
            spark, DOCUMENT_SCHEMA, [(n, *row) for n, row in enumerate(documents)]
        )
    ).collect()
    assert len(results) == len(documents)
    assert all(
        row.kept == (not row.base_failed and row.host != "spam") for row in results
    )
    failure_rates = {row.host: row.host_failure_rate for row in results}
    assert (
        failure_rates["spam"] > 0.8
        and failure_rates["tiny"] < 0.4
        and failure_rates[None] is None
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    document_counts = rng.integers(1, 60, size=20_000)
    failure_counts = rng.binomial(
        document_counts, rng.beta(3, 12, size=len(document_counts))
    )
    prior = fit_beta_prior(
        create_df(
            spark,
            "documents bigint, failures bigint",
            zip(document_counts.tolist(), failure_counts.tolist()),
        )
    )
    assert prior == pytest.approx((0.2, 15), rel=0.1)
