"""Rule-based document quality filters, and host-level filtering by the failure rate of each host's documents.

The raw failure rate is noisy for hosts with few documents, so it is shrunk toward a beta prior estimated from all
hosts (empirical Bayes). Only Spark's built-in functions are used, and no text is shuffled.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column, let
from tallyhouse.operators.joins import with_group_aggregates
from tallyhouse.workspace import materialize_as_parquet

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 8
# Bounds on the prior's weight, as a pseudo-count of documents. The lower bound protects hosts with one or two
# documents, and the upper bound lets a large host's own rate dominate even when all other hosts have similar rates.
PRIOR_STRENGTH_BOUNDS = (4.0, 200.0)


@dataclass(frozen=True)
class QualityRules:
    """The first two rules reject a document. Good texts can fail the others, so those only affect the host's rate."""

    min_words: int = 20
    max_repeated_percent: int = 30
    max_symbol_percent: int = 10
    max_mean_word_chars: int = 20
    min_words_per_duplicate_line: int = 20
    max_host_failure_rate: float = 0.6

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeated_percent * n_words
        )

    def any_failed(self) -> Column:
        n_words = F.col("n_words")
        word_chars = F.col("word_chars")
        return (
            self.base_failed()
            | (100 * F.col("n_symbols") > self.max_symbol_percent * word_chars)
            | (word_chars > self.max_mean_word_chars * n_words)
            | (n_words < self.min_words_per_duplicate_line * F.col("n_dup_lines"))
        )


class BetaPrior(NamedTuple):
    mean: float
    strength: float


def evaluate_quality_by_host(
    documents_df: DataFrame,
    host: ColumnOrName = "source",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return ``text_metrics``, the host failure rate and ``kept`` for each row of ``documents_df`` (``doc_id``, ``text``).

    ``kept`` is false if ``base_failed`` is true or ``host_failure_rate`` exceeds the limit. A null text has no words.
    A document with a null host is evaluated on the base rules only. Duplicate rows and null ids count as normal rows.
    """
    metrics_df = documents_df.select(
        "doc_id", as_column(host).alias("host"), F.inline(F.array(text_metrics("text")))
    )
    flagged_df = materialize_as_parquet(metrics_df).withColumns(
        {"base_failed": rules.base_failed(), "failed": rules.any_failed()}
    )
    aggregates = {"documents": F.count("*"), "failures": F.count_if("failed")}
    host_stats_df = (
        flagged_df.dropna(subset=["host"])
        .groupBy("host")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    prior = fit_beta_prior(host_stats_df)
    posterior_mean = (F.col("failures") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    failure_rate = F.when(F.col("host").isNotNull(), posterior_mean)
    passes_filters = ~F.col("base_failed") & F.coalesce(
        failure_rate <= rules.max_host_failure_rate, F.lit(True)
    )
    return with_group_aggregates(
        flagged_df, ["host"], aggregates, salt_by="doc_id"
    ).select(
        "doc_id",
        *metrics_df.columns[2:],
        "base_failed",
        passes_filters.alias("kept"),
        "host",
        failure_rate.alias("host_failure_rate")
    )


def fit_beta_prior(host_stats_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' ``failures`` and ``documents`` counts by the method of moments.

    The variance of the true rates is the observed variance minus the sampling variance expected for the host sizes.
    Hosts are weighted equally, so the largest cannot dominate the prior.
    """
    failure_rate = F.col("failures") / F.col("documents")
    mean, variance, mean_inverse_size = host_stats_df.agg(
        F.avg(failure_rate), F.var_pop(failure_rate), F.avg(1 / F.col("documents"))
    ).first()
    min_strength, max_strength = PRIOR_STRENGTH_BOUNDS
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, max_strength)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_strength), max_strength)
            if correlation > 0
            else max_strength
        ),
    )


def text_metrics(text: ColumnOrName) -> Column:
    """Return a struct of counts over the whole text.

    ``n_words`` counts words, split on ASCII whitespace, and ``word_chars`` their code points. ``n_symbols`` counts
    matches of ``SYMBOL_PATTERN``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by n-grams of ``NGRAM_SIZE`` words that occur more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def compute_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": let(_word_ngrams(words), _count_words_in_repeated_ngrams),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return let(F.regexp_extract_all(text, F.lit(WORD), 0), compute_metrics)


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - NGRAM_SIZE + 1, F.lit(0))
    )
    return F.transform(
        start_words, lambda _, i: F.concat_ws(" ", F.slice(words, i + 1, NGRAM_SIZE))
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams in ``windows``.

    Sorting makes duplicates adjacent. Most texts have none, so a hash-based check first lets them skip the sort.
    """
    indexed_ngrams = F.transform(
        windows, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("start"))
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        # To avoid counting overlaps twice, stop each n-gram at the next start; ``least`` skips the null after the last.
        span_lengths = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(NGRAM_SIZE)),
        )
        return F.aggregate(span_lengths, F.lit(0), lambda acc, x: acc + x)

    return F.when(
        _count_duplicates(windows) > 0,
        let(
            let(F.sort_array(indexed_ngrams), find_duplicate_starts),
            count_covered_words,
        ),
    ).otherwise(0)


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))
