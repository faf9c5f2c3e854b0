"""A quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Low-rank interactions let the effect of one feature depend on the others. For example, a small number of distinct words
is normal in a short text but indicates low quality in a long one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.batches import Words, hash_strings, limit_batch_bytes, sanitize_text
from tallyhouse.llm.learning import FactorisationMachine, SparseRows, sigmoid

WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**10
STRUCTURE_SLOTS = 2**5
NUM_FEATURES = WORD_BUCKETS + METADATA_BUCKETS + STRUCTURE_SLOTS

# Word shape patterns. The fraction of a text's words that match each pattern is a feature.
WORD_SHAPES = {
    "plain": r"^[(\"']?\pL[\p{Ll}\p{Lo}\pM'-]*[.,;:!?)\"']{0,2}$",
    "capitals": r"^\P{Ll}*\p{Lu}\P{Ll}*$",
    "without letters": r"^\PL+$",
    "with digits": r"\pN",
    "with symbols": r"[\pS#*%&@\\_]",
    "with a run of signs": r"[^\pL\pN\pM]{2}",
    "ends a sentence": r"[.?]$",
}


@dataclass(frozen=True)
class QualityModel:
    machine: FactorisationMachine
    metadata: Sequence[ColumnOrName]

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability that the whole text is of good quality. A null text is scored as an empty one."""
        model = self.machine

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(model.log_odds(extract_text_features(texts, metadata_buckets)))
            )

        return predict_quality(sanitize_text(text), _metadata_buckets(self.metadata))


def fit_quality(
    sample_df: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    rank: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on a bounded sample of ``text`` and ``label``, such as ``sample_training_data`` returns.

    Each ``metadata`` column is categorical, with null as a category of its own. Features are computed on the executors,
    at most ``NUM_FEATURES`` per row. If the sample is empty or has only one class, every text is scored with the
    smoothed fraction of positive labels.
    """
    limit_batch_bytes(sample_df.sparkSession)

    @F.arrow_udf(SparseRows.COLUMN_TYPE)
    def extract_features(texts: pa.Array, metadata_buckets: pa.Array) -> pa.Array:
        return extract_text_features(texts, metadata_buckets).to_arrow()

    features, labels = SparseRows.collect(
        sample_df, extract_features(sanitize_text("text"), _metadata_buckets(metadata))
    )
    return QualityModel(
        FactorisationMachine.fit(features, labels, NUM_FEATURES, rank, seed=seed),
        metadata,
    )


def extract_text_features(texts: pa.Array, metadata_buckets: pa.Array) -> SparseRows:
    """Return, per text, a unit-length hashed bag of lower-case words, one-hot metadata and structural features."""
    words = Words.of(texts)
    text_indices = np.arange(len(texts))
    word_buckets = (
        hash_strings(pc.utf8_lower(words.vocabulary)) % WORD_BUCKETS
    ).astype(np.int64)[words.codes]
    unigrams = SparseRows.summed(len(texts), words.owners, word_buckets)
    structure_features = _extract_structure_features(
        texts, words, word_buckets, unigrams
    )
    metadata_indices = metadata_buckets.flatten().to_numpy()
    structure_columns = (
        WORD_BUCKETS + METADATA_BUCKETS + np.arange(len(structure_features))
    )
    row_indices = np.concatenate(
        [
            unigrams.owners,
            np.repeat(text_indices, metadata_buckets.value_lengths()),
            np.tile(text_indices, len(structure_columns)),
        ]
    )
    col_indices = np.concatenate(
        [
            unigrams.columns,
            WORD_BUCKETS + metadata_indices,
            np.repeat(structure_columns, len(text_indices)),
        ]
    )
    values = np.concatenate(
        [
            np.sqrt(unigrams.values / words.counts[unigrams.owners]),
            np.ones(len(metadata_indices)),
            *structure_features,
        ]
    )
    order = np.argsort(row_indices, kind="stable")
    return SparseRows(len(texts), row_indices[order], col_indices[order], values[order])


def _extract_structure_features(
    texts: pa.Array, words: Words, word_buckets: np.ndarray, unigrams: SparseRows
) -> list[np.ndarray]:
    """Return word shape, repetition and length statistics for each text, scaled to lie mostly between 0 and 2."""
    word_counts = np.maximum(words.counts, 1)
    has_previous = np.diff(words.owners, prepend=-1) == 0
    previous_buckets = np.roll(word_buckets, 1)
    bigrams = SparseRows.summed(
        unigrams.count,
        words.owners[has_previous],
        (previous_buckets * WORD_BUCKETS + word_buckets)[has_previous],
    )
    shape_masks = (
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_SHAPES.values()
    )
    ratios = [
        *(
            words.mean_per_text(mask.to_numpy(zero_copy_only=False)[words.codes])
            for mask in shape_masks
        ),
        *(
            np.bincount(ngrams.owners, ngrams.values - 1, ngrams.count) / word_counts
            for ngrams in (unigrams, bigrams)
        ),
        words.mean_per_text(has_previous & (previous_buckets == word_buckets)),
    ]
    lengths = [
        words.counts,
        words.counts / (pc.count_substring(texts, "\n").to_numpy() + 1),
        words.mean_per_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
    ]
    return [2 * ratio for ratio in ratios] + [
        np.log1p(length) / 5 for length in lengths
    ]


def _metadata_buckets(metadata: Sequence[ColumnOrName]) -> Column:
    hashes = (F.xxhash64(F.lit(i), column) for i, column in enumerate(metadata))
    return F.array(
        *(F.pmod(hash_value, F.lit(METADATA_BUCKETS)) for hash_value in hashes)
    ).cast("array<bigint>")
