"""Helpers for passing text to Python in Arrow batches and for vectorized tokenization of those batches."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024**2


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured. Text processing uses many times the input size in memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def sanitize_text(text: ColumnOrName) -> Column:
    """Make ``text`` safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens of a batch of texts, in text order. Expensive work runs once per vocabulary entry."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each token
    owners: np.ndarray  # source text index of each token
    counts: np.ndarray  # token count of each text

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace. ``texts`` must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        is_nonempty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
        text_indices = pc.list_parent_indices(token_lists).to_numpy()[is_nonempty]
        return cls(
            encoded.dictionary,
            token_ids[is_nonempty],
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def mean_per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``token_values`` for each text, or 0 for a text with no tokens."""
        return np.bincount(self.owners, token_values, len(self.counts)) / np.maximum(
            self.counts, 1
        )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each running 64-bit sequence hash with its next value."""
    mixed = (hashes ^ values) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(32))


def start_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with lengths ``counts`` (an exclusive prefix sum)."""
    return np.cumsum(counts) - counts
