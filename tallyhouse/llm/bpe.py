"""Streaming byte-level BPE encoder with bounded lookahead, and the matching decoder.

Later input can only change earlier tokens within a distance determined by the merge list (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers that much input and emits the rest, so its state
has a constant size even within a million-character word.
"""

import codecs
import json
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import limit_batch_bytes, sanitize_text

# Byte-level pre-tokenization pattern: contractions, and runs of letters, digits, other symbols or whitespace.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Letters and digits added after Unicode 16.0. The tokenizers library still classifies them as other symbols.
NEWER_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

CHUNK_SIZE = 16384
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_CHARS = 48

_NO_MERGE = 2**31
_NEWER_CHAR_RANGES = regex.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS
)
_WORD_PATTERN = regex.compile(
    regex.sub(r"\\p\{.\}", rf"[\g<0>--[{_NEWER_CHAR_RANGES}]]", WORD), regex.VERSION1
)
# Fast path: excluding those ranges is slow, and unnecessary when every code point in the text is below them.
_LOW_WORD = regex.compile(WORD)
_HIGH_CODE_POINT = regex.compile(f"[{_NEWER_CHAR_RANGES[0]}-\U0010ffff]")


class Tokenizer:
    """The vocabulary and merge list of a byte-level BPE tokenizer."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        special_tokens: dict[str, int],
    ):
        self.specials = special_tokens
        self.lookahead = compute_lookahead_bytes(merges)
        id_to_token = {token_id: token for token, token_id in ids.items()}
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self.tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        self._byte_ids = [ids[bytes([byte])] for byte in range(256)]
        self._merged_ids = [ids[left + right] for left, right in merges]
        self._ranks: list[dict[int, int]] = [{} for _ in self.tokens]
        for rank, (left, right) in enumerate(merges):
            self._ranks[ids[left]][ids[right]] = rank

    @classmethod
    def from_file(cls, path: str) -> "Tokenizer":
        """Load a JSON file in the tokenizers library's format. Executors don't need access to the file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        # The format maps printable bytes to their Latin-1 characters, and the rest, in order, to U+0100 onwards.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(
                (byte for byte in range(256) if byte not in printable), start=0x100
            )
        )

        def to_bytes(token: str) -> bytes:
            return token.translate(unicode_to_byte).encode("latin-1")

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        ids = {
            to_bytes(token): token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in special_tokens
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            ids,
            [(to_bytes(left), to_bytes(right)) for left, right in pairs],
            special_tokens,
        )

    def merge(self, window: bytes) -> list[int]:
        """Encode ``window`` as a complete word by repeatedly merging the lowest-rank pair, leftmost first."""
        pair_ranks = self._ranks
        ids = [self._byte_ids[byte] for byte in window]
        ranks = [
            pair_ranks[left].get(right, _NO_MERGE) for left, right in pairwise(ids)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            pos = ranks.index(min_rank)
            del ids[pos], ranks[pos]
            ids[pos] = merged_id = self._merged_ids[min_rank]
            if pos:
                ranks[pos - 1] = pair_ranks[ids[pos - 1]].get(merged_id, _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = pair_ranks[merged_id].get(ids[pos + 1], _NO_MERGE)
        return ids


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    New input can consume the last token as the left side of a merge. That changes the preceding token's right
    neighbour, which only affects a later merge whose right side starts with the consumed token, and so on leftwards.
    The lookahead is the length of the longest such chain, measured in bytes of the merges' left sides.
    """
    rank_by_token = {left + right: rank for rank, (left, right) in enumerate(merges)}
    chain_bytes: dict[bytes, int] = {}
    for rank, (left, right) in enumerate(merges):
        if max(rank_by_token.get(left, -1), rank_by_token.get(right, -1)) > rank:
            raise ValueError(
                f"Merge {rank} uses a token that a later merge makes, so no lookahead may suffice."
            )
        right_chain_bytes = max(
            chain_bytes.get(right[:end], 0) for end in range(1, len(right) + 1)
        )
        chain_bytes[left] = max(chain_bytes.get(left, 0), right_chain_bytes + len(left))
    return max(chain_bytes.values(), default=0)


class Encoder:
    """Incrementally encodes arbitrarily chunked text into token ids packed as native 32-bit integers.

    Between chunks it buffers any possible prefix of a special token, the end of the last word, and the bytes of that
    word whose tokens are not yet stable. Encodings of short words are memoized in a bounded cache.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        special_tokens = sorted(tokenizer.specials, key=len, reverse=True)
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._special_chars = len(special_tokens[0]) if special_tokens else 1
        self._window_bytes = 2 * tokenizer.lookahead + max(map(len, tokenizer.tokens))
        self._words = _WordCache(self._close_word)
        self._unscanned = ""
        self._word_end = ""
        self._unstable = b""

    def encode(self, text: str) -> bytes:
        offsets = range(0, len(text), CHUNK_SIZE)
        return b"".join(
            [
                self.feed(
                    text[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(text)
                )
                for start in offsets
            ]
        )

    def feed(self, chunk: str, is_last: bool = False) -> bytes:
        """Consume ``chunk`` and return the ids that are now stable. The last chunk resets the encoder for reuse."""
        text = self._unscanned + chunk
        safe_end = len(text) if is_last else len(text) - self._special_chars + 1
        output, pos = [], 0
        for match in self._special.finditer(text):
            if match.start() >= safe_end:
                break
            output.append(self._feed_words(text[pos : match.start()], is_last=True))
            output.append(_pack_ids([self._tokenizer.specials[match[0]]]))
            pos = match.end()
        safe_end = max(safe_end, pos)
        self._unscanned = text[safe_end:]
        return b"".join([*output, self._feed_words(text[pos:safe_end], is_last)])

    def _feed_words(self, text: str, is_last: bool) -> bytes:
        text = self._word_end + text
        words = (_WORD_PATTERN if _HIGH_CODE_POINT.search(text) else _LOW_WORD).findall(
            text, concurrent=False
        )
        self._word_end = words.pop() if words and not is_last else ""
        if len(self._word_end) == 1 and words[-1:] == ["'"]:
            self._word_end = (
                words.pop() + self._word_end
            )  # The next chunk may complete a contraction.
        output = [self._close_word(words.pop(0))] if words and self._unstable else []
        output += map(self._words.__getitem__, words)
        if len(self._word_end) > MAX_CACHED_WORD_CHARS:
            # Two characters of context are enough for the pattern to resume matching the same run.
            output.append(self._extend_word(self._word_end[:-2]))
            self._word_end = self._word_end[-2:]
        return b"".join(output)

    def _extend_word(self, text: str) -> bytes:
        """Slide a window over the word, emitting tokens that end at least ``lookahead`` bytes before the window does."""
        buffer = self._unstable + text.encode()
        start = 0
        stable_ids = []
        while len(buffer) - start > self._window_bytes:
            stable_end = start + self._window_bytes - self._tokenizer.lookahead
            for token_id in self._tokenizer.merge(
                buffer[start : start + self._window_bytes]
            ):
                end = start + len(self._tokenizer.tokens[token_id])
                if end > stable_end:
                    break
                stable_ids.append(token_id)
                start = end
        self._unstable = buffer[start:]
        return _pack_ids(stable_ids) if stable_ids else b""

    def _close_word(self, text: str) -> bytes:
        encoded_prefix = self._extend_word(text)
        remainder, self._unstable = self._unstable, b""
        return encoded_prefix + _pack_ids(self._tokenizer.merge(remainder))


class Decoder:
    """Incrementally decodes arbitrarily chunked token ids, buffering up to three bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD. Null and out-of-vocabulary ids are skipped.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokens = pa.array(tokenizer.tokens, pa.binary())
        self._unfinished = b""

    def decode(self, ids: np.ndarray) -> str:
        offsets = range(0, len(ids), CHUNK_SIZE)
        return "".join(
            [
                self.feed(
                    ids[start : start + CHUNK_SIZE], start + CHUNK_SIZE >= len(ids)
                )
                for start in offsets
            ]
        )

    def feed(self, ids: np.ndarray, is_last: bool = False) -> str:
        tokens = self._tokens.take(ids[(ids >= 0) & (ids < len(self._tokens))])
        # An Arrow array stores its values contiguously in its data buffer.
        buffer = (
            self._unfinished
            + tokens.buffers()[2].to_pybytes()[: tokens.total_values_length]
        )
        text, consumed = codecs.utf_8_decode(buffer, "replace", is_last)
        self._unfinished = buffer[consumed:]
        return text


def encode_texts(
    df: DataFrame, tokenizer: Tokenizer, text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Tokenize the ``text`` column into the ``ids`` column without truncation. Null or empty text gives an empty array.

    Special token strings in the text are encoded as those tokens, and no extra tokens are added. Does not shuffle.
    """
    limit_batch_bytes(df.sparkSession)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer)
        for texts in batches:
            packed_ids = [encoder.encode(value) for value in texts.to_pylist()]
            offsets = (
                np.cumsum([0, *map(len, packed_ids)]) // np.dtype(np.int32).itemsize
            )
            yield pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed_ids), np.int32)
            )

    return df.withColumn(ids, bpe_encode(sanitize_text(text)))


def decode_ids(
    df: DataFrame, tokenizer: Tokenizer, ids: str = "ids", text: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column, keeping special tokens. A null array gives an empty string."""
    limit_batch_bytes(df.sparkSession)
    decoder = Decoder(tokenizer)

    @F.arrow_udf("string")
    def bpe_decode(id_lists: pa.Array) -> pa.Array:
        texts = [
            decoder.decode(row.values.drop_null().to_numpy()) if row.is_valid else ""
            for row in id_lists
        ]
        return pa.array(texts, pa.string())

    return df.withColumn(text, bpe_decode(ids))


class _WordCache(dict):
    """Memoizes a function's results for short words. The whole cache is cleared when it is full."""

    def __init__(self, encode_word):
        self._function = encode_word

    def __missing__(self, word: str) -> bytes:
        value = self._function(word)
        if len(word) <= MAX_CACHED_WORD_CHARS:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ["dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"],
    )
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("single_word", "lstrip", "rstrip")
    ]
    return (
        model.get("type", "BPE") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported)
    )
