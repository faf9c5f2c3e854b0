"""Chat formatting: convert messages with typed parts into training text with a loss mask.

Each turn is serialized as ``<turn>role<body>content</turn>`` followed by a newline. Images, audio and documents are
replaced with numbered placeholders such as ``<image:1>``. Every ``<`` in a role or text is escaped as ``<\\``, so input
cannot inject a control token, even across two parts. Removing those backslashes restores the original text.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, fields
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import ColumnOrName, integer_divide
from tallyhouse.llm.batches import BATCH_BYTES, limit_batch_bytes, sanitize_text

# Per-turn overhead: three control tokens plus the role.
TOKENS_PER_TURN = 4
TURNS_PER_SECTION = 1024
CHARS_PER_PIECE = 1024**2
PIECE_SCHEMA = """conv_id bigint, section bigint, piece int, n_turns int, text string,
    loss_spans array<struct<start: bigint, end: bigint>>,
    attachments array<struct<number: int, type: string, uri: string, start: bigint, tokens: bigint>>,
    attachment_tokens bigint, expanded_tokens bigint"""

_TURN_PATTERN = re.compile(r"<turn>(.*?)<body>(.*?)</turn>\n", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("<", "<\\")


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the role and content of each turn in formatted text. Placeholders are left in the content."""
    for match in _TURN_PATTERN.finditer(formatted_text):
        yield unescape(match[1]), unescape(match[2])


def count_words(text: str) -> int:
    return len(text.split())


@dataclass(frozen=True)
class TokenRates:
    """A model's token cost for each part type. An attachment of unknown size counts as one unit."""

    count_text: Callable[[str], int] = count_words
    image_patch_pixels: int = 28
    per_audio_second: int = 25
    per_document_page: int = 256


@dataclass(frozen=True)
class Text:
    text: str | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_text(self)


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_image(self)


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_audio(self)


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None

    def accept(self, visitor: "Flattener") -> None:
        visitor.visit_document(self)


PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


class Flattener:
    """Visitor that serializes turns in order, recording loss spans and attachments."""

    def __init__(self, rates: TokenRates, trained_role: str):
        self._rates = rates
        self._trained_role = trained_role
        self._chunks = []
        self._loss_spans = []
        self._attachments = []
        self._is_trained = False
        self.turns = self.length = self._text_tokens = 0

    def add_turn(self, role: str | None, parts: list[dict | None] | None) -> None:
        self._is_trained = role == self._trained_role
        self._write(f"<turn>{escape(role or '')}<body>")
        for part in filter(None, parts or []):
            part_cls = PART_TYPES.get(part["type"], Text)
            part_cls(*(part.get(field.name) for field in fields(part_cls))).accept(self)
        self._write("</turn>\n")
        self.turns += 1

    def visit_text(self, part: Text) -> None:
        start = self.length
        self._write(escape(part.text or ""))
        self._text_tokens += self._rates.count_text(self._chunks[-1])
        if self._is_trained and part.text:
            self._loss_spans.append((start, self.length))

    def visit_image(self, part: Image) -> None:
        patch_size = self._rates.image_patch_pixels
        self._attach(
            "image",
            part.uri,
            math.ceil(_size(part.width) / patch_size)
            * math.ceil(_size(part.height) / patch_size),
        )

    def visit_audio(self, part: Audio) -> None:
        self._attach(
            "audio",
            part.uri,
            math.ceil(_size(part.seconds) * self._rates.per_audio_second),
        )

    def visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            math.ceil(_size(part.pages)) * self._rates.per_document_page,
        )

    def result(self) -> dict:
        attachment_tokens = sum(
            attachment["tokens"] for attachment in self._attachments
        )
        return {
            "n_turns": self.turns,
            "text": "".join(self._chunks),
            "loss_spans": self._loss_spans,
            "attachments": self._attachments,
            "attachment_tokens": attachment_tokens,
            "expanded_tokens": TOKENS_PER_TURN * self.turns
            + self._text_tokens
            + attachment_tokens,
        }

    def _attach(self, part_type: str, uri: str | None, num_tokens: int) -> None:
        number = len(self._attachments) + 1
        self._attachments.append(
            {
                "number": number,
                "type": part_type,
                "uri": uri,
                "start": self.length,
                "tokens": num_tokens,
            }
        )
        self._write(f"<{part_type}:{number}>")

    def _write(self, text: str) -> None:
        self._chunks.append(text)
        self.length += len(text)


def text_parts(text: ColumnOrName) -> Column:
    """Build the ``parts`` array for a plain-text message. Null text is treated as empty."""
    return F.array(
        F.struct(F.lit("text").alias("type"), sanitize_text(text).alias("text"))
    )


def section_index(
    turn: ColumnOrName, turns_per_section: int = TURNS_PER_SECTION
) -> Column:
    return integer_divide(turn, turns_per_section)


def format_conversations(
    messages_df: DataFrame,
    rates: TokenRates = TokenRates(),
    trained_role: str = "assistant",
    turns_per_section: int = TURNS_PER_SECTION,
    chars_per_piece: int = CHARS_PER_PIECE,
) -> DataFrame:
    """Format ``messages_df`` (``conv_id``, ``turn``, ``role``, ``parts``) as rows with ``PIECE_SCHEMA``.

    Each part is a struct with ``type`` and that type's fields in ``PART_TYPES``. ``loss_spans`` are half-open code
    point ranges in ``text`` that cover the text parts of ``trained_role``. ``expanded_tokens`` is the sequence length
    after each placeholder is replaced with its attachment's tokens.

    A typical conversation produces one row. Very long ones are split at turn boundaries: first by turn number into
    sections that can be formatted in parallel, then into pieces of about ``chars_per_piece``. A section's pieces are
    contiguous and ordered within their partition, and placeholder numbering restarts in each piece.

    All messages are kept, including duplicates. Ties on ``turn`` are broken by role and parts, and null turns come
    last, in a null section. Null roles, parts and text are treated as empty, unknown part types are treated as text,
    and messages with a null ``conv_id`` form a single conversation.
    """
    limit_batch_bytes(messages_df.sparkSession)
    schema = StructType.fromDDL(PIECE_SCHEMA)
    to_pieces = partial(
        _generate_pieces,
        start_piece=partial(Flattener, rates, trained_role),
        chars_per_piece=chars_per_piece,
    )
    section = section_index("turn", turns_per_section).alias("section")
    return (
        messages_df.select(
            F.col("conv_id").cast("bigint"), section, "turn", "role", "parts"
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
        .mapInArrow(
            lambda batches: _to_record_batches(
                to_pieces(batches), to_arrow_schema(schema)
            ),
            schema,
        )
    )


def _generate_pieces(
    batches: Iterator[pa.RecordBatch], start_piece: partial, chars_per_piece: int
) -> Iterator[dict]:
    messages = (message for batch in batches for message in batch.to_pylist())
    for (conv_id, section), turns in groupby(
        messages, itemgetter("conv_id", "section")
    ):
        # Both loops share one iterator: the outer loop reads a piece's first turn and the inner loop reads the rest.
        for piece_index, turn in enumerate(turns):
            piece = start_piece()
            while turn:
                piece.add_turn(turn["role"], turn["parts"])
                turn = next(turns, None) if piece.length < chars_per_piece else None
            yield {
                "conv_id": conv_id,
                "section": section,
                "piece": piece_index,
            } | piece.result()


def _to_record_batches(
    pieces: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_chars = [], 0
    for piece in pieces:
        buffer.append(piece)
        buffered_chars += len(piece["text"])
        if buffered_chars >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _size(value: float | None) -> float:
    """Return the given dimension, duration or page count, or 1 if it is null or out of range."""
    return value if value is not None and 0 < value < 2**31 else 1
