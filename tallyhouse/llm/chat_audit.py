"""Round-trip audit: parse formatted conversations and compute digests to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.chat import (
    format_conversations,
    parse_turns,
    section_index,
    text_parts,
    unescape,
)
from tallyhouse.operators.joins import broadcast_if_small, lookup_join
from tallyhouse.workspace import materialize

DIGEST_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""

_ROWS_PER_BATCH = 4096


def audit_formatting(conversations_df: DataFrame) -> DataFrame:
    """Format plain-text conversations (``conv_id``, ``turn``, ``role``, ``text``) and compute digests of each result.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_sha256`` and
    ``loss_chars`` cover the unescaped text under the loss mask. SHA-256 is sequential, so multi-section conversations
    need a second shuffle to stream through a single task. All other conversations skip that shuffle.
    """
    messages_df = conversations_df.select(
        "conv_id", "turn", "role", text_parts("text").alias("parts")
    )
    long_ids_df = broadcast_if_small(
        materialize(
            messages_df.where(~section_index("turn").eqNullSafe(0))
            .select("conv_id")
            .distinct()
        )
    )
    short_df, long_df = (
        format_conversations(
            lookup_join(messages_df, long_ids_df, ["conv_id"], how, nulls_match=True)
        )
        for how in ("left_anti", "left_semi")
    )
    sorted_long_df = long_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "piece"
    )
    return _compute_digests(short_df).unionByName(_compute_digests(sorted_long_df))


def _compute_digests(pieces_df: DataFrame) -> DataFrame:
    """Return one digest row per conversation. Its pieces must be contiguous and ordered within one partition."""
    schema = StructType.fromDDL(DIGEST_SCHEMA)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (piece for batch in batches for piece in batch.to_pylist())
        digests = (
            {"conv_id": conv_id} | _digest_conversation(group)
            for conv_id, group in groupby(rows, itemgetter("conv_id"))
        )
        while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, to_arrow_schema(schema))

    return pieces_df.select("conv_id", "text", "loss_spans").mapInArrow(
        digest_partition, schema
    )


def _digest_conversation(pieces: Iterator[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for piece in pieces:
        counts["formatted_chars"] += len(piece["text"])
        for role, content in parse_turns(piece["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            counts["n_turns"] += 1
        for span in piece["loss_spans"]:
            loss_text = unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            counts["loss_chars"] += len(loss_text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
