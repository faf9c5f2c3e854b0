"""Helpers for building small synthetic corpora."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

ID, TEXT = pa.int64(), pa.string()
CORPUS_COLUMNS = {
    "documents": {
        "doc_id": ID,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": ID,
    },
    "labels": {"doc_id": ID, "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": ID, "url": TEXT, "html": TEXT},
    "conversations": {"conv_id": ID, "turn": ID, "role": TEXT, "text": TEXT},
    "embeddings": {"vec_id": ID, "embedding": pa.list_(pa.float32())},
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """id label labels score held_out predicted host paths size shard slot group row point digest copies class_id
    n_tokens bucket ids rank is_query places parts section n_words kept features order""".split()


def write_corpus(folder, **tables):
    """Write each table as Parquet from tuples (empty by default), adding the ``CONFLICTING_COLUMN_NAMES`` columns."""
    for name, columns in CORPUS_COLUMNS.items():
        rows = [
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra") | dict(zip(columns, row))
            for row in tables.get(name, [])
        ]
        schema = pa.schema(columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, TEXT))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def generate_text(seed, num_words):
    """Generate synthetic sentences. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0
