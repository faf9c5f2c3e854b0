import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tallyhouse.llm.corpus import load
from tallyhouse.llm.queries import document_shards
from tallyhouse.llm.sharding import assign_kd_shards, write_shards
from tests.support import NO_COALESCE_CONF, create_df, settings, read_table_rows


def validate_and_group_shards(rows, num_shards):
    """Assert that slots are contiguous and shard byte sizes are balanced, then return the rows grouped by shard."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert sorted(rows_by_shard) == list(range(num_shards))
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(sum(row.size for row in shard_rows) - mean_shard_size) <= max_row_size
        )
    return rows_by_shard.values()


def test_partitions_grid_into_square_shards_of_target_size(spark):
    grid_df = create_df(
        spark,
        "doc_id int, x int, y double, bytes int",
        [(n, n % 20, n // 20 * 1e6, 10) for n in range(400)],
    )
    rows = assign_kd_shards(
        grid_df, "bytes", ["x", "y"], target_bytes=1000, keep=["doc_id", "x", "y"]
    ).collect()
    assert all(
        len({(row.x // 10, row.y // 1e7) for row in shard_rows}) == 1
        for shard_rows in validate_and_group_shards(rows, 4)
    )


def test_shards_stay_balanced_with_skewed_keys_oversized_group_and_edge_case_rows(
    spark,
):
    rng = random.Random(2)
    rows = [(n, "copy", "hot", 1.0, 30) for n in range(600)]
    for n in range(600, 1400):
        rows.append(
            (
                n,
                str(n // 2),
                rng.choice(["hot", "a", None]),
                rng.random(),
                rng.randint(1, 40),
            )
        )
    rows += [
        (None, None, None, math.nan, None),
        (-1, "x", "a", math.inf, 90),
        *[(-2, "y", "b", None, 5)] * 2,
    ]
    input_df = create_df(
        spark, "doc_id bigint, text string, source string, x double, size int", rows
    )
    with settings(spark, NO_COALESCE_CONF):
        assignments = assign_kd_shards(
            input_df,
            "size",
            ["source", "x"],
            shards=5,
            group="text",
            keep=["doc_id", "text"],
        ).collect()
    assert Counter(row.doc_id for row in assignments) == Counter(row[0] for row in rows)
    shard_count_by_text = Counter(
        text
        for shard_rows in validate_and_group_shards(assignments, 5)
        for text in {row.text for row in shard_rows}
    )
    assert [
        text for text, shard_count in shard_count_by_text.items() if shard_count > 1
    ] == ["copy"]


def test_manifest_and_shard_files_match_source_documents(spark, small_dir, tmp_path):
    manifest_df = document_shards(spark, small_dir)
    rows = manifest_df.collect()
    validate_and_group_shards(rows, 8)
    content_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content), "bytes")
        for doc_id, content in content_by_id.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)

    write_shards(
        load(spark, small_dir, "documents"), manifest_df, str(tmp_path / "shards")
    )
    files = sorted(tmp_path.glob("shards/*/*.parquet"))
    written_contents = [
        text.encode()
        for path in files
        for text in pq.read_table(path)["text"].to_pylist()
    ]
    assert len(files) == 8 and written_contents == [
        content_by_id[row.doc_id] for row in sorted(rows, key=lambda row: row[4:6])
    ]
