from collections import Counter

import pyarrow.parquet as pq
import pytest

from rosterfold.llm.sharding import assign_shards, write_shards
from tests.build import df_from_tuples
from tests.compare import assert_same_rows, rows
from tests.llm import corpus

GROUP_SIZES = {"hot": 1700, "a": 500, "b": 333, None: 90, "rare": 5}


@pytest.fixture
def mixture(spark):
    sources = [source for source, size in GROUP_SIZES.items() for _ in range(size)]
    return df_from_tuples(spark, "doc_id long, source string", list(enumerate(sources)))


def assert_shards_balanced_and_contiguous(result: list[dict], num_shards: int) -> None:
    slots = [
        sorted(r["slot"] for r in result if r["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert sum(map(len, slots)) == len(result)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)


def test_shards_and_shard_prefixes_preserve_source_proportions(mixture):
    result = rows(assign_shards(mixture, 16))
    assert_shards_balanced_and_contiguous(result, 16)
    shard_counts = Counter((row["shard"], row["source"]) for row in result)
    prefix_counts = Counter(
        (row["shard"], row["source"]) for row in result if row["slot"] < 40
    )
    for source, size in GROUP_SIZES.items():
        assert all(
            abs(shard_counts[shard, source] - size / 16) < 3 for shard in range(16)
        )
        assert all(
            abs(prefix_counts[shard, source] - 40 * size / len(result)) < 3
            for shard in range(16)
        )


def test_order_depends_on_seed_not_partitioning(mixture, configure):
    baseline = rows(assign_shards(mixture, 7, seed=1))
    configure({"spark.sql.shuffle.partitions": 3})
    assert_same_rows(rows(assign_shards(mixture.repartition(5), 7, seed=1)), baseline)
    baseline_shards = {row["doc_id"]: row["shard"] for row in baseline}
    reseeded = rows(assign_shards(mixture, 7, seed=2))
    assert (
        sum(baseline_shards[row["doc_id"]] == row["shard"] for row in reseeded)
        < len(baseline) / 4
    )


def test_null_and_duplicate_rows_get_distinct_slots(spark):
    input_rows = [(None, None), (None, None), (1, "a"), (1, "a"), (2, None)]
    input_df = corpus.with_clashing_columns(
        df_from_tuples(spark, "doc_id long, source string", input_rows)
    )
    for num_shards in (2, 16):
        result = rows(assign_shards(input_df, num_shards))
        assert Counter((row["doc_id"], row["source"]) for row in result) == Counter(
            input_rows
        )
        assert_shards_balanced_and_contiguous(result, num_shards)
        corpus.assert_keeps_clashing_columns(result, {"shard", "slot"})


def test_written_shards_read_back_in_slot_order(mixture, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(mixture, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(876))
