import random
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallygrid.llm.flow import FlowNetwork
from tallygrid.llm.jobs import min_cost_resharding
from tallygrid.llm.sharding import Layout, allocate_capacities, plan_transfers, reshard
from tests.conftest import settings_changed
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    to_sorted_tuples,
    random_text,
    write_table,
)


def size_of(text) -> int:
    return len((text or "").encode()) + 1


def assert_contiguous_slots(rows) -> None:
    counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }


def test_reroutes_flow_to_minimize_cost():
    network = FlowNetwork()
    for tail, head in ("sa", "sb", "xt", "yt"):
        network.connect(tail, head, 1)
    costs = {"ax": 1, "ay": 2, "bx": 2, "by": 9}
    arcs = {name: network.connect(*name, cost=cost) for name, cost in costs.items()}
    network.saturate("s", "t")
    assert [name for name, arc in arcs.items() if arc.flow] == ["ay", "bx"]


@given(
    st.lists(st.integers(0, 10**15), max_size=9),
    st.lists(st.integers(1, 5), min_size=1, max_size=9),
)
def test_moves_only_excess_data_out_of_each_shard_and_zone(old_sizes, weights):
    capacities = allocate_capacities(sum(old_sizes), weights)
    zones = {shard: shard % 3 for shard in range(9)}
    transfers = plan_transfers(old_sizes, capacities, zones)
    sent_sizes = [
        sum(t.size for t in transfers if t.old == n) for n in range(len(old_sizes))
    ]
    assert sent_sizes == old_sizes
    assert [
        sum(t.size for t in transfers if t.new == n) for n in range(len(capacities))
    ] == capacities
    assert sum(t.size for t in transfers if t.old == t.new) == sum(
        map(min, old_sizes, capacities)
    )
    intra_zone_size = sum(
        min(sum(old_sizes[zone::3]), sum(capacities[zone::3])) for zone in range(3)
    )
    assert (
        sum(t.size for t in transfers if zones[t.old] == zones[t.new])
        == intra_zone_size
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="cannot hold"):
        plan_transfers([5, 5], [9])


def test_rejects_hive_partitioned_table(spark, tmp_path):
    documents(spark, [(1, "a")]).write.partitionBy("doc_id").parquet(
        str(tmp_path / "old")
    )
    with pytest.raises(ValueError, match="folder names"):
        Layout.of_files(spark, str(tmp_path / "old"))


def test_rewrites_only_split_files_and_supports_repeated_resharding(spark, tmp_path):
    source_dir = tmp_path / "old 100% é"
    source_dir.mkdir()
    rows = [
        {"doc_id": n % 700 or None, "text": f"{n:09}", **CONFLICTING_COLUMNS}
        for n in range(9000)
    ]
    for name, file_rows in zip("abc", (rows[:3000], rows[3000:8000], rows[8000:])):
        pq.write_table(
            pa.Table.from_pylist(file_rows),
            source_dir / f"{name}[1].parquet",
            row_group_size=500,
        )
    source_layout = Layout.of_files(spark, str(source_dir))

    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        balanced_layout = reshard(source_layout, [1, 1, 1], str(tmp_path / "even"))
    assert (
        balanced_layout.shards[0] == source_layout.shards[0]
        and balanced_layout.shards[2][0] == source_layout.shards[2][0]
    )
    assignments = sorted(
        (row.shard, row.slot, int(row.text)) for row in balanced_layout.read().collect()
    )
    expected_order = [*range(6000), *range(8000, 9000), *range(6000, 8000)]
    assert assignments == [
        (*divmod(position, 3000), row_index)
        for position, row_index in enumerate(expected_order)
    ]

    weighted_layout = reshard(
        Layout.load(spark, str(tmp_path / "even")), [1, 4], str(tmp_path / "again")
    )
    actual = weighted_layout.read().collect()
    assert_contiguous_slots(actual)
    assert Counter(row.shard for row in actual) == {0: 1800, 1: 7200}
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        [*row.values()][:3] for row in rows
    )


def test_resharding_job_balances_bytes_with_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        None,
        "",
        *["same"] * 400,
        *(random_text(rng, rng.randint(1, 80)) for _ in range(800)),
    ]
    write_table(tmp_path, "documents", doc_id=range(len(texts)), text=texts)
    rows = min_cost_resharding(spark, str(tmp_path)).collect()
    assert sorted(row[:4] for row in rows) == [
        (n, size_of(text), zlib.crc32((text or "").encode()), "bytes")
        for n, text in enumerate(texts)
    ]
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(16)
    ]
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 16] * 16, abs=max(map(size_of, texts))
    )


@pytest.mark.parametrize("rows", [[], [(1, "x" * 3_000_000), (1, None), (1, None)]])
def test_handles_fewer_rows_than_shards(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "old"))
    layout = reshard(
        Layout.of_files(spark, str(tmp_path / "old")), [1] * 8, str(tmp_path / "new")
    )
    actual = layout.read().collect()
    assert to_sorted_tuples(row[:2] for row in actual) == to_sorted_tuples(rows)
    assert_contiguous_slots(actual)


def test_reuses_source_files_only_for_plain_parquet_scans(spark, tmp_path):
    source_df = spark.range(6).selectExpr(
        "id AS doc_id", "string(id) AS text", "id % 2 AS half"
    )
    source_df.write.parquet(f"{tmp_path}/plain")
    source_df.write.partitionBy("half").parquet(f"{tmp_path}/nested")
    source_df.write.json(f"{tmp_path}/lines")
    plain_df, partitioned_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("plain", "nested")
    )

    assert all(
        f"{tmp_path}/plain/" in file for (file,) in Layout.of_rows(plain_df).shards
    )
    for df in (
        plain_df.where("doc_id > 3"),
        partitioned_df,
        spark.read.json(f"{tmp_path}/lines"),
    ):
        materialized_df = Layout.of_rows(df).read().drop("shard", "slot")
        assert sorted(materialized_df.collect()) == sorted(df.collect())
