"""Change the number or sizes of a corpus's shards while moving as few bytes as possible.

A shard is a list of Parquet files. Given the old shard sizes and the new capacities, a minimum-cost
flow determines how many bytes to transfer between shards. Each transfer is one contiguous block of
rows, and only files that span a block boundary are rewritten. The text is never shuffled.

A row's size is the UTF-8 length of its `text` (0 if null) plus 1. No other column is inspected, so
null or duplicate ids and rows need no special handling. Rows are never split, so a shard can
deviate from its capacity by up to half a row per block boundary.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    format_string,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from tallygrid.llm.flow import FlowNetwork
from tallygrid.llm.frames import stage, unpack_row
from tallygrid.operators.joins import lookup_join
from tallygrid.sources.scratch import scratch_scope

# Number of rows per window partition when computing cumulative sums within a file.
_ROWS_PER_CHUNK = 1024


class Transfer(NamedTuple):
    """An assignment of `size` bytes from shard `old` to shard `new`."""

    old: int
    new: int
    size: int


def row_size(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class Layout:
    """The ordered list of files in each shard."""

    spark: SparkSession
    schema: StructType
    shards: Sequence[Sequence[str]]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> "Layout":
        """Treat each non-empty file of an unpartitioned Parquet table as a shard, in name order."""
        df = spark.read.parquet(path)
        if df.columns != spark.read.parquet(path, recursiveFileLookup=True).columns:
            raise ValueError(
                f"{path} keeps columns in folder names, which shards would lose"
            )
        return cls.of_rows(df)

    @classmethod
    def of_rows(cls, df: DataFrame) -> "Layout":
        """Build a layout like `of_files`, staging `df` first unless it is a plain Parquet scan."""
        scan_df = df if _is_plain_parquet_scan(df) else stage(df)
        return cls(
            df.sparkSession,
            scan_df.schema,
            [[file] for file in _list_file_names(scan_df)],
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Layout":
        """Load the layout that `reshard` wrote to `path`."""
        manifest_df = spark.read.parquet(f"{path}/manifest")
        shards = [
            row.files for row in sorted(manifest_df.select("shard", "files").collect())
        ]
        return cls(spark, manifest_df.schema["row"].dataType, shards)

    def read(self) -> DataFrame:
        """Read all rows, adding or overwriting `shard` and `slot` (zero-based, without gaps)."""
        file_counts_df = self._files().join(
            self._scan().groupBy("file").count(), "file"
        )
        file_offsets_df = file_counts_df.select(
            "file",
            "shard",
            _exclusive_cumsum("count", "shard", "file_no").alias("first"),
        )
        df = lookup_join(self._scan(), file_offsets_df, ["file"])
        return unpack_row(df, shard=col("shard"), slot=col("first") + col("row_no"))

    def _files(self) -> DataFrame:
        file_shards = [
            (file, shard) for shard, files in enumerate(self.shards) for file in files
        ]
        records = [(*entry, file_no) for file_no, entry in enumerate(file_shards)]
        return _create_dataframe(
            self.spark, records, file=pa.string(), shard=pa.int32(), file_no=pa.int32()
        )

    def _scan(self, files: Sequence[str] | None = None) -> DataFrame:
        files = (
            [file for shard in self.shards for file in shard]
            if files is None
            else files
        )
        paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
        scan_df = self.spark.read.schema(self.schema).parquet(*paths)
        metadata = scan_df.metadataColumn("_metadata")
        return scan_df.select(
            metadata["file_path"].alias("file"),
            metadata["file_block_start"].alias("split"),
            metadata["row_index"].alias("row_no"),
            struct("*").alias("row"),
        )


def reshard(
    layout: Layout,
    weights: Sequence[int],
    output_dir: str,
    zones: Mapping[int, Hashable] | None = None,
) -> Layout:
    """Redistribute rows into shards proportional to `weights` and save the layout in `output_dir`.

    Existing files are not modified, and those that are not split are reused in the new layout.
    `output_dir` must be new. The manifest is written last, so a failed run leaves no layout.
    """
    spark = layout.spark
    with scratch_scope(spark):
        sizes_df = layout._scan().select(
            "file", "row_no", row_size(col("row.text")).alias("size")
        )
        staged_df = stage(lookup_join(sizes_df, layout._files(), ["file"]).drop("file"))
        size_by_shard = dict(staged_df.groupBy("shard").sum("size").collect())
        old_sizes = [size_by_shard.get(shard, 0) for shard in range(len(layout.shards))]
        transfers = plan_transfers(
            old_sizes, allocate_capacities(sum(old_sizes), weights), zones
        )
        blocks_by_file = _assign_row_blocks(staged_df, transfers)

        files = [file for shard in layout.shards for file in shard]
        split_files = {
            files[file_no]: blocks
            for file_no, blocks in blocks_by_file.items()
            if len(blocks) > 1
        }
        rewritten_files = (
            _rewrite_split_files(layout, split_files, f"{output_dir}/files")
            if split_files
            else {}
        )

    shards: list[list[str]] = [[] for _ in weights]
    block_files = [
        (block, files[file_no])
        for file_no, blocks in blocks_by_file.items()
        for block in blocks
    ]
    # Put blocks that stay in their shard first so that their rows keep the same slots.
    for block, file in sorted(
        block_files, key=lambda entry: (entry[0].moves, entry[0].number)
    ):
        shards[block.shard] += rewritten_files.get(block.number, [file])
    manifest_df = _create_dataframe(
        spark, list(enumerate(shards)), shard=pa.int32(), files=pa.list_(pa.string())
    )
    manifest_df.withColumn("row", lit(None).cast(layout.schema)).write.parquet(
        f"{output_dir}/manifest"
    )
    return Layout(spark, layout.schema, shards)


def allocate_capacities(total: int, weights: Sequence[int]) -> list[int]:
    """Return integer capacities that are proportional to `weights` and sum to `total`."""
    total_weight = sum(weights)
    if total_weight <= 0 or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    stops = [
        total * cumulative_weight // total_weight
        for cumulative_weight in accumulate(weights)
    ]
    return [stop - start for start, stop in zip([0, *stops], stops)]


def plan_transfers(
    old_sizes: Sequence[int],
    capacities: Sequence[int],
    zones: Mapping[int, Hashable] | None = None,
) -> list[Transfer]:
    """Assign all bytes to new shards, minimising cross-shard and then cross-zone transfers.

    `zones` maps shard numbers to their rack, region or bucket. Transfers are routed through one hub
    per zone and a backbone between the hubs, so the network size is linear in the number of shards.
    """
    if sum(capacities) < sum(old_sizes):
        raise ValueError("the new shards cannot hold all bytes")
    network, zones = FlowNetwork(), zones or {}
    hubs = [
        ("hub", zones.get(shard))
        for shard in range(max(len(old_sizes), len(capacities)))
    ]
    for hub in dict.fromkeys(hubs):
        network.connect(hub, "backbone", cost=1)
        network.connect("backbone", hub)
    for shard, size in enumerate(old_sizes):
        network.connect("source", ("old", shard), size)
        network.connect(("old", shard), ("new", shard))
    for shard, size in enumerate(capacities):
        network.connect(("new", shard), "sink", size)
    out_arcs = [
        network.connect(("old", shard), hubs[shard], cost=2)
        for shard in range(len(old_sizes))
    ]
    in_arcs = [
        network.connect(hubs[shard], ("new", shard)) for shard in range(len(capacities))
    ]
    network.saturate("source", "sink")

    outflows = [arc.flow for arc in out_arcs]
    inflows = [arc.flow for arc in in_arcs]
    transfers = [
        Transfer(shard, shard, size - outflows[shard])
        for shard, size in enumerate(old_sizes)
    ]
    shards_by_hub = defaultdict(list)
    for shard, hub in enumerate(hubs):
        shards_by_hub[hub].append(shard)
    for shards in (*shards_by_hub.values(), range(len(hubs))):
        transfers += _match_transfers(shards, outflows, inflows)
    return [transfer for transfer in transfers if transfer.size]


def _match_transfers(
    shards: Sequence[int], outflows: list[int], inflows: list[int]
) -> Iterator[Transfer]:
    """Match outflows to inflows among `shards`, deducting each transfer from both in place."""
    senders = [shard for shard in shards if shard < len(outflows)]
    receivers = [shard for shard in shards if shard < len(inflows)]
    while senders and receivers:
        old_shard, new_shard = senders[-1], receivers[-1]
        size = min(outflows[old_shard], inflows[new_shard])
        outflows[old_shard] -= size
        inflows[new_shard] -= size
        (receivers if outflows[old_shard] else senders).pop()
        yield Transfer(old_shard, new_shard, size)


class _RowBlock(NamedTuple):
    """A range of rows in one file, from `first_row` up to the next block, assigned to `shard`."""

    number: int
    first_row: int
    shard: int
    moves: bool


def _assign_row_blocks(
    df: DataFrame, transfers: Sequence[Transfer]
) -> dict[int, list[_RowBlock]]:
    """Return the row blocks of each file, keyed by file number.

    A shard's transfers cover consecutive byte ranges, and each row is assigned to the range that
    contains its midpoint.
    """
    stops = defaultdict(int)
    routes = defaultdict(list)
    for old_shard, new_shard, size in transfers:
        stops[old_shard] += size
        routes[old_shard].append({"stop": stops[old_shard], "new": new_shard})
    route_type = pa.list_(pa.struct({"stop": pa.int64(), "new": pa.int32()}))
    routes_df = _create_dataframe(
        df.sparkSession, list(routes.items()), shard=pa.int32(), routes=route_type
    )

    df = df.withColumn("stretch", expr(f"row_no div {_ROWS_PER_CHUNK}"))
    chunk_keys = ["shard", "file_no", "stretch"]
    chunks_df = df.groupBy(*chunk_keys).agg(F.sum("size").alias("size"))
    chunks_df = chunks_df.select(
        *chunk_keys, _exclusive_cumsum("size", *chunk_keys).alias("offset")
    )
    chunk_cumsum = F.sum("size").over(Window.partitionBy(*chunk_keys).orderBy("row_no"))
    blocks_df = (
        df.withColumn("middle", chunk_cumsum - col("size") / 2)
        .join(lookup_join(chunks_df, routes_df, ["shard"]).hint("merge"), chunk_keys)
        .withColumn(
            "new", expr("filter(routes, route -> offset + middle < route.stop)[0].new")
        )
        .groupBy("file_no", "shard", "new")
        .agg(F.min("row_no").alias("first_row"))
        .selectExpr("file_no", "first_row", "new", "new != shard")
    )
    blocks_by_file = defaultdict(list)
    for block_no, (file_no, *block_fields) in enumerate(sorted(blocks_df.collect())):
        blocks_by_file[file_no].append(_RowBlock(block_no, *block_fields))
    return blocks_by_file


def _rewrite_split_files(
    layout: Layout, split_files: Mapping[str, list[_RowBlock]], path: str
) -> dict[int, list[str]]:
    """Write each block of the split files separately and return its output files in order."""
    records = [
        (file, blocks[0].number, [block.first_row for block in blocks])
        for file, blocks in split_files.items()
    ]
    block_starts_df = _create_dataframe(
        layout.spark,
        records,
        file=pa.string(),
        first=pa.int64(),
        starts=pa.list_(pa.int64()),
    )
    block_no = expr("first + size(filter(starts, start -> start <= row_no)) - 1")
    partition_col = f"piece{uuid.uuid4().hex[:8]}"
    (
        lookup_join(layout._scan(list(split_files)), block_starts_df, ["file"])
        .withColumn(
            partition_col, format_string("block-%d-from-%020d", block_no, "split")
        )
        .sortWithinPartitions(partition_col, "row_no")
        .select(partition_col, "row.*")
        .write.partitionBy(partition_col)
        .parquet(path)
    )
    files_by_block = defaultdict(list)
    for file in _list_file_names(layout.spark.read.schema(layout.schema).parquet(path)):
        files_by_block[int(re.findall(r"=block-(\d+)-", file)[-1])].append(file)
    return files_by_block


def _exclusive_cumsum(value_col: str, partition_col: str, *order_cols: str) -> Column:
    return F.sum(value_col).over(
        Window.partitionBy(partition_col).orderBy(*order_cols)
    ) - col(value_col)


def _is_plain_parquet_scan(df: DataFrame) -> bool:
    """Return whether `df` is an untransformed Parquet scan with no partition columns."""
    plan = df._jdf.queryExecution().analyzed()
    return (
        plan.nodeName() == "LogicalRelation"
        and plan.relation().toString() == "parquet"
        and plan.relation().partitionSchema().isEmpty()
    )


def _list_file_names(scan_df: DataFrame) -> list[str]:
    files_df = scan_df.select(
        scan_df.metadataColumn("_metadata")["file_path"]
    ).distinct()
    return sorted(file for (file,) in files_df.collect())


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))
