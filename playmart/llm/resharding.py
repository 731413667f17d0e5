"""Change the number or sizes of a corpus's shards with minimal data movement.

A shard is a list of Parquet files recorded in a manifest. Resharding measures the shards, computes
the minimum-cost transfers, and rewrites only the files that lose rows; the others stay in place.
No text is shuffled. Planning on the driver uses one entry per file, like any file listing.

A row's size is the UTF-8 byte length of its text plus one, so null and empty texts count too. Rows
are identified by their position in a file, so null ids, duplicate ids and duplicate rows need no
special handling. All columns are preserved, whatever their names. An empty corpus has empty shards.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from itertools import accumulate
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.llm.columns import nest_row, text_or_empty, unnest_row
from playmart.llm.transfers import Placement, Transfer, plan_min_cost_transfers
from playmart.operators.joins import join_lookup
from playmart.operators.sequences import with_running_totals
from playmart.storage.files import Location, OwnedFolder

_MANIFEST_FILE = "_shards.json"
# Running totals are computed in blocks of this many rows, so no single task processes a whole file.
_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class ShardFile:
    uri: str
    shard: int
    rows: int
    size: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A sharded corpus. A shard's rows are those of its files, in the order of ``files``."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardedCorpus:
        """Load any Parquet dataset with one shard per non-empty file, ordered by file name."""
        docs = spark.read.option("recursiveFileLookup", True).parquet(path)
        file_stats = enumerate(_collect_file_stats(_with_file_metadata(docs)))
        return cls(
            spark,
            docs.schema,
            [ShardFile(uri, shard, *stats) for shard, (uri, *stats) in file_stats],
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> ShardedCorpus:
        """Load a corpus from the manifest that ``reshard`` wrote under ``path``."""
        manifest = json.loads((Location(spark, path) / _MANIFEST_FILE).read_text())
        files = [ShardFile(**file) for file in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> dict[int, int]:
        sizes: Counter[int] = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sizes)

    def rows(self) -> DataFrame:
        """Return all rows with their ``shard`` and ``slot``, a contiguous 0-based index in the shard.

        These two columns shadow any stored columns with the same names.
        """
        row_counts: Counter[int] = Counter()
        file_records = []
        for file in self.files:
            file_records.append(
                {
                    "uri": file.uri,
                    "shard": file.shard,
                    "first_slot": row_counts[file.shard],
                }
            )
            row_counts[file.shard] += file.rows
        if not file_records:
            empty_df = self.spark.createDataFrame([], self.schema)
            return empty_df.withColumns(
                {"shard": F.lit(0), "slot": F.lit(0).cast("bigint")}
            )
        slot = F.col("first_slot") + F.col("row_no")
        return unnest_row(
            self._read_with(file_records), shard=F.col("shard").cast("int"), slot=slot
        )

    def _read(self, uris: Sequence[str]) -> DataFrame:
        paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri)) for uri in uris]
        return _with_file_metadata(self.spark.read.schema(self.schema).parquet(*paths))

    def _read_with(self, file_records: list[dict]) -> DataFrame:
        """Read the files in ``file_records`` and join each row to its file's record on ``uri``."""
        return _join_file_lookup(
            self._read([record["uri"] for record in file_records]), file_records
        )


@dataclass(frozen=True)
class _FileRoute:
    """The target ``shards`` for a file's rows, in order, split at the byte offsets in ``cuts``."""

    file: ShardFile
    shards: list[int]
    cuts: list[int]


def row_size() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def reshard(
    corpus: ShardedCorpus,
    path: str,
    shares: int | Sequence[float],
    placement: Placement = Placement(),
) -> ShardedCorpus:
    """Reshard a corpus by ``shares``: a number of equal shards, or each shard's relative capacity.

    Split points are rounded to the nearest row boundary. Rewritten files go under ``path`` and the
    manifest is written last, so an interrupted run commits no shards and can be retried. Source
    files are never modified; those that lose no rows are part of the new shards and must be kept.
    """
    folder = Location(corpus.spark, path)
    if (folder / _MANIFEST_FILE).exists():
        raise FileExistsError(f"{path} already holds shards")
    sizes = corpus.sizes()
    transfers = plan_min_cost_transfers(
        sizes, _compute_capacities(sum(sizes.values()), shares), placement
    )
    routes = _plan_routes(corpus.files, transfers)
    unchanged = [route.file for route in routes if route.shards == [route.file.shard]]
    affected = [route for route in routes if route.shards != [route.file.shard]]
    files = unchanged + (
        _rewrite_files(corpus, affected, OwnedFolder(folder, "files"))
        if affected
        else []
    )
    manifest = {
        "schema": corpus.schema.jsonValue(),
        "files": [asdict(file) for file in files],
        "transfers": [asdict(transfer) for transfer in transfers],
    }
    (folder / _MANIFEST_FILE).write_new_text(json.dumps(manifest))
    return ShardedCorpus(corpus.spark, corpus.schema, files)


def _compute_capacities(total_size: int, shares: int | Sequence[float]) -> list[int]:
    weights = [
        Fraction(share)
        for share in ([1] * shares if isinstance(shares, int) else shares)
    ]
    if not any(weights) or min(weights) < 0:
        raise ValueError("shares must not be negative, and one must be positive")
    cumulative_weights = list(accumulate(weights, initial=0))
    boundaries = [
        total_size * weight // cumulative_weights[-1] for weight in cumulative_weights
    ]
    return [end - start for start, end in zip(boundaries, boundaries[1:])]


def _plan_routes(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> list[_FileRoute]:
    """Map each source shard's transfers onto its files, starting with the bytes that do not move."""
    targets = defaultdict(list)
    ends = defaultdict(list)
    for transfer in sorted(transfers, key=lambda t: t.source != t.target):
        targets[transfer.source].append(transfer.target)
        ends[transfer.source].append(sum(ends[transfer.source][-1:]) + transfer.size)
    routes, shard_offsets = [], Counter()
    for file in files:
        start, transfer_ends = shard_offsets[file.shard], ends[file.shard]
        first, last = bisect_right(transfer_ends, start), bisect_left(
            transfer_ends, start + file.size
        )
        split_offsets = [end - start for end in transfer_ends[first:last]]
        routes.append(
            _FileRoute(file, targets[file.shard][first : last + 1], split_offsets)
        )
        shard_offsets[file.shard] += file.size
    return routes


def _rewrite_files(
    corpus: ShardedCorpus, routes: list[_FileRoute], folder: OwnedFolder
) -> list[ShardFile]:
    first_rows = _find_split_rows(corpus, [route for route in routes if route.cuts])
    file_records = []
    for route in routes:
        parts = first_rows.get(route.file.uri, {0: 0})
        shards = [route.shards[part] for part in parts]
        file_records.append(
            {
                "uri": route.file.uri,
                "first_rows": list(parts.values()),
                "shards": shards,
            }
        )
    part_position = F.size(
        F.filter("first_rows", lambda first_row: first_row <= F.col("row_no"))
    )
    partition_col = f"shard_{uuid4().hex[:8]}"
    routed = unnest_row(
        corpus._read_with(file_records),
        **{partition_col: F.element_at("shards", part_position)},
    )
    routed.write.partitionBy(partition_col).parquet(
        folder.uri, mode="append", compression="zstd"
    )

    reader = corpus.spark.read.schema(corpus.schema).option("recursiveFileLookup", True)
    return [
        ShardFile(
            uri, int(re.search(rf"/{partition_col}=(\d+)/", uri)[1]), row_count, size
        )
        for uri, row_count, size in _collect_file_stats(
            _with_file_metadata(reader.parquet(folder.uri))
        )
    ]


def _find_split_rows(
    corpus: ShardedCorpus, routes: list[_FileRoute]
) -> dict[str, dict[int, int]]:
    """Return the first row number of each non-empty part, for every file that is split."""
    if not routes:
        return {}
    row_sizes = corpus._read([route.file.uri for route in routes]).drop("row")
    block = F.floor(F.col("row_no") / _BLOCK_ROWS)
    running_totals = with_running_totals(
        row_sizes, ["uri"], ["row_no"], block, {"through": "size"}
    )
    file_records = [{"uri": route.file.uri, "cuts": route.cuts} for route in routes]
    part = F.size(
        F.filter("cuts", lambda offset: offset <= F.col("through") - F.col("size") / 2)
    )
    part_starts = (
        _join_file_lookup(running_totals, file_records)
        .groupBy("uri", part.alias("part"))
        .agg(F.min("row_no"))
    )
    first_rows: dict[str, dict[int, int]] = defaultdict(dict)
    for uri, part_no, row_no in sorted(part_starts.collect()):
        first_rows[uri][part_no] = row_no
    return first_rows


def _with_file_metadata(docs: DataFrame) -> DataFrame:
    metadata = docs.metadataColumn("_metadata")
    return nest_row(
        docs, uri=metadata["file_path"], row_no=metadata["row_index"], size=row_size()
    )


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(df.groupBy("uri").agg(F.count("*"), F.sum("size")).collect())


def _join_file_lookup(df: DataFrame, file_records: list[dict]) -> DataFrame:
    lookup = df.sparkSession.createDataFrame(pa.Table.from_pylist(file_records))
    return join_lookup(df, lookup, ["uri"])
