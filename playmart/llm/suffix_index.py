"""An incremental suffix index, stored as a logarithmic number of sparse suffix arrays.

Each batch of documents gets its own suffix array, which is merge-joined with the stored *levels* to
find suffixes with a common prefix and is then stored as a new level. Two levels with the same batch
count are merged, like a carry in a binary counter (Bentley and Saxe, 1980). As a result, n batches
produce at most log n + 1 levels, and a suffix is rewritten at most log n times.

A level is a Parquet folder bucketed and sorted by ``head``, the fixed-length prefix of a suffix.
All levels use the same bucketing, so scans and merges are sort-merge joins without a shuffle. A
level has one entry per head, regardless of frequency; suffixes that share a head are stored
separately as match *seeds*.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.functions.hashing import row_fingerprint
from playmart.llm.columns import text_or_empty
from playmart.llm.suffix_sampling import SUFFIXES_TYPE, SuffixSampling
from playmart.llm.tasks import map_text_chunks
from playmart.operators.joins import join_lookup
from playmart.operators.merging import union_by_name
from playmart.operators.sizing import get_shuffle_partitions
from playmart.session import default_settings
from playmart.storage.buckets import BucketSpec
from playmart.storage.files import Journal, Location, OwnedFolder
from playmart.storage.scratch import SHUFFLE_CLEANUP_SETTINGS, IterationCheckpointer

_TEXT_ID_TYPE = "struct<high: bigint, low: bigint>"
_SEED_SCHEMA = f"text_id {_TEXT_ID_TYPE}, at int, echo int"
# ``only`` holds the suffix if its head is unique, and is null if several suffixes share the head.
_LEVEL_SCHEMA = f"head binary, only struct<{_SEED_SCHEMA}>"


def text_id() -> Column:
    """Return the text fingerprint, cast to the type read from Parquet to avoid a join reshuffle."""
    return row_fingerprint([text_or_empty()]).cast(_TEXT_ID_TYPE)


@dataclass
class _IndexState:
    """Persisted index metadata. Each level is a (folder name, batch count) pair."""

    min_length: int
    buckets: int
    batch_ids: list[str] = field(default_factory=list)
    levels: list[tuple[str, int]] = field(default_factory=list)
    seeds: list[str] = field(default_factory=list)


class SuffixIndex:
    """A suffix index stored at a path. Concurrent writers are not supported.

    Args:
        min_length: Minimum length of a repeated substring to detect, in bytes.
        buckets: Number of buckets, and therefore tasks per scan. Defaults to the session's shuffle
            partition count. An existing index keeps the bucket count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 400,
        buckets: int | None = None,
    ):
        self.sampling = SuffixSampling(min_length)
        self._spark = spark
        self._folder = Location(spark, path)
        self._journal = Journal(self._folder / "_commits")
        self._new_buckets = buckets or get_shuffle_partitions(spark)
        self._own_levels: dict[str, OwnedFolder] = {}
        state = self._latest()[1]
        if state.min_length != min_length:
            raise ValueError(f"{path} indexes repeats of {state.min_length} bytes")
        self._layout = BucketSpec("head", "head", state.buckets)

    def add(self, docs: DataFrame, batch_id: str) -> None:
        """Index a batch atomically, skipping it if ``batch_id`` is already committed.

        Superseded levels are deleted only if this instance wrote them; see ``unused_folders``.
        """
        version, state = self._latest()
        if batch_id in state.batch_ids:
            return
        with default_settings(
            self._spark, SHUFFLE_CLEANUP_SETTINGS
        ), IterationCheckpointer() as checkpointer:
            suffixes = checkpointer.advance(self._sample(docs))
            level, batch_count = self._write_level(self._suffix_array(suffixes)), 1
            state.seeds.append(self._write_seeds(suffixes, level, state))
            while state.levels and state.levels[-1][1] == batch_count:
                level, batch_count = (
                    self._merge(state.levels.pop()[0], level),
                    2 * batch_count,
                )
        state.levels.append((level, batch_count))
        state.batch_ids.append(batch_id)
        self._journal.write(version + 1, asdict(state))
        for name in self._own_levels.keys() - dict(state.levels).keys():
            self._own_levels.pop(name).remove()

    def level_sizes(self) -> list[int]:
        """Return the number of batches in each level, oldest first."""
        return [batch_count for _, batch_count in self._latest()[1].levels]

    def seeds(self) -> DataFrame:
        """Return suffixes that share a head, by ``text_id`` and ``at``. May contain duplicates."""
        paths = [(self._folder / name).uri for name in self._latest()[1].seeds]
        if not paths:
            return self._spark.createDataFrame([], _SEED_SCHEMA)
        return self._spark.read.schema(_SEED_SCHEMA).parquet(*paths)

    def unused_folders(self) -> list[str]:
        """Return the URIs of folders from earlier runs that the index no longer references."""
        state = self._latest()[1]
        referenced = {"_commits", *state.seeds, *dict(state.levels)}
        return [
            (self._folder / name).uri
            for name in self._folder.names()
            if name not in referenced
        ]

    def _sample(self, docs: DataFrame) -> DataFrame:
        sampled = map_text_chunks(
            self._spark, self.sampling.suffixes, SUFFIXES_TYPE, text_or_empty()
        )
        # With a plain inline, Spark would evaluate the UDF twice, once to filter out empty arrays.
        suffixes = docs.select(
            text_id().alias("text_id"), sampled.alias("chosen")
        ).select("text_id", F.inline_outer("chosen"))
        suffix = F.struct("text_id", "at", "echo")
        return suffixes.filter(F.isnotnull("head")).select(
            "head", suffix.alias("suffix")
        )

    def _suffix_array(self, suffixes: DataFrame) -> DataFrame:
        unique_suffix = F.when(F.count("*") == 1, F.min("suffix")).alias("only")
        return (
            suffixes.groupBy("head")
            .agg(unique_suffix)
            .repartition(self._layout.count, "head")
        )

    def _write_seeds(self, suffixes: DataFrame, level: str, state: _IndexState) -> str:
        """Write the suffixes whose head repeats within the batch or matches an existing level."""
        new_level_df = self._read_level(level)
        duplicate_heads = new_level_df.filter(F.isnull("only")).select("head")
        seed_dfs = [
            join_lookup(suffixes, duplicate_heads, ["head"], "left_semi").select(
                "suffix"
            )
        ]
        for name, _ in state.levels:
            old_level_df = self._read_level(name).withColumnRenamed("only", "older")
            matches = new_level_df.hint("merge").join(old_level_df, "head")
            seed_dfs.append(
                matches.select(
                    F.explode(F.array("only", "older")).alias("suffix")
                ).dropna()
            )
        folder = OwnedFolder(self._folder, "seeds")
        union_by_name(seed_dfs).select("suffix.*").write.parquet(
            folder.uri, "append", compression="zstd"
        )
        return folder.name

    def _merge(self, older_level: str, newer_level: str) -> str:
        left = self._read_level(older_level).alias("a")
        right = self._read_level(newer_level).alias("b")
        merged = left.hint("merge").join(right, F.expr("a.head = b.head"), "full")
        unique_suffix = "CASE WHEN a.head IS NULL THEN b.only WHEN b.head IS NULL THEN a.only END AS `only`"
        return self._write_level(
            merged.selectExpr("coalesce(a.head, b.head) AS head", unique_suffix)
        )

    def _write_level(self, entries: DataFrame) -> str:
        folder = OwnedFolder(self._folder, "level")
        self._own_levels[folder.name] = folder
        self._layout.save(entries.write.option("compression", "zstd"), folder)
        return folder.name

    def _read_level(self, name: str) -> DataFrame:
        return self._layout.read(self._folder / name, StructType.fromDDL(_LEVEL_SCHEMA))

    def _latest(self) -> tuple[int, _IndexState]:
        version = self._journal.last_number()
        if not version:
            return 0, _IndexState(self.sampling.min_length, self._new_buckets)
        return version, _IndexState(**self._journal.read(version))
