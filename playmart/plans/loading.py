"""Load raw JSON files into staging, and staging into the star schema.

Tables are committed one by one, in a fixed order: ``staging_events``, ``staging_songs``,
``songplays``, ``users``, ``songs``, ``artists``, ``time``. A failure stops the load with the
earlier tables committed and the others unchanged.

A plain load is append-only: rerunning it duplicates rows in staging, ``songplays`` and ``time``.
Pass a ``load_id`` to make a rerun resume the load instead, or use the jobs in ``merges``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from playmart.concurrency import started
from playmart.plans.star import build_rows_to_insert
from playmart.quality.preflight import flag_rule_violations
from playmart.schemas import STAGING_EVENTS, STAGING_SONGS, STAR_TABLES, TableSpec
from playmart.sources.raw_files import read_documents, read_lines
from playmart.sources.records import CATALOG_FORMAT, build_event_format
from playmart.storage.batch import REJECTED, Batch, read_folders
from playmart.storage.files import Journal
from playmart.storage.table import UncommittedBatch, Table
from playmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

AuditHook = Callable[[TableSpec, Batch], None]


@dataclass(frozen=True)
class Delivery:
    """Raw input files: the event log as JSON lines and the catalog as one JSON file per song."""

    log_prefix: str
    log_paths: Sequence[str]
    catalog_prefix: str


@dataclass(frozen=True)
class InsertResult:
    """The result of loading one table.

    Attributes:
        folders_before, folders_after: The table's data folders. Their files are listed lazily.
        batch: The written rows, or ``None`` if an earlier attempt had committed the table.
        attempt: The number of the load attempt that committed the table.
    """

    table: Table
    folders_before: list[str]
    folders_after: list[str]
    batch: Batch | None
    attempt: int

    @cached_property
    def before(self) -> DataFrame:
        return read_folders(
            self.table.spark, self.table.spec.schema, self.folders_before
        )

    @cached_property
    def after(self) -> DataFrame:
        return read_folders(
            self.table.spark, self.table.spec.schema, self.folders_after
        )


@dataclass(frozen=True)
class _PendingInsert:
    """A deferred insert. Its rows are computed only if no earlier attempt has committed them."""

    spec: TableSpec
    rows: Callable[[], DataFrame]


class Load:
    """One attempt at loading a warehouse.

    Args:
        load_id: Idempotency key for the load. Each table records it in the same commit as the
            rows, and a retry with the same id skips the tables that are already committed.
        strict: Fail on the first invalid record or row, leaving its table unchanged, instead of
            quarantining it. Ids that exceed 32 bits count as invalid.
        audit: Called with each written batch before it is committed; raising aborts the load.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        load_id: str | None = None,
        *,
        strict: bool = False,
        audit: AuditHook | None = None,
    ):
        self._warehouse = warehouse
        self._load_id = load_id
        self._strict = strict
        self._audit = audit

    def rebuild(self, delivery: Delivery) -> list[InsertResult]:
        """Reset the schema and load a delivery into the empty tables."""
        # List the source files first so a mistyped prefix fails before any table is dropped.
        sources = self._open(delivery)
        self._warehouse.reset()
        return self._append(*sources) + self.star()

    def deliver(self, delivery: Delivery) -> list[InsertResult]:
        """Stage a delivery, then load the star schema from all staged rows, old and new."""
        return self.stage(delivery) + self.star()

    def stage(self, delivery: Delivery) -> list[InsertResult]:
        """Append a delivery's event log and then its catalog to staging."""
        return self._append(*self._open(delivery))

    def stage_events(self, prefix: str, paths: Sequence[str]) -> InsertResult:
        """Append the log files under a prefix to ``staging_events``."""
        return self._append(self._open_log(prefix, paths))[0]

    def stage_catalog(self, prefix: str) -> InsertResult:
        """Append the catalog files under a prefix to ``staging_songs``."""
        return self._append(self._open_catalog(prefix))[0]

    def star(self, tables: Sequence[TableSpec] = STAR_TABLES) -> list[InsertResult]:
        """Insert from staging into the fact table and then into each dimension."""
        return self._append(
            *[_PendingInsert(spec, partial(self._star_rows, spec)) for spec in tables]
        )

    def insert(self, spec: TableSpec) -> InsertResult:
        """Insert from staging into one table of the star schema."""
        return self.star([spec])[0]

    def rows_added(self, spec: TableSpec) -> int | None:
        """Return the row count committed to a table by any attempt of this load id, or ``None``."""
        commit_marker = self._mark(spec)
        return commit_marker and commit_marker["rows"]

    def _open(self, delivery: Delivery) -> tuple[_PendingInsert, _PendingInsert]:
        events = self._open_log(delivery.log_prefix, delivery.log_paths)
        return events, self._open_catalog(delivery.catalog_prefix)

    def _open_log(self, prefix: str, paths: Sequence[str]) -> _PendingInsert:
        parse = partial(
            build_event_format(paths).parse, read_lines(self._warehouse.spark, prefix)
        )
        return _PendingInsert(STAGING_EVENTS, parse)

    def _open_catalog(self, prefix: str) -> _PendingInsert:
        files = read_documents(self._warehouse.spark, prefix)
        return _PendingInsert(STAGING_SONGS, partial(CATALOG_FORMAT.parse, files))

    def _star_rows(self, spec: TableSpec) -> DataFrame:
        rows = build_rows_to_insert(spec, self._warehouse.read)
        return flag_rule_violations(spec, rows) if self._strict else rows

    def _append(self, *inserts: _PendingInsert) -> list[InsertResult]:
        """Write the uncommitted tables concurrently, and commit them in the given order."""
        remaining = [insert for insert in inserts if not self._mark(insert.spec)]
        if remaining:
            log.info(
                "attempt %d writes %s",
                self._attempt,
                [insert.spec.name for insert in remaining],
            )
        writes = [
            partial(self._draft, self._warehouse[insert.spec], insert)
            for insert in remaining
        ]
        with started(self._warehouse.spark, writes) as futures:
            batch_futures = dict(zip(remaining, futures))
            return [
                (
                    self._commit(insert, batch_futures[insert].result())
                    if insert in remaining
                    else self._skip(insert)
                )
                for insert in inserts
            ]

    def _draft(self, table: Table, insert: _PendingInsert) -> UncommittedBatch:
        return table.draft(insert.rows(), strict=self._strict)

    def _commit(
        self, insert: _PendingInsert, uncommitted: UncommittedBatch
    ) -> InsertResult:
        table = self._warehouse[insert.spec]
        batch = uncommitted.batch
        commit_markers = {}
        if self._audit:
            self._audit(insert.spec, batch)
        if self._load_id:
            commit_markers[self._mark_name] = {
                "attempt": self._attempt,
                "rows": batch.rows().count(),
            }
        folders_before = table.data_folders()
        uncommitted.commit(commit_markers)
        log.info("%s: committed", insert.spec.name)
        if REJECTED in batch.parts:
            log.warning(
                "%s: some rows were quarantined in %s",
                insert.spec.name,
                batch.folder.uri,
            )
        return InsertResult(
            table, folders_before, table.data_folders(), batch, self._attempt
        )

    def _skip(self, insert: _PendingInsert) -> InsertResult:
        table = self._warehouse[insert.spec]
        attempt = self._mark(insert.spec)["attempt"]
        log.info("%s: committed by attempt %d, skipped", insert.spec.name, attempt)
        folders = table.data_folders()
        return InsertResult(table, folders, folders, None, attempt)

    def _mark(self, spec: TableSpec) -> dict[str, int] | None:
        return self._warehouse[spec].mark(self._mark_name) if self._load_id else None

    @property
    def _mark_name(self) -> str:
        return f"load {self._load_id}"

    @cached_property
    def _attempt(self) -> int:
        """This attempt's number, allocated lazily so that a no-op rerun does not consume one."""
        if not self._load_id:
            return 1
        journal = Journal(
            self._warehouse.location / f"_loads/id={quote(self._load_id, safe='')}"
        )
        attempt = journal.last_number() + 1
        journal.write(
            attempt, {"application": self._warehouse.spark.sparkContext.applicationId}
        )
        return attempt
