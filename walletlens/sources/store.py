"""Versioned table storage for job outputs.

Every write goes to a new numbered directory under its table and is committed only once Spark writes the ``_SUCCESS``
marker. A failed job therefore leaves the previous version readable, and nothing is ever deleted or modified in
place. Each table is expected to have one writer at a time.

Appends use tiered compaction: whenever the latest ``MERGE_WIDTH`` versions share a tier, they are merged into one
version of the next tier. Read and write amplification thus grow only logarithmically with the number of appends.
A compacted version records the labels of all merged writes, and each row retains the label of its original write.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile
from os import PathLike, fspath

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from walletlens.functions.frames import (
    add_columns,
    create_empty_df,
    top_n_per_group,
    to_aliased_columns,
    prefilter,
    select_exprs,
)
from walletlens.functions.sql import is_in, quote
from walletlens.session import new_scratch_dir
from walletlens.sources import csv_files
from walletlens.sources.files import Location
from walletlens.sources.markdown import render_report
from walletlens.sources.schemas import Schema

log = logging.getLogger(__name__)

# An upserted table is fully rewritten after this many writes to keep reads cheap.
COMPACT_AFTER = 20

MERGE_WIDTH = 8

# Named aggregate metrics that are observed during a write, without an extra pass, and logged.
type Counts = Mapping[str, str] | None

_VERSION_NAME_PATTERN = re.compile(
    r"(?P<number>[0-9]{8})-"
    r"(?:(?P<kind>full|added)(?:-(?P<label>[\w-]+))?|merged-from-(?P<first>[0-9]{8})-tier-(?P<tier>[0-9]+))"
)
_FILE_LABEL_PATTERN = quote(r"/[0-9]{8}-added-([\w-]+)/(?:[^/]*=[^/]*/)?[^/]*$")

# Relative to a version directory, and ignored when its data files are read.
_MERGED_LABELS_PATH = "_labels"
_SOURCE_ROWS_PATH = "_source/rows"


@dataclass(frozen=True)
class Version:
    """A committed write with its job-assigned label, or a compacted set of writes if ``tier`` is above 0.

    Covers all writes from version number ``first`` through its own.
    """

    path: str
    label: str | None
    is_full: bool
    first: str
    tier: int


class Store:
    """Stores named tables, exports and reports under a root directory, which defaults to a new scratch directory."""

    def __init__(
        self, spark: SparkSession, folder: str | PathLike | None = None
    ) -> None:
        self.spark = spark
        self.folder = fspath(folder or new_scratch_dir(spark))
        self._schemas: dict[str, StructType] = {}

    def versions(self, table: str) -> list[Version]:
        """Return the table's active versions, oldest first: the last full write and all appends since."""
        active = []
        location = Location(self.spark, f"{self.folder}/{table}")
        for match in self._names(table, "*"):
            is_superseded = active and match["number"] >= active[-1].first
            if not is_superseded and location.has(f"{match[0]}/_SUCCESS"):
                path = f"{self.folder}/{table}/{match[0]}"
                first = match["first"] or match["number"]
                active.append(
                    Version(
                        path,
                        match["label"],
                        match["kind"] == "full",
                        first,
                        int(match["tier"] or 0),
                    )
                )
                if active[-1].is_full:
                    break
        return active[::-1]

    def superseded(self, table: str) -> list[str]:
        """Return the directories superseded by later overwrites or compaction, which a retention policy may expire."""
        active_paths = [version.path for version in self.versions(table)]
        all_paths = (
            f"{self.folder}/{table}/{match[0]}" for match in self._names(table, "*")
        )
        return sorted(
            path
            for path in all_paths
            if active_paths and path < active_paths[-1] and path not in active_paths
        )

    def labels(self, table: str) -> set[str | None]:
        """Return the labels of all writes currently in the table, including compacted ones."""
        return {
            label for version in self.versions(table) for label in self._labels(version)
        }

    def has(self, table: str, label: str | None = None) -> bool:
        """Return whether the table exists and, if ``label`` is given, contains a write with that label."""
        latest = next(
            self._finished(
                table, f"*-{{full,added}}-{_validate_label(label)}" if label else "*"
            ),
            None,
        )
        if latest is not None and latest["number"] >= self.last_full_write(table):
            return True
        return (
            label is not None
            and any(self._names(table, "*-merged-*"))
            and label in self.labels(table)
        )

    def last_full_write(self, table: str) -> str:
        """Return the version number of the last full write, which supersedes all earlier ones, or "" if there is none."""
        return next(
            (match["number"] for match in self._finished(table, "????????-full*")), ""
        )

    def read(self, table: str, label: str | None = None) -> DataFrame:
        """Read the whole table, or only the rows written with ``label``."""
        versions = [
            version
            for version in self.versions(table)
            if label is None or label in self._labels(version)
        ]
        if label is None or not any(version.tier for version in versions):
            return self._scan(table, [version.path for version in versions])
        return (
            self._with_labels(table, versions)
            .filter(f"_label IS NULL OR _label = {quote(label)}")
            .drop("_label")
        )

    def read_with_source(self, table: str) -> tuple[DataFrame, DataFrame]:
        """Return a table written by ``replace_derived`` and the source snapshot it was derived from."""
        paths = [version.path for version in self.versions(table)]
        return self._scan(table, paths), self.spark.read.parquet(
            f"{paths[0]}/{_SOURCE_ROWS_PATH}"
        )

    def read_or_empty(self, table: str, schema: Schema) -> DataFrame:
        """Read the columns in ``schema``, or return an empty DataFrame if the table does not exist."""
        return (
            self.read(table).selectExpr(*schema)
            if self.has(table)
            else create_empty_df(self.spark, schema)
        )

    def read_latest(
        self, table: str, keys: Sequence[str], among: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row for each key of an upserted table.

        If ``among``, a DataFrame with a subset of the key columns, is given, only matching rows are shuffled and returned.
        """
        paths = [version.path for version in self.versions(table)]
        df = self._scan(table, paths)
        if len(paths) > 1:
            df = add_columns(
                df, _version="left(substring_index(_metadata.file_path, '/', -2), 8)"
            )
        if among is not None:
            df = prefilter(df, among, ", ".join(among.columns)).join(
                among, among.columns, "semi"
            )
        return (
            top_n_per_group(df, keys, "_version DESC").drop("_version")
            if len(paths) > 1
            else df
        )

    def replace(
        self,
        table: str,
        rows: DataFrame,
        label: str | None = None,
        counts: Counts = None,
        **options: str,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        return self._scan(
            table, [self._write(table, rows, "full", label, counts, **options)]
        )

    def replace_derived(
        self,
        table: str,
        source: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> DataFrame:
        """Snapshot ``source`` and overwrite the table with its transformed rows. One marker commits both atomically."""
        path = self._next_path(table, "full", label)
        source.write.parquet(f"{path}/{_SOURCE_ROWS_PATH}")
        snapshot_df = self.spark.read.schema(source.schema).parquet(
            f"{path}/{_SOURCE_ROWS_PATH}"
        )
        return self._scan(
            table, [self._write(table, transform(snapshot_df), "full", begun=path)]
        )

    def append(
        self,
        table: str,
        rows: DataFrame,
        label: str,
        counts: Counts = None,
        by: str | None = None,
        **options: str,
    ) -> None:
        """Append ``rows``. The partition column ``by`` is not read back; filter on it with ``build_partition_filter``."""
        self._write(table, rows, "added", label, counts, partitionBy=by, **options)
        # Most appends can rule out compaction from the directory names alone, without checking commit markers.
        should_compact = [
            match["kind"] for match in islice(self._names(table, "*"), MERGE_WIDTH)
        ].count("added") == MERGE_WIDTH
        while (
            should_compact
            and len(candidates := self._newest_tier(table)) >= MERGE_WIDTH
        ):
            self._merge(table, candidates, by, **options)

    def upsert(
        self, table: str, rows: DataFrame, keys: Sequence[str], label: str | None = None
    ) -> None:
        """Upsert by key, writing only the given rows (merge-on-read). Read the table with ``read_latest``."""
        self._write(table, rows, "added", label)
        if len(self.versions(table)) > COMPACT_AFTER:
            self.replace(table, self.read_latest(table, keys), label)

    def export_csv(self, name: str, rows: DataFrame, counts: Counts = None) -> str:
        """Overwrite a CSV export with headers and return its directory. Files sorted by name preserve the row order."""
        return self._write(
            name, rows, "full", counts=counts, format="csv", **csv_files.WRITE_OPTIONS
        )

    def export_texts(
        self, name: str, texts: DataFrame, by: str | None = None, per_file: int = 0
    ) -> str:
        """Overwrite a single-column UTF-8 text export, optionally partitioned on ``by``, and return its directory."""
        return self._write(
            name,
            texts,
            "full",
            format="text",
            partitionBy=by,
            maxRecordsPerFile=per_file,
        )

    def write_report(
        self, name: str, title: str, sections: Mapping[str, DataFrame]
    ) -> str:
        """Overwrite a Markdown report that renders each DataFrame under its heading, and return its directory."""
        return self.export_texts(name, render_report(title, sections))

    def _names(self, table: str, pattern: str) -> Iterator[re.Match[str]]:
        """Return the parsed version directory names that match a glob pattern, committed or not, newest first."""
        dir_names = Location(self.spark, f"{self.folder}/{table}").matching(pattern)
        return filter(None, map(_VERSION_NAME_PATTERN.fullmatch, dir_names))

    def _finished(self, table: str, pattern: str) -> Iterator[re.Match[str]]:
        location = Location(self.spark, f"{self.folder}/{table}")
        return (
            match
            for match in self._names(table, pattern)
            if location.has(f"{match[0]}/_SUCCESS")
        )

    def _labels(self, version: Version) -> list[str | None]:
        if version.tier:
            return (
                Location(self.spark, f"{version.path}/{_MERGED_LABELS_PATH}")
                .read_text()
                .split()
            )
        return [version.label]

    def _newest_tier(self, table: str) -> list[Version]:
        """Return the most recent consecutive appended versions that share a tier, newest first."""
        versions = self.versions(table)[::-1]
        return list(
            takewhile(
                lambda version: not version.is_full
                and version.tier == versions[0].tier,
                versions,
            )
        )

    def _with_labels(self, table: str, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions with the ``_label`` column, which only compacted versions store."""
        schema = StructType(
            [*self.read(table).schema, StructField("_label", StringType())]
        )
        return self.spark.read.schema(schema).parquet(
            *(version.path for version in versions), recursiveFileLookup=True
        )

    def _merge(
        self, table: str, versions: Sequence[Version], by: str | None, **options: str
    ) -> None:
        path = self._next_path(
            table, f"merged-from-{versions[-1].first}-tier-{versions[-1].tier + 1}"
        )
        labels = {
            label for version in versions for label in self._labels(version) if label
        }
        Location(self.spark, f"{path}/{_MERGED_LABELS_PATH}").write_text(
            "\n".join(sorted(labels))
        )

        partition_exprs = {by: _partition_value_expr(by)} if by else {}
        label_expr = f"coalesce(_label, regexp_extract({_path_suffix_expr(4)}, {_FILE_LABEL_PATTERN}))"
        merged_df = select_exprs(
            self._with_labels(table, versions),
            "* EXCEPT (_label)",
            _label=label_expr,
            **partition_exprs,
        )
        self._write(
            table,
            merged_df.hint("rebalance", *partition_exprs),
            "merged",
            begun=path,
            partitionBy=by,
            **options,
        )

    def _next_path(self, table: str, kind: str, label: str | None = None) -> str:
        next_version = 1 + next(
            (int(match["number"]) for match in self._names(table, "*")), 0
        )
        return f"{self.folder}/{table}/{next_version:08}-{kind}" + (
            f"-{_validate_label(label)}" if label else ""
        )

    def _write(
        self,
        table: str,
        rows: DataFrame,
        kind: str,
        label: str | None = None,
        counts: Counts = None,
        begun: str | None = None,
        **options: str,
    ) -> str:
        """Write and commit a version, in a new directory or in ``begun``, which already contains hidden files."""
        path, mode = (
            (begun, "append")
            if begun
            else (self._next_path(table, kind, label), "errorifexists")
        )
        observation = Observation()
        writer = (
            rows.observe(observation, *to_aliased_columns(**counts)) if counts else rows
        ).write.format("parquet")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path, mode=mode, **options
        )
        hidden_columns = ("_label", options.get("partitionBy"))
        self._schemas[table] = StructType(
            [field for field in rows.schema if field.name not in hidden_columns]
        )
        log.info("wrote %s", path)
        if counts:
            log.info(
                "%s: %s",
                table,
                ", ".join(
                    f"{metric}={value}" for metric, value in observation.get.items()
                ),
            )
        return path

    def _scan(self, table: str, paths: list[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"there is no table {table} in {self.folder}")
        reader = self.spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(*paths, recursiveFileLookup=True).drop("_label")


def build_partition_filter(by: str, names: Iterable[str]) -> str:
    """Build a predicate on a stored table that lets Spark skip files in ``by`` partitions not listed in ``names``."""
    return is_in(_partition_value_expr(by), ["", *names])


def _partition_value_expr(by: str) -> str:
    return f"regexp_extract({_path_suffix_expr(2)}, '^{by}=([^/]*)/')"


def _path_suffix_expr(names: int) -> str:
    """Return SQL for the last ``names`` segments of a row's file path, to avoid a per-row regex over the full path."""
    return f"substring_index(_metadata.file_path, '/', -{names})"


def _validate_label(label: str) -> str:
    if not re.fullmatch(r"[\w-]+", label):
        raise ValueError(
            f"a label may hold only letters, digits, '_' and '-', not {label!r}"
        )
    return label
