"""Locate and read the input datasets of a job."""

import re
from collections.abc import Sequence
from functools import partial
from os import PathLike, fspath

from pyspark.sql import DataFrame, SparkSession

from walletlens.domain import LEDGERS, Ledgers
from walletlens.functions.frames import (
    aggregate,
    create_empty_df,
    select_exprs,
    union_all,
)
from walletlens.functions.sql import quote
from walletlens.session import COMPRESSION_OPTIONS, spool, run_concurrently
from walletlens.sources import csv_files, json_checks, json_feeds, markdown
from walletlens.sources.files import Location
from walletlens.sources.schemas import SCHEMAS, to_ddl, require_columns

type Source = str | PathLike | Sequence[str | PathLike]

# Inputs that may also be a directory of documents, named after the input with no file extension.
_DOCUMENT_READERS = {"analyst_notes": markdown.read_notes}

# Row numbers are optional in these manually maintained inputs; when absent, file order determines which row is latest.
_ROW_NUMBER_COLUMNS = {"fiscal_fallback": "line_no", "figure_records": "record_no"}

# Tasks read whole row groups, so keep them small. At the default size, a single row group would hold everything
# a task parsed from compressed files.
_PARSED_COPY_WRITE_OPTIONS = {**COMPRESSION_OPTIONS, "parquet.block.size": f"{8 << 20}"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER_PATTERN = re.compile(r"[\[\]{}*?\\]")


class MissingInputError(FileNotFoundError):
    """Raised when a required input is not found in any source directory."""


class Inputs:
    """Read inputs from one or more source directories, using the first directory that contains each input.

    An input is a file or directory named ``<name>.parquet``, ``<name>.csv`` or ``<name>.json``. It is read with its
    declared schema regardless of format.
    """

    def __init__(self, spark: SparkSession, source: Source) -> None:
        self.spark = spark
        folders = map(
            fspath, [source] if isinstance(source, str | PathLike) else source
        )
        self._folders = {folder: Location(spark, folder) for folder in folders}
        self._frames: dict[str, DataFrame] = {}
        self._columnar: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        """Return a required input, raising ``MissingInputError`` if it does not exist."""
        if name not in self._frames:
            self._frames[name] = self._read(name, *self._locate(name))
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def optional(self, name: str) -> DataFrame:
        """Return an input, or an empty DataFrame with its schema if it does not exist."""
        return (
            self[name]
            if self._find(name)
            else create_empty_df(self.spark, SCHEMAS[name])
        )

    def ledgers(self) -> Ledgers:
        """Return the three raw ledgers, read with ``columnar`` because cleaning scans them several times."""
        read_tasks = (partial(self.columnar, ledger.table) for ledger in LEDGERS)
        return dict(zip(LEDGERS, run_concurrently(self.spark, *read_tasks)))

    def columnar(self, name: str) -> DataFrame:
        """Return an input for repeated scans, staging text formats as Parquet so they are parsed only once."""
        if name not in self._columnar:
            _, file_format = self._locate(name)
            self._columnar[name] = (
                self[name]
                if file_format == "parquet"
                else spool(self[name], **_PARSED_COPY_WRITE_OPTIONS)
            )
        return self._columnar[name]

    def with_positions(self, name: str, condition: str | None = None) -> DataFrame:
        """Read a CSV input, optionally filtered, with leading ``source_file`` and ``source_line`` columns."""
        return csv_files.read_csv_with_positions(
            self.spark, self._csv_path(name), SCHEMAS[name], condition
        )

    def salvage(self, name: str) -> tuple[DataFrame, DataFrame]:
        """Return the valid rows and malformed records of a CSV input; see ``csv_files.read_csv_permissive``."""
        return csv_files.read_csv_permissive(
            self.spark, self._csv_path(name), SCHEMAS[name]
        )

    def feed_problems(self) -> DataFrame:
        """Return validation errors for each manually maintained JSON ``feed``; see ``json_checks.feed_problems``."""
        paths = {
            name: resolved[0]
            for name in json_checks.FEED_SPECS
            if (resolved := self._find(name)) and resolved[1] == "json"
        }
        if not paths:
            raise self._missing(*(f"{name}.json" for name in json_checks.FEED_SPECS))

        def validate_feed(name: str) -> DataFrame:
            errors_df = json_checks.feed_problems(
                self.spark, paths[name], json_checks.FEED_SPECS[name]
            )
            return select_exprs(errors_df, f"{quote(name)} AS feed", "*")

        return union_all(
            run_concurrently(
                self.spark, *(partial(validate_feed, name) for name in paths)
            )
        )

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Return a streaming DataFrame over the Parquet or CSV files in an input's landing directory."""
        path, file_format = self._landing_folder(name)
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if file_format == "csv":
            return csv_files.stream_csv(self.spark, reader, path, SCHEMAS[name])
        return reader.schema(to_ddl(SCHEMAS[name])).parquet(path)

    def landed_files(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream the ``path`` and ``input`` name of each file in the landing directory, without opening the files."""
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
        )
        files_df = reader.load(
            self._landing_folder(name)[0], "binaryFile", _BINARY_FILE_SCHEMA
        )
        return select_exprs(files_df, "path", input=quote(name))

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Like ``columnar``, but read only the given files from the input's landing directory."""
        folder, file_format = self._landing_folder(name)
        escaped_paths = [
            _GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path) for path in sorted(paths)
        ]
        if not escaped_paths:
            return create_empty_df(self.spark, SCHEMAS[name])
        if file_format == "csv":
            return spool(
                csv_files.read_csv(self.spark, escaped_paths, SCHEMAS[name]),
                **_PARSED_COPY_WRITE_OPTIONS,
            )
        require_columns(
            folder,
            self.spark.read.load(escaped_paths, "parquet", basePath=folder).columns,
            SCHEMAS[name],
        )
        return self.spark.read.load(
            escaped_paths, "parquet", to_ddl(SCHEMAS[name]), basePath=folder
        )

    def require(self, *names: str) -> None:
        """Fail fast if any of the inputs, or any of their required columns, are missing."""
        if missing := [name for name in names if not self._find(name)]:
            raise self._missing(*missing)
        run_concurrently(
            self.spark, *(partial(self.__getitem__, name) for name in names)
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash of file metadata that changes when a file of these inputs is added, removed or rewritten."""
        paths = [resolved[0] for resolved in map(self._find, names) if resolved]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return aggregate(
            files_df,
            label="hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))",
        ).first()[0]

    def _find(self, name: str) -> tuple[str, str] | None:
        candidates = {
            f"{name}.{file_format}": file_format
            for file_format in ("parquet", "csv", "json")
        }
        if name in _DOCUMENT_READERS:
            candidates[name] = "documents"
        for folder, location in self._folders.items():
            for basename, file_format in candidates.items():
                if location.has(basename):
                    return f"{folder}/{basename}", file_format
        return None

    def _locate(self, name: str) -> tuple[str, str]:
        resolved = self._find(name)
        if resolved is None:
            raise self._missing(name)
        return resolved

    def _csv_path(self, name: str) -> str:
        path, file_format = self._locate(name)
        if file_format != "csv":
            raise MissingInputError(
                f"{path} has no lines to point to; deliver {name} as CSV"
            )
        return path

    def _landing_folder(self, name: str) -> tuple[str, str]:
        path, file_format = self._locate(name)
        if file_format not in ("parquet", "csv"):
            raise ValueError(f"{path} cannot be streamed; deliver it as Parquet or CSV")
        return path, file_format

    def _missing(self, *names: str) -> MissingInputError:
        return MissingInputError(
            f"required input not found in {', '.join(self._folders)}: {', '.join(names)}"
        )

    def _read(self, name: str, path: str, file_format: str) -> DataFrame:
        match file_format:
            case "parquet":
                return self._read_parquet(name, path)
            case "csv":
                return self._read_csv(name, path)
            case "json":
                return self._read_json(name, path)
            case _:
                return _DOCUMENT_READERS[name](self.spark, path)

    def _read_parquet(self, name: str, path: str) -> DataFrame:
        schema = SCHEMAS[name]
        if not set(schema) <= set(Location(self.spark, path).parquet_columns()):
            # The missing columns may be partition columns, which only Spark's slower partition discovery finds.
            require_columns(path, self.spark.read.parquet(path).columns, schema)
        return self.spark.read.schema(to_ddl(schema)).parquet(path)

    def _read_csv(self, name: str, path: str) -> DataFrame:
        if name not in _ROW_NUMBER_COLUMNS:
            return csv_files.read_csv(self.spark, path, SCHEMAS[name])
        data_schema = {
            column: data_type
            for column, data_type in SCHEMAS[name].items()
            if column != _ROW_NUMBER_COLUMNS[name]
        }
        return csv_files.read_csv_in_order(
            self.spark, path, data_schema, _ROW_NUMBER_COLUMNS[name]
        )

    def _read_json(self, name: str, path: str) -> DataFrame:
        if name == "fx_rates":
            return json_feeds.read_fx_rates(self.spark, path)
        if name == "current_figures":
            return json_feeds.read_keyed_figures(self.spark, path)
        if name in _ROW_NUMBER_COLUMNS:
            return json_feeds.read_json_in_order(
                self.spark, path, SCHEMAS[name], _ROW_NUMBER_COLUMNS[name]
            )
        records_df = json_feeds.read_json_records(self.spark, path, SCHEMAS[name])
        if name == "current_extracts" and self._find("current_figures"):
            return records_df.drop("figures").join(
                self["current_figures"], "folder", "left"
            )
        return records_df
