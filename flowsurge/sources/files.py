"""Utilities for listing and moving files on any file system that Spark supports."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from flowsurge.periods import from_micros

# Spark ignores names with these prefixes, and Hadoop cannot open names that contain a colon.
HIDDEN_PREFIXES = "_", "."
READABLE_NAME_PATTERN = r"\A[^_.:][^:]*\z"


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or directory."""

    path: str
    name: str
    is_file: bool
    size: int
    modified: datetime

    @property
    def is_hidden(self) -> bool:
        """Whether Spark readers ignore this entry."""
        return self.name.startswith(HIDDEN_PREFIXES)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileStore:
    """A minimal wrapper around the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system(path).exists(self._path(path))

    def glob(self, pattern: str) -> list[FileEntry]:
        """List the non-hidden entries that match a glob pattern, sorted by path."""
        statuses = self._system(pattern).globStatus(self._path(pattern)) or []
        return [entry for entry in self._entries(statuses) if not entry.is_hidden]

    def children(self, directory: str) -> list[FileEntry]:
        """List direct children, including hidden ones. Return ``[]`` for a missing directory."""
        path = self._path(directory)
        fs = path.getFileSystem(self._conf)
        return self._entries(fs.listStatus(path)) if fs.isDirectory(path) else []

    def files_in(self, dir_pattern: str) -> list[FileEntry]:
        """List files, including hidden ones, directly under the directories that match a glob."""
        entries = chain.from_iterable(map(self.children, self._folders(dir_pattern)))
        return [entry for entry in entries if entry.is_file]

    def parquet_columns(self, path: str) -> list[str] | None:
        """Return the columns of the first Parquet file under ``path``, or ``None`` if not found.

        Includes partition columns derived from directory names. Unlike schema inference, this does
        not trigger a Spark job or list the whole table.
        """
        if self._system(path).getFileStatus(self._path(path)).isFile():
            reader_cls = self._java("org.apache.parquet.hadoop.ParquetFileReader")
            with closing(reader_cls.open(self._conf, self._path(path))) as reader:
                schema = reader.getFileMetaData().getSchema()
                return [
                    schema.getFieldName(index)
                    for index in range(schema.getFieldCount())
                ]
        for entry in self.children(path):
            if entry.is_hidden or (entry.is_file and entry.size == 0):
                continue
            if columns := self.parquet_columns(entry.path):
                return (
                    columns
                    if entry.is_file
                    else [*columns, entry.name.partition("=")[0]]
                )
        return None

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, creating the target's parent directory if needed.

        Raises:
            FileExistsError: If the target exists. Existing data is never overwritten.
        """
        if self.exists(target):
            raise FileExistsError(f"Cannot move {source}: {target} exists")
        fs = self._system(source)
        if fs.getScheme() == "file" and ":" in source.rpartition("/")[2]:
            # Bypass checksums: Hadoop cannot build the local .crc path for a name with a colon.
            fs = fs.getRawFileSystem()
        self._rename(fs, source, target)

    def publish(self, source: str, target: str) -> None:
        """Move a staged file to ``target``, overwriting any existing file."""
        fs = self._system(source)
        if fs.getScheme() == "file":
            # Do not move the local checksum file, since manual edits would invalidate it.
            self._rename(fs.getRawFileSystem(), source, target)
            return
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = self._java("org.apache.hadoop.fs.FileContext")
        file_context = file_context_cls.getFileContext(fs.getUri(), self._conf)
        file_context.rename(self._path(source), self._path(target), options)

    def make_temporary_folder(self, directory: str) -> None:
        """Create a directory that is deleted on application exit.

        Raises:
            FileExistsError: If the path exists. This prevents deleting pre-existing data.
        """
        if self.exists(directory):
            raise FileExistsError(f"{directory} exists")
        fs = self._system(directory)
        fs.mkdirs(self._path(directory))
        fs.deleteOnExit(self._path(directory))

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging directory under ``parent`` and delete it on context exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        fs = self._system(staging_dir)
        fs.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            fs.delete(self._path(staging_dir), True)

    def _entries(self, statuses: Iterable) -> list[FileEntry]:
        entries = []
        for status in statuses:
            path = status.getPath().toString()
            modified = from_micros(1_000 * status.getModificationTime())
            name = path.rpartition("/")[2]
            entries.append(
                FileEntry(path, name, status.isFile(), status.getLen(), modified)
            )
        return sorted(entries, key=lambda entry: entry.path)

    def _folders(self, pattern: str) -> list[str]:
        """Expand a directory glob manually, since Hadoop's globbing fails on names with a colon."""
        glob_cls = self._java("org.apache.hadoop.fs.GlobPattern")
        if not glob_cls(pattern).hasWildcard():
            return [re.sub(r"\\(.)", r"\1", pattern)]
        parent, name_pattern = posixpath.split(pattern.rstrip("/"))
        entries = chain.from_iterable(map(self.children, self._folders(parent or ".")))
        directories = [
            entry for entry in entries if not entry.is_file and not entry.is_hidden
        ]
        return [
            entry.path
            for entry in directories
            if glob_cls(name_pattern).matches(entry.name)
        ]

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def _rename(self, fs, source: str, target: str) -> None:
        target_path = self._path(target)
        fs.mkdirs(target_path.getParent())
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")


def write_text_files(lines_df: DataFrame, output_dir: str) -> list[str]:
    """Write one UTF-8 file per ``file_name``, with its ``line`` values ordered by ``line_no``.

    Executors write to a staging directory in parallel, and only complete files are published.

    Returns:
        The sorted file names.
    """
    store = FileStore(lines_df.sparkSession)
    file_names = []
    with store.staging_folder(output_dir) as staging_dir:
        (
            lines_df.repartition("file_name")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", "line")
            .write.partitionBy("file_name")
            .option("maxRecordsPerFile", 0)
            .text(f"{staging_dir}/files", compression="none")
        )
        for part_file in store.glob(f"{escape_glob(staging_dir)}/files/*/*"):
            file_name = unquote(
                part_file.path.split("/")[-2].removeprefix("file_name=")
            )
            store.publish(part_file.path, f"{output_dir}/{file_name}")
            file_names.append(file_name)
    return sorted(file_names)
