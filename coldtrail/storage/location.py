"""File system operations that DataFrame readers and writers do not provide."""

import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property
from typing import Self
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_LOG = logging.getLogger(__name__)
_TIMESTAMP_FORMAT = "%Y-%m-%dT%H%M%S.%f"


def format_folder_timestamp(timestamp: datetime) -> str:
    """Format a timestamp as a sortable directory name without colons, which Hadoop paths do not allow."""
    return timestamp.strftime(_TIMESTAMP_FORMAT)


def stamped_time(dir_name: str) -> datetime:
    """Parse a directory name produced by ``format_folder_timestamp``."""
    return datetime.strptime(dir_name, _TIMESTAMP_FORMAT)


@dataclass(frozen=True)
class Location:
    """A file or directory on any of the session's Hadoop file systems. Use ``/`` to build a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @cached_property
    def _hadoop_path(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            child.getPath().getName()
            for child in self._file_system.listStatus(self._hadoop_path)
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def make_temporary_folder(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def read_text(self) -> str:
        """Read the whole file as text. Intended for small marker files."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, followed_by: Iterable[Self] = ()) -> None:
        """Write a short string, then append the ``followed_by`` files by streaming their contents."""
        with closing(self._file_system.create(self._hadoop_path)) as output_stream:
            output_stream.write(text.encode())
            for file in followed_by:
                with closing(file._file_system.open(file._hadoop_path)) as input_stream:
                    input_stream.transferTo(output_stream)

    def can_concatenate(self) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does by relinking blocks."""
        return self._file_system.hasPathCapability(
            self._hadoop_path, "fs.capability.paths.concat"
        )

    def write_joined(
        self,
        header: str,
        write_parts: Callable[[Self], Sequence[str]],
        scratch_dir: Self,
    ) -> None:
        """Concatenate a header and part files into this file.

        ``write_parts`` writes the parts to a new directory and returns their names in order. If ``can_concatenate``
        is true, they are staged next to this file and concatenated natively, falling back to a streaming copy on
        failure. Otherwise they are staged in ``scratch_dir`` and copied from there.
        """
        supports_concat = self.can_concatenate()
        parent_dir = type(self)(self.spark, self._hadoop_path.getParent().toString())
        parts_dir = (
            parent_dir.make_temporary_folder(".joining")
            if supports_concat
            else scratch_dir
        ) / "parts"
        part_files = [parts_dir / name for name in write_parts(parts_dir)]
        if supports_concat and (
            merged_file := parts_dir._concatenated(header, part_files)
        ):
            merged_file.rename(self)
        else:
            self.write_text(header, followed_by=part_files)

    def _concatenated(self, header: str, part_files: Sequence[Self]) -> Self | None:
        """Return a natively concatenated file in this directory, or None on failure (e.g. in an encryption zone)."""
        # HDFS requires one directory and non-empty sources. It appends to the target; other file systems overwrite it.
        header_file = self / "header"
        merged_file = self / "joined"
        header_file.write_text(header)
        merged_file.write_text("")
        statuses = [
            self._file_system.getFileStatus(file._hadoop_path)
            for file in (header_file, *part_files)
        ]
        paths = [status.getPath() for status in statuses if status.getLen()]
        sources = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.org.apache.hadoop.fs.Path, len(paths)
        )
        for index, path in enumerate(paths):
            sources[index] = path
        try:
            self._file_system.concat(merged_file._hadoop_path, sources)
        except (Py4JJavaError, PySparkException) as exc:
            _LOG.warning("cannot concatenate the parts in %s: %s", self.path, exc)
            return None
        return merged_file

    def rename(self, target: Self) -> None:
        """Rename this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def rename_over(self, target: Self) -> None:
        """Rename this file to ``target``, overwriting any existing file. Raise if ``target`` is a directory."""
        if self._file_system.isDirectory(target._hadoop_path):
            raise IsADirectoryError(target.path)
        # A plain rename replaces a local file atomically. Other file systems need the explicit OVERWRITE option.
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self._file_system.getUri(), self._file_system.getConf()
            )
            file_context.rename(self._hadoop_path, target._hadoop_path, options)
