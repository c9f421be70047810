"""A Spark data source for whole files of a folder.

Spark's own binary source leaves out empty files and those whose names begin with "_" or
".".  This one lists every file under a folder and reads the contents in tasks of similar
size.  It opens any location that Arrow's file systems know (local paths, S3, HDFS, GCS).
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from lectern.schemas import FILES

#: Bytes of files that one task reads, except where a single file is larger.
PARTITION_BYTES = 64_000_000

#: What opening a file costs, in bytes that could be read instead.
OPEN_BYTES = 1_000_000

_ROWS = pa.schema([
    ("path", pa.string()), ("modificationTime", pa.timestamp("us", tz="UTC")), ("length", pa.int64()), ("content", pa.binary()),
])


class _Files(InputPartition):
    def __init__(self, files: list[tuple[str, int]]) -> None:
        super().__init__(files)


class FolderReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.glob = options.get("glob")
        after = options.get("modified_after")
        self.after = int(after) if after else None

    def _opened(self) -> tuple[fs.FileSystem, str, str]:
        """The file system, the folder in it, and what stands before it in a full path."""
        system, root = fs.FileSystem.from_uri(self.folder)
        return system, root, self.folder[: self.folder.rindex(root)]

    def partitions(self) -> list[_Files]:
        """The files by size, packed into tasks; only names, sizes and times are read here."""
        system, root, _ = self._opened()
        tasks, held, size = [], [], 0
        for info in system.get_file_info(fs.FileSelector(root, recursive=True)):
            changed = info.mtime_ns // 1000
            if not info.is_file or (self.glob and not fnmatchcase(info.base_name, self.glob)) or (self.after is not None and changed <= self.after):
                continue
            if held and size + info.size > PARTITION_BYTES:
                tasks.append(_Files(held))
                held, size = [], 0
            held.append((info.path, changed))
            size += info.size + OPEN_BYTES
        return [*tasks, _Files(held)]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _, before = self._opened()
        for path, changed in partition.value:
            with system.open_input_stream(path) as file:
                content = file.read()
            columns = [[before + path], [changed], [len(content)], [content]]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ROWS, strict=True)], schema=_ROWS)


class FolderSource(DataSource):
    """`spark.read.format("whole_files").load(folder)`: path, modificationTime, length, content.

    Options: `glob` for file names, and `modified_after`, microseconds since 1970.
    """

    @classmethod
    def name(cls) -> str:
        return "whole_files"

    def schema(self) -> StructType:
        return FILES

    def reader(self, schema: StructType) -> FolderReader:
        return FolderReader(self.options)


def microseconds(time: datetime) -> int:
    """Since 1970; a time without a zone is in UTC."""
    time = time if time.tzinfo else time.replace(tzinfo=timezone.utc)
    since = time - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (since.days * 86_400 + since.seconds) * 1_000_000 + since.microseconds
