"""A Spark data source for the lines of raw text files, with exact line numbers.

Spark's own file sources skip names that start with ``_`` or ``.``, and number no
lines unless a file is read whole. This source lists the files itself, on any storage
that ``pyarrow.fs`` reaches, and cuts large ones into ranges for several tasks. A line
belongs to the range in which it starts. Its number is its place in the range plus the
lines of the ranges before, which a second, much cheaper scan counts for the files that
have more than one range.

Only a newline ends a line. A file that ends with one has no further, empty line. Bytes
that are not UTF-8 read as replacement characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starforge.operators.facts import sized_for_join
from starforge.session import materialize

# Bytes of a file that one task reads, and that it holds at a time.
RANGE_BYTES = 128 << 20
_BLOCK_BYTES = 4 << 20


@dataclass
class FileRange(InputPartition):
    """Bytes ``start`` to ``end`` of a file, range ``number`` of it."""
    folder: str
    name: str
    size: int
    modified_us: int
    number: int
    start: int
    end: int


def line_start(file, at: int, size: int) -> int:
    """Where the first line starts that does not start before ``at``."""
    if at == 0:
        return 0
    at -= 1
    file.seek(at)
    while at < size:
        data = file.read(_BLOCK_BYTES)
        found = data.find(b"\n")
        if found >= 0:
            return at + found + 1
        at += len(data)
    return size


def line_blocks(file, start: int, end: int) -> Iterator[list[bytes]]:
    """The whole lines from ``start`` to ``end``, some megabytes at a time."""
    file.seek(start)
    begun: list[bytes] = []
    while start < end:
        data = file.read(min(_BLOCK_BYTES, end - start))
        start += len(data)
        first, *lines = data.split(b"\n")
        begun.append(first)
        if lines:
            yield [b"".join(begun), *lines[:-1]]
            begun = [lines[-1]]
    if any(begun):
        yield [b"".join(begun)]


@dataclass
class FileRanges(InputPartition):
    """Ranges that one task reads, one after the other."""
    ranges: list[FileRange]


def dealt(ranges: Sequence[FileRange], tasks: int) -> list[FileRanges]:
    """The ranges in order, in parts of about equal size for so many tasks, though
    none gets more than one range beyond ``RANGE_BYTES``. Small files share a task."""
    limit = min(RANGE_BYTES, sum(r.end - r.start for r in ranges) // tasks + 1)
    parts, held = [], 0
    for own in ranges:
        if not parts or held >= limit:
            parts.append(FileRanges([]))
            held = 0
        parts[-1].ranges.append(own)
        held += own.end - own.start
    return parts


class FolderLinesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.root = options["path"].rstrip("/")
        self.folders = options["folders"].split(",")
        self.suffix = options["suffix"]
        self.range_bytes = int(options["rangebytes"])
        self.tasks = int(options["tasks"])
        self.counting = options["counting"] == "true"

    def partitions(self) -> Sequence[InputPartition]:
        storage, root = fs.FileSystem.from_uri(self.root)
        ranges = []
        for folder in self.folders:
            for file in storage.get_file_info(fs.FileSelector(f"{root}/{folder}", allow_not_found=True)):
                if file.type != fs.FileType.File or not file.base_name.endswith(self.suffix):
                    continue
                starts = range(0, file.size, self.range_bytes)
                # What the last range holds is of no use to any other.
                for number, start in enumerate(starts[:-1] if self.counting else starts):
                    ranges.append(FileRange(folder, file.base_name, file.size, file.mtime_ns // 1000, number, start,
                                            min(start + self.range_bytes, file.size)))
        return dealt(ranges, self.tasks)

    def read(self, partition: FileRanges | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no files
            return
        storage, root = fs.FileSystem.from_uri(self.root)
        for own in partition.ranges:
            yield from self.read_range(storage, root, own)

    def read_range(self, storage: fs.FileSystem, root: str, partition: FileRange) -> Iterator[pa.RecordBatch]:
        path = f"{partition.folder}/{partition.name}"
        with storage.open_input_file(f"{root}/{path}") as file:
            start = line_start(file, partition.start, partition.size)
            end = line_start(file, partition.end, partition.size) if partition.end < partition.size else partition.size
            place = 0
            for lines in line_blocks(file, start, end):
                if not self.counting:
                    n = len(lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(path, n), pa.repeat(pa.scalar(partition.size, pa.int64()), n),
                         pa.repeat(pa.scalar(partition.modified_us, pa.int64()), n),
                         pa.repeat(pa.scalar(partition.number, pa.int32()), n),
                         pa.array(range(place + 1, place + n + 1), pa.int64()),
                         pa.array([line.decode("utf-8", "replace") for line in lines], pa.string())],
                        names=["file_path", "file_size", "modified_us", "range_no", "place", "line"])
                place += len(lines)
            if self.counting:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([partition.number], pa.int32()), pa.array([place], pa.int64())],
                    names=["file_path", "range_no", "lines"])


class FolderLines(DataSource):
    """Options: ``path``; ``folders`` below it, joined by commas; ``suffix`` of the
    file names; ``rangeBytes``; ``tasks`` to deal the ranges to, more if they are large; and ``counting``, to count the lines of all ranges
    but each file's last instead of reading them."""

    @classmethod
    def name(cls) -> str:
        return "folder_lines"

    def schema(self) -> str:
        if self.options["counting"] == "true":
            return "file_path string, range_no int, lines bigint"
        return "file_path string, file_size bigint, modified_us bigint, range_no int, place bigint, line string"

    def reader(self, schema) -> DataSourceReader:
        return FolderLinesReader({key.lower(): value for key, value in self.options.items()})


def read_folder_lines(spark: SparkSession, root: str, folders: Sequence[str], suffix: str = ".csv",
                      range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of the files ``<root>/<folder>/*<suffix>``, no subfolders: file_path
    below ``root``, file_size, modified_at, line_no (from 1) and line."""
    spark.dataSource.register(FolderLines)
    source = spark.read.format("folder_lines").options(
        path=root, folders=",".join(folders), suffix=suffix, rangeBytes=range_bytes,
        tasks=4 * spark.sparkContext.defaultParallelism)
    before = Window.partitionBy("file_path").orderBy("range_no")
    # One row per range, so the lines are not shuffled for it.
    counts = sized_for_join(materialize(source.option("counting", "true").load().select(
        "file_path", (F.col("range_no") + 1).alias("range_no"), F.sum("lines").over(before).alias("_before"))))
    lines = source.option("counting", "false").load()
    return lines.join(counts, ["file_path", "range_no"], "left").select(
        "file_path", "file_size", F.timestamp_micros("modified_us").alias("modified_at"),
        (F.coalesce("_before", F.lit(0)) + F.col("place")).cast("int").alias("line_no"), "line")
