"""Files that tasks write to and read from the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

from pyarrow import fs
from pyspark.sql import SparkSession

from kibble.sources.storage import new_run_folder, shared_root

#: Byte ranges of one file no further apart than this are read at once ...
GAP = 64 << 10
#: ... up to about so many bytes.
READ = 8 << 20


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder for files, as a URI that pyarrow can open on every executor."""
    uri = f"{new_run_folder(f'{shared_root(spark)}/kibble/corpus')}/{name}"
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path)
    return uri


def create(folder: str, suffix: str) -> tuple[str, object]:
    """(URI, stream) of a new file.

    Each attempt of a task writes a file of its own, and only the index rows
    of the attempt that Spark accepts name it; what failed attempts leave is
    never read.
    """
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = fs.FileSystem.from_uri(uri)
    return uri, system.open_output_stream(path, compression=None)


def read_ranges(ranges: Iterable[tuple[str, int, int]]) -> Iterator[bytes]:
    """The bytes of each (file, offset, size); ranges that follow each other closely share a read."""
    run: list[tuple[str, int, int]] = []

    def read() -> Iterator[bytes]:
        system, path = fs.FileSystem.from_uri(run[0][0])
        first, last = run[0][1], run[-1][1] + run[-1][2]
        with system.open_input_file(path) as f:
            data = memoryview(f.read_at(last - first, first))
        yield from (bytes(data[at - first : at - first + size]) for _, at, size in run)

    for file, at, size in ranges:
        if run and (file != run[0][0] or not 0 <= at - run[-1][1] - run[-1][2] <= GAP or at + size - run[0][1] > READ):
            yield from read()
            run = []
        run.append((file, at, size))
    if run:
        yield from read()
