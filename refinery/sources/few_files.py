"""A few large files written by many tasks.

Spark writes a file in one task, so that task reads every row of the file.
Formats whose files can be put together byte by byte need not: ``write_few``
lets each task write a small part and then copies the parts to their places in
the files wanted, where each task fills one window of a file.

Filling a window takes a file system that writes inside a file: a local or a
mounted one, not HDFS or an object store.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from refinery.sources.workspace import file_system, shuffle_files_dropped

WINDOW = 64 << 20  # bytes of a file that one task fills
BLOCK = 1 << 20  # bytes that a task holds at a time


def writes_inside_files(spark: SparkSession, path: str) -> bool:
    return file_system(spark, path)[0].getUri().getScheme() == "file"


def _windows(target: str, parts: Iterable[tuple[str, int]]) -> list[tuple]:
    """``(target, offset, pieces)`` for each window of the file; a piece is ``(part, start, length)``."""
    windows, end = defaultdict(list), 0
    for part, size in parts:
        start = 0
        while start < size:
            length = min(size - start, WINDOW - end % WINDOW)
            windows[end // WINDOW].append((part, start, length))
            start, end = start + length, end + length
    return [(target, i * WINDOW, pieces) for i, pieces in windows.items()]


def _fill(window: tuple) -> None:
    """Write one window; a repeated task writes the same bytes again."""
    target, offset, pieces = window
    for part, start, length in pieces:
        # The file is made by whichever task comes first, and never cut, as others write to it too.
        with open(part, "rb") as source, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
            source.seek(start)
            out.seek(offset)
            offset += length
            while length:
                block = source.read(min(length, BLOCK))
                if not block:
                    raise EOFError(f"{part} is shorter than it was")
                out.write(block)
                length -= len(block)


def write_few(df: DataFrame, output_dir: str, n: int, write: Callable[[DataFrame, str], None]) -> None:
    """Write ``df`` as ``n`` files into the new folder ``output_dir``; partition ``i`` goes to file ``i % n``.

    ``write(df, folder)`` writes one part per partition. The parts lie in a hidden folder until the files
    are whole, so they take the room of the output once more.
    """
    spark = df.sparkSession
    fs, folder = file_system(spark, output_dir)
    if fs.exists(folder):
        raise AnalysisException(f"[PATH_ALREADY_EXISTS] Path {output_dir} already exists.")
    hidden = f"{output_dir.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    try:
        with shuffle_files_dropped(spark):
            write(df, hidden)
        files, markers, windows, moves = defaultdict(list), [], [], []
        for status in fs.listStatus(path(hidden)):
            name = status.getPath().getName()
            if name.startswith("part-"):
                files[int(name.split("-")[1]) % n].append((name, status.getLen()))
            else:
                markers.append((name, name))
        local = path(hidden).toUri().getPath()
        for i, parts in sorted(files.items()):
            parts.sort()
            joined = parts[0][0]
            if len(parts) > 1:
                joined = f"_file-{i}"
                windows += _windows(f"{local}/{joined}", [(f"{local}/{name}", size) for name, size in parts])
            moves.append((joined, parts[0][0]))
        if windows:
            spark.sparkContext.parallelize(windows, len(windows)).foreach(_fill)
        for name, new in moves + markers:  # the mark of a complete folder comes last
            if not fs.rename(path(f"{hidden}/{name}"), path(f"{output_dir}/{new}")):
                raise RuntimeError(f"could not move {new} to {output_dir}")
    finally:
        fs.delete(path(hidden), True)
