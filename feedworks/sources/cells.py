"""Reading a wide-column table kept in cell layout.

Each row is one cell version: ``row_key, family, qualifier, cell_value``
(bytes) and ``version``.  ``write_cells`` stores cells in row-key order, so every
row group covers a narrow range of keys, and the data source ``cells`` reads such a
table with one task for each range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedworks.functions.binary import utf8
from feedworks.functions.delimited import to_long

CELL_COLUMNS = ["row_key", "family", "qualifier", "cell_value", "version"]
RANGE_CELLS = 4_000_000
FOOTER_THREADS = 16


@dataclass
class KeyRange(InputPartition):
    """Row keys from ``start`` up to ``stop`` (None: no bound), and the row groups that hold some."""

    start: bytes | None
    stop: bytes | None
    row_groups: dict[str, list[int]]


@dataclass
class RowGroup:
    path: str
    number: int
    cells: int
    first_key: bytes
    last_key: bytes | None


def key_ranges(groups: list[RowGroup], range_cells: int, start: bytes | None = None,
               stop: bytes | None = None) -> list[KeyRange]:
    """Cut the keys from ``start`` to ``stop`` into ranges of about ``range_cells`` cells.

    Ranges begin where a row group does, so sorted groups are read once.  A row group whose keys
    reach over a bound is read for both ranges.
    """
    groups = [g for g in groups if (stop is None or g.first_key < stop)
              and (start is None or g.last_key is None or g.last_key >= start)]
    bounds, cells = [], 0
    for group in sorted(groups, key=lambda g: g.first_key):
        if cells >= range_cells and group.first_key > max(bounds[-1:] + [start or b""]):
            bounds.append(group.first_key)
            cells = 0
        cells += group.cells
    ranges = [KeyRange(a, b, {}) for a, b in zip([start, *bounds], [*bounds, stop])]
    for group in groups:
        last = len(bounds) if group.last_key is None else bisect_right(bounds, group.last_key)
        for part in ranges[bisect_right(bounds, group.first_key):last + 1]:
            part.row_groups.setdefault(group.path, []).append(group.number)
    return [r for r in ranges if r.row_groups]


class CellReader(DataSourceReader):
    """Plans ranges from the key bounds in the files' footers and reads each by itself."""

    def __init__(self, options):
        self.uri = options["path"]
        self.range_cells = int(options.get("rangeCells", RANGE_CELLS))
        self.start, self.stop = (bytes.fromhex(options[k]) if options.get(k) else None
                                 for k in ("startHex", "stopHex"))

    def _row_groups(self, store: fs.FileSystem, path: str) -> list[RowGroup]:
        footer = pq.read_metadata(path, filesystem=store)
        column = footer.schema.to_arrow_schema().get_field_index("row_key")
        found = []
        for i in range(footer.num_row_groups):
            group = footer.row_group(i)
            keys = group.column(column).statistics
            bounds = (keys.min, keys.max) if keys is not None and keys.has_min_max else (b"", None)
            if group.num_rows:
                found.append(RowGroup(path, i, group.num_rows, *bounds))
        return found

    def partitions(self) -> list[KeyRange]:
        store, root = fs.FileSystem.from_uri(self.uri)
        files = [root] if store.get_file_info(root).is_file else [
            f.path for f in store.get_file_info(fs.FileSelector(root, recursive=True))
            if f.is_file and f.path.endswith(".parquet")]
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            groups = [g for found in pool.map(lambda f: self._row_groups(store, f), files) for g in found]
        return key_ranges(groups, self.range_cells, self.start, self.stop)

    def read(self, partition: KeyRange) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.uri)
        seen: set[bytes] = set()
        for path, numbers in (partition.row_groups.items() if partition else ()):
            with pq.ParquetFile(path, filesystem=store) as file:
                for batch in file.iter_batches(row_groups=numbers, columns=CELL_COLUMNS):
                    batch = batch.select(CELL_COLUMNS)
                    if partition.start is not None:
                        batch = batch.filter(pc.greater_equal(batch["row_key"], partition.start))
                    if partition.stop is not None:
                        batch = batch.filter(pc.less(batch["row_key"], partition.stop))
                    keys = batch["row_key"].dictionary_encode()
                    held, places = np.unique(keys.indices.to_numpy(), return_index=True)
                    first = np.zeros(batch.num_rows, bool)
                    for key, place in zip(keys.dictionary.take(pa.array(held)).to_pylist(), places.tolist()):
                        if key not in seen:
                            seen.add(key)
                            first[place] = True
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(first)], [*CELL_COLUMNS, "first_of_row"])


class CellTable(DataSource):
    """Format ``cells``: a folder written by ``write_cells``.

    ``first_of_row`` marks one cell of each row key, so their number is known after one scan.
    """

    @classmethod
    def name(cls) -> str:
        return "cells"

    def schema(self) -> str:
        return ("row_key binary, family binary, qualifier binary, cell_value binary, version bigint, "
                "first_of_row boolean")

    def reader(self, schema) -> CellReader:
        return CellReader(self.options)


def scan_cells(spark: SparkSession, path: str, start: bytes | None = None, stop: bytes | None = None,
               range_cells: int = RANGE_CELLS) -> DataFrame:
    """Cells of the row keys from ``start`` up to ``stop``, each range of keys in a task of its own.

    Only row groups that can hold such keys are read, each range in the order of storage and a
    batch at a time.  The table must lie in a store that Arrow can open.
    """
    spark.dataSource.register(CellTable)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = folder.getFileSystem(spark._jsc.hadoopConfiguration()).resolvePath(folder).toString()
    reader = spark.read.format("cells").option("rangeCells", range_cells)
    for name, key in (("startHex", start), ("stopHex", stop)):
        reader = reader.option(name, key.hex()) if key else reader
    return reader.load(uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") else uri)


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """All cells of a table in cell layout, in whatever order they are stored."""
    return spark.read.parquet(path)


def decode_cells(cells: DataFrame) -> DataFrame:
    """One row per cell version, every part decoded from UTF-8, version kept."""
    return cells.select(utf8("row_key").alias("row_key"), utf8("family").alias("family"),
                        utf8("qualifier").alias("qualifier"), utf8("cell_value").alias("value"),
                        "version")


def latest_values(cells: DataFrame, family: str, qualifiers: dict[str, str]) -> DataFrame:
    """One row per row key with the latest value of each qualifier, parsed as BIGINT.

    ``qualifiers`` maps qualifier name to output column.  Keys are grouped
    on their raw bytes and shown decoded.
    """
    fam = cells.where(F.col("family") == F.lit(bytearray(family.encode())))
    q = utf8("qualifier")
    picks = [F.max_by(F.col("cell_value"), F.when(q == name, F.col("version"))).alias(out)
             for name, out in qualifiers.items()]
    latest = fam.groupBy("row_key").agg(*picks)
    return latest.select(utf8("row_key").alias("row_key"),
                         *[to_long(utf8(out)).alias(out) for out in qualifiers.values()])
