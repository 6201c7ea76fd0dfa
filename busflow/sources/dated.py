"""A table that grows by appends, stored by date, whose small files are merged while it is read.

Rows are written as pieces, one folder for each append or merge and date.  A version lists
the pieces that make up the table; readers take the newest version, so they see all rows
of an append or none, and either the small files of a date or the merged ones.  A new
version appears by a change of its folder's name, which only one writer can win; the other
one applies its change to the version that won.  An append or merge that stops midway leaves
pieces that no version lists.

::

    <root>/pieces/piece=<id>/<date column>=<date>/    rows
    <root>/versions/<n>/                              the pieces of version n
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from busflow.sources.files import Folders

FILE_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Piece:
    name: str
    date: str
    files: int
    size: int


class DatedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType, date: str = "ingest_date"):
        """``schema`` are the columns of the rows; ``date`` names the one that the table is stored by."""
        self.spark, self.root, self.schema, self.date = spark, root.rstrip("/"), schema, date
        self.folders = Folders(spark)
        self.folders.make(f"{self.root}/versions")

    def _path(self, name: str, date: str = "") -> str:
        return f"{self.root}/pieces/piece={name}" + (f"/{self.date}={date}" if date else "")

    def pieces(self) -> tuple[int, list[Piece]]:
        """The newest version's number and its pieces."""
        versions = [int(n) for n in self.folders.names(f"{self.root}/versions") if n.isdigit()]
        if not versions:
            return 0, []
        rows = self.spark.read.schema("name string, date string, files int, size bigint").parquet(f"{self.root}/versions/{max(versions):012d}")
        return max(versions), [Piece(*row) for row in rows.collect()]

    def _written(self, rows: DataFrame) -> list[Piece]:
        """Write ``rows`` as a new piece of every date that they have."""
        name = uuid.uuid4().hex
        rows.write.partitionBy(self.date).parquet(self._path(name))
        dates = [n.partition("=")[2] for n in self.folders.names(self._path(name)) if n.startswith(f"{self.date}=")]
        return [Piece(name, date, *self.folders.content(self._path(name, date))) for date in dates]

    def _change(self, added: list[Piece], removed: list[Piece]) -> bool:
        """Make a version with ``added`` in place of ``removed``; False if another one has replaced those already."""
        while True:
            version, pieces = self.pieces()
            if not set(removed) <= set(pieces):
                return False
            now = [p for p in pieces if p not in set(removed)] + added
            ready = f"{self.root}/versions/_{uuid.uuid4().hex}"
            rows = [(p.name, p.date, p.files, p.size) for p in now]
            self.spark.createDataFrame(rows, "name string, date string, files int, size bigint").coalesce(1).write.parquet(ready)
            try:
                self.folders.move(ready, f"{self.root}/versions/{version + 1:012d}")
                return True
            except FileExistsError:  # another writer was faster
                self.folders.remove(ready)

    def append(self, rows: DataFrame) -> None:
        """Add ``rows``; readers see all of them or none."""
        added = self._written(rows.select(*self.schema.fieldNames()))
        if added:
            self._change(added, [])

    def read(self, dates: list[str] | None = None) -> DataFrame:
        """The rows of the newest version, or those of ``dates`` only, whose files alone are read."""
        paths = [self._path(p.name, p.date) for p in self.pieces()[1] if dates is None or p.date in dates]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/pieces").parquet(*paths)

    def files(self) -> dict[str, int]:
        """How many files hold each date."""
        found: dict[str, int] = {}
        for piece in self.pieces()[1]:
            found[piece.date] = found.get(piece.date, 0) + piece.files
        return found

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Merge the files of every date that has more than it needs; returns these dates.

        Rows appended meanwhile are kept, as they are in pieces of their own.
        """
        by_date: dict[str, list[Piece]] = {}
        for piece in self.pieces()[1]:
            by_date.setdefault(piece.date, []).append(piece)
        needed = {date: -(-sum(p.size for p in pieces) // file_bytes) for date, pieces in by_date.items()}
        crowded = [date for date, pieces in by_date.items() if sum(p.files for p in pieces) > max(1, needed[date])]
        if not crowded:
            return []
        old = [p for date in crowded for p in by_date[date]]
        rows = self.spark.read.schema(self.schema).option("basePath", f"{self.root}/pieces").parquet(*[self._path(p.name, p.date) for p in old])
        # A date's rows are dealt over as many tasks as it needs files.
        counts = F.create_map(*[F.lit(x) for date in crowded for x in (date, max(1, needed[date]))])
        share = F.pmod(F.xxhash64(*[c for c in self.schema.fieldNames() if c != self.date]), counts[F.col(self.date).cast("string")])
        merged = self._written(rows.repartition(max(1, sum(max(1, needed[d]) for d in crowded)), self.date, share))
        return sorted(crowded) if self._change(merged, old) else []
