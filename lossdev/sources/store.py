"""Versioned Parquet tables with atomic replacement.

Every write goes to a new version folder and is committed with a marker file. Readers use the latest committed
version, so an interrupted job never exposes a partial write. Files are never overwritten, and a store instance
deletes only versions that it wrote, and only on request. Each table supports one writer at a time.

    <root>/<table>/<part>/v000001/*.parquet
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lossdev.schemas import SCHEMAS
from lossdev.session import run_concurrently, configure
from lossdev.sources.files import Folder
from lossdev.sources.scratch import PARQUET_OPTIONS, new_scratch_path

DEFAULT_PARTITION = "all"
COMMIT_MARKER = "_COMMITTED"


class Store:
    """A folder of tables, each with one or more independently written partitions, such as one per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, root)
        self._own_versions: set[str] = set()

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Store":
        """Open the store at ``root``, or a new store in the cluster's shared folder if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    def area(self, name: str) -> "Store":
        """Return a store rooted at a subfolder, for grouping related tables."""
        area = Store(self.spark, f"{self.folder.path}/{name}")
        area._own_versions = self._own_versions
        return area

    def write(
        self,
        table: str,
        df: DataFrame,
        part: str = DEFAULT_PARTITION,
        partition_by: str | None = None,
    ) -> str:
        """Create or replace a table or one of its partitions, and return the path of the new version."""
        target = _next_version(self.folder / f"{table}/{part}")
        df.write.options(**PARQUET_OPTIONS).parquet(
            target.path, partitionBy=partition_by
        )
        if part == DEFAULT_PARTITION:
            self._own_versions.add(target.path)
        target.touch(COMMIT_MARKER)
        return target.path

    def write_all(
        self, tables: Mapping[str, DataFrame], part: str = DEFAULT_PARTITION
    ) -> None:
        """Write several tables concurrently."""
        run_concurrently(
            self.spark,
            [partial(self.write, table, df, part) for table, df in tables.items()],
        )

    def part_names(self, table: str) -> list[str]:
        """Return a table's partition names in descending order, including uncommitted partitions."""
        return (self.folder / table).subfolders()[::-1]

    def part(self, table: str, name: str) -> str | None:
        """Return the path of a partition's latest committed version, or None if there is none."""
        version = _current_version(self.folder / f"{table}/{name}")
        return version.path if version else None

    def newest_parts(self, table: str) -> Iterator[tuple[str, str]]:
        """Yield the name and current path of each committed partition, in descending name order."""
        return (
            (name, path)
            for name in self.part_names(table)
            if (path := self.part(table, name))
        )

    def parts(self, table: str) -> dict[str, str]:
        return dict(self.newest_parts(table))

    def exists(self, table: str) -> bool:
        return any(self.newest_parts(table))

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of a table, using its declared schema if it has one. Later writes do not affect it."""
        paths = self.parts(table).values()
        if not paths:
            raise LookupError(f"there is no table {table} in {self.folder.path}")
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(*paths)

    def read_as_written(self, table: str) -> DataFrame:
        """Read all stored columns of a table, including undeclared ones such as load metadata."""
        return self.spark.read.parquet(*self.parts(table).values())

    def superseded(self, table: str) -> list[str]:
        """Return the paths of superseded versions. New readers ignore them, so the store's owner may delete them."""
        folder = self.folder / table
        return [
            f"{folder.path}/{part}/{version}"
            for part, current_path in self.parts(table).items()
            for version in (folder / part).subfolders()
            if version < current_path.rsplit("/", 1)[1]
        ]

    def erase_superseded(self, table: str) -> None:
        """Delete only those superseded versions of a table that were written through this store instance."""
        for path in self._own_versions.intersection(self.superseded(table)):
            Folder(self.spark, path).discard()

    @contextmanager
    def new_release(self, name: str) -> Iterator["Store"]:
        """Yield an empty store whose tables atomically replace the area ``name`` if the block exits without error."""
        target = _next_version(self.folder / name)
        yield Store(self.spark, target.path)
        target.touch(COMMIT_MARKER)

    def has_release(self, name: str) -> bool:
        return _current_version(self.folder / name) is not None

    def release(self, name: str) -> "Store":
        """Return the latest committed release of an area."""
        version = _current_version(self.folder / name)
        if version is None:
            raise LookupError(
                f"nothing has been released as {name} in {self.folder.path}"
            )
        return Store(self.spark, version.path)


def _next_version(folder: Folder) -> Folder:
    existing_versions = [int(name[1:]) for name in folder.subfolders()]
    return folder / f"v{max(existing_versions, default=0) + 1:06d}"


def _current_version(folder: Folder) -> Folder | None:
    committed_versions = (
        name
        for name in reversed(folder.subfolders())
        if folder.has(f"{name}/{COMMIT_MARKER}")
    )
    latest_version = next(committed_versions, None)
    return folder / latest_version if latest_version else None
