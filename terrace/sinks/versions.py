"""Tables published in versions, so that readers always see one complete state.

A version names the folders of every table it covers. Publishing writes new folders beside the
old ones and then switches, for all tables at once; a run that stops before the switch leaves
readers and the next run with the version before it. Earlier versions stay readable and can be
made current again.

Below ``root`` lie ``data/<table>/<folder>`` with Parquet files, ``versions/<number>`` with the
folders of each table as JSON, and ``current/<step>-<number>``, an empty file per switch. Files
are created whole or not at all by every storage that Spark writes to, so the newest of the empty
files decides. Nothing is ever deleted here: ``superseded`` lists the folders that the current
version no longer needs, for whoever looks after the storage.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class VersionedTables:
    """The tables below ``root``. One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._path("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}" if name else self.root)

    def _names(self, folder: str) -> list[str]:
        place = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(place)) if self._fs.exists(place) else []

    def _create(self, name: str, text: str = "") -> None:
        out = self._fs.create(self._path(name), False)
        out.write(text.encode())
        out.close()

    def versions(self) -> list[int]:
        """Numbers of all complete versions."""
        return sorted({int(name.split("-")[1]) for name in self._names("current")})

    def current(self) -> int | None:
        """Number of the version that readers see; None before the first."""
        switches = self._names("current")
        return int(switches[-1].split("-")[1]) if switches else None

    def _content(self, version: int | None = None) -> dict:
        version = self.current() if version is None else version
        if version is None:
            return {"tables": {}, "notes": {}}
        source = self._fs.open(self._path(f"versions/{version:08d}"))
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def notes(self, version: int | None = None) -> dict:
        """What the version's writer noted down with it."""
        return self._content(version)["notes"]

    def folders(self, table: str, version: int | None = None) -> list[str]:
        """The folders that hold a table's rows."""
        return [f"{self.root}/data/{table}/{name}" for name in self._content(version)["tables"].get(table, [])]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table as the current or a given version has it."""
        folders = self.folders(table, version)
        if not folders:
            raise ValueError(f"no table {table!r} at {self.root} in version {version or self.current()}")
        return self.spark.read.parquet(*folders)

    def commit(self, replace: dict[str, DataFrame] | None = None, add: dict[str, DataFrame] | None = None,
               keep: dict[str, list[str]] | None = None, notes: dict | None = None) -> int:
        """Publish a version: tables of ``replace`` get new rows, those of ``add`` get more rows.

        Other tables and notes stay as they are. ``keep`` lists folders of a replaced table that
        remain beside its new rows. Plans may read the current version. Returns the new number.
        """
        before = self._content()
        tables = dict(before["tables"])
        for table, df in (replace or {}).items():
            kept = [folder.rsplit("/", 1)[1] for folder in (keep or {}).get(table, [])]
            tables[table] = [*kept, self._write(table, df)]
        for table, df in (add or {}).items():
            tables[table] = [*tables.get(table, []), self._write(table, df)]
        version = max([0, *map(int, self._names("versions"))]) + 1
        self._create(f"versions/{version:08d}", json.dumps({"tables": tables, "notes": before["notes"] | (notes or {})}))
        self.make_current(version)
        return version

    def _write(self, table: str, df: DataFrame) -> str:
        name = uuid.uuid4().hex[:16]
        df.write.parquet(f"{self.root}/data/{table}/{name}")
        return name

    def make_current(self, version: int) -> None:
        """Let readers see a complete version, such as an earlier one."""
        if f"{version:08d}" not in self._names("versions"):
            raise ValueError(f"no version {version} at {self.root}")
        self._create(f"current/{len(self._names('current')) + 1:08d}-{version:08d}")

    def superseded(self, table: str) -> list[str]:
        """Folders of a table that the current version does not use, those of stopped runs included."""
        used = {folder.rsplit("/", 1)[1] for folder in self.folders(table)}
        return [f"{self.root}/data/{table}/{name}" for name in self._names(f"data/{table}") if name not in used]

    def file_sizes(self, folder: str) -> list[int]:
        """Sizes in bytes of the data files in a folder."""
        found = self._fs.listStatus(self._jvm.org.apache.hadoop.fs.Path(folder))
        return [s.getLen() for s in found if not s.getPath().getName().startswith(("_", "."))]
