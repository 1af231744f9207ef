"""Landing: unpack dataset archives and copy or move staged files into the raw zone.

Both steps are spread over executors. The driver builds a listing of paths only; tasks
open the archives and files by path, so no file content passes through the driver and an
archive larger than a Spark row can be handled. Every file is written under a temporary
name and renamed into place, so a retried task leaves the same file behind, and a rerun
of the whole landing leaves the same files and the same manifest.

Paths may be on a shared mount or, as URIs, on any storage ``pyarrow.fs`` knows (HDFS, S3,
Google Cloud Storage); another scheme fails before anything is written. Spark's own readers
can read the landed files by the same path.
"""

from __future__ import annotations

import io
import posixpath
import re
import shutil
import uuid
import zipfile

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.session import new_workspace, ship_package
from terrace.sources.files import qualified_path

MANIFEST_SCHEMA = "path STRING, dataset STRING, length BIGINT"


def _local(path: str) -> str:
    """A file:// URI or plain path as a local file-system path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return path


def _storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path``, and the path within it."""
    path = _local(path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _safe_member(name: str) -> bool:
    """Whether an archive member stays inside the destination."""
    if not name or name.startswith("/") or name.startswith("\\") or ":" in name.split("/")[0]:
        return False
    parts = name.replace("\\", "/").split("/")
    return ".." not in parts


def _atomic_write(storage: fs.FileSystem, target: str, source) -> int:
    folder = posixpath.dirname(target)
    storage.create_dir(folder, recursive=True)
    tmp = f"{folder}/.landing-{uuid.uuid4().hex}"
    with storage.open_output_stream(tmp) as out:
        shutil.copyfileobj(source, out, 1 << 20)
        size = out.tell()
    storage.move(tmp, target)
    return size


def _archive_listing(spark: SparkSession, archive_root: str) -> DataFrame:
    """Archives under the root, with the dataset each one belongs to.

    An archive in a sub-folder belongs to the dataset named by that folder; an archive
    directly under the root belongs to the dataset named by its file name.
    """
    root = archive_root.rstrip("/")
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.zip").load(root).select("path"))
    rel = F.regexp_extract("path", r"^.*?" + re.escape(_local(root)) + r"/(.*)$", 1)
    folder = F.regexp_extract(rel, r"^([^/]+)/", 1)
    stem = F.regexp_extract(rel, r"^([^/.]+)", 1)
    return files.select("path", F.when(folder != "", folder).otherwise(stem).alias("dataset"))


def _members(batches):
    for batch in batches:
        rows = []
        for path, dataset in zip(batch["path"], batch["dataset"]):
            storage, place = _storage(path)
            with storage.open_input_file(place) as file, zipfile.ZipFile(file) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    rows.append((path, dataset, info.filename, _safe_member(info.filename)))
        yield pd.DataFrame(rows, columns=["archive", "dataset", "member", "safe"])


def archive_members(spark: SparkSession, archive_root: str) -> DataFrame:
    """One row per file member of every archive: archive, dataset, member, safe."""
    return _archive_listing(spark, archive_root).mapInPandas(
        _members, "archive STRING, dataset STRING, member STRING, safe BOOLEAN")


def land_archives(spark: SparkSession, archive_root: str, raw_root: str) -> DataFrame:
    """Unpack every archive under ``archive_root`` into ``<raw_root>/<dataset>/``.

    Members keep their names and bytes. A member whose name would leave the destination
    (absolute, or containing ``..``) fails the job before anything is written. Returns
    the manifest: landed path relative to ``raw_root``, dataset and size in bytes.
    """
    ship_package(spark)
    members = archive_members(spark, archive_root)
    unsafe = members.where(~F.col("safe")).select("archive", "member").limit(5).collect()
    if unsafe:
        raise ValueError(f"archive members escape the destination: {unsafe}")
    raw_root = raw_root.rstrip("/")
    _storage(raw_root)

    def unpack(batches):
        target, dest = _storage(raw_root)
        for batch in batches:
            rows = []
            # An archive is opened once for all of its members in the batch.
            for path, chosen in batch.groupby("archive"):
                storage, place = _storage(path)
                with storage.open_input_file(place) as file, zipfile.ZipFile(file) as archive:
                    for dataset, member in zip(chosen["dataset"], chosen["member"]):
                        rel = posixpath.join(dataset, member)
                        with archive.open(member) as source:
                            rows.append((rel, dataset, _atomic_write(target, posixpath.join(dest, rel), source)))
            yield pd.DataFrame(rows, columns=["path", "dataset", "length"])

    # One task per group of members: large archives are unpacked by many tasks at once.
    landed = (members.select("archive", "dataset", "member")
              .repartition(F.col("archive"), F.col("member"))
              .mapInPandas(unpack, MANIFEST_SCHEMA))
    return _materialize(spark, landed, "landing-manifest")


def land_files(spark: SparkSession, src: str, dest: str, move: bool = False) -> DataFrame:
    """Copy or move every file under ``src`` to the same relative path under ``dest``.

    Names and bytes are unchanged. A copy leaves the staged files in place. A move renames each
    file, so at every moment it is complete in exactly one of the two places, whatever stops the
    job, and the next run moves what is left. Both places must then be on one storage system.
    A file that already lies at its target with other bytes fails the move before anything is
    moved; with the same bytes it is replaced by itself. Emptied sub-folders stay.

    Returns the manifest of the files landed by this run: path relative to ``dest``, dataset (the
    first folder of that path) and length in bytes.
    """
    ship_package(spark)
    src_root, dest_root = qualified_path(spark, src), qualified_path(spark, dest)
    if f"{dest_root}/".startswith(f"{src_root}/") or f"{src_root}/".startswith(f"{dest_root}/"):
        raise ValueError("source and destination overlap")
    (storage, top), (target, dest_top) = _storage(src_root), _storage(dest_root)
    if move and not storage.equals(target):
        raise ValueError("files can only be moved within one storage system; copy them instead")
    files = walk_files(spark, src_root)
    if move:
        taken = files.mapInPandas(_conflicts(src_root, dest_root), "path STRING").limit(5).collect()
        if taken:
            raise ValueError(f"other files lie at the targets of {[r.path for r in taken]}")

    def land(batches):
        (storage, top), (target, dest_top) = _storage(src_root), _storage(dest_root)
        for batch in batches:
            rows = []
            for rel in batch["path"]:
                place, goal = posixpath.join(top, rel), posixpath.join(dest_top, rel)
                if move:
                    size = _rename(storage, place, goal)
                else:
                    with storage.open_input_stream(place) as source:
                        size = _atomic_write(target, goal, source)
                rows.append((rel, rel.split("/")[0] if "/" in rel else "", size))
            yield pd.DataFrame(rows, columns=["path", "dataset", "length"])

    return _materialize(spark, files.repartition("path").mapInPandas(land, MANIFEST_SCHEMA),
                        "move-manifest" if move else "copy-manifest")


def _rename(storage: fs.FileSystem, place: str, goal: str) -> int:
    """Move one file; a repeated task finds it moved already."""
    if storage.get_file_info(place).type == fs.FileType.File:
        storage.create_dir(posixpath.dirname(goal), recursive=True)
        storage.move(place, goal)
    return storage.get_file_info(goal).size


def walk_files(spark: SparkSession, root: str) -> DataFrame:
    """``path``, relative to ``root``, and ``length`` of all files below it, empty and hidden ones too.

    The listing is stored once: while files are moved, a repeated task must not list anew.
    """
    root = qualified_path(spark, root)
    storage, top = _storage(root)
    entries = storage.get_file_info(fs.FileSelector(top, allow_not_found=True))
    first = spark.createDataFrame([(posixpath.relpath(e.path, top),) for e in entries], "path STRING")

    def walk(batches):
        storage, top = _storage(root)
        for batch in batches:
            for path in batch["path"]:
                entry = storage.get_file_info(posixpath.join(top, path))
                found = [entry] if entry.type == fs.FileType.File else storage.get_file_info(
                    fs.FileSelector(entry.path, recursive=True))
                files = [(posixpath.relpath(e.path, top), e.size) for e in found if e.type == fs.FileType.File]
                yield pd.DataFrame(files, columns=["path", "length"]).astype({"path": str, "length": "int64"})

    return _materialize(spark, first.repartition("path").mapInPandas(walk, "path STRING, length BIGINT"), "file-listing")


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` (text as UTF-8, or binary) to ``<root>/<path>``, whole or not at all."""
    spark = files.sparkSession
    ship_package(spark)
    root = qualified_path(spark, root)

    def write(batches):
        target, top = _storage(root)
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                _atomic_write(target, posixpath.join(top, path), io.BytesIO(content.encode() if isinstance(content, str) else content))
            yield batch[["path"]]

    (files.select("path", "content").repartition("path").mapInPandas(write, "path STRING")
     .write.format("noop").mode("overwrite").save())


def _conflicts(src_root: str, dest_root: str):
    """Staged files whose target holds something else."""
    def run(batches):
        (storage, top), (target, dest_top) = _storage(src_root), _storage(dest_root)
        for batch in batches:
            other = [rel for rel in batch["path"]
                     if not _free_or_equal(storage, posixpath.join(top, rel), target, posixpath.join(dest_top, rel))]
            yield pd.DataFrame({"path": pd.Series(other, dtype=str)})
    return run


def _free_or_equal(storage: fs.FileSystem, place: str, target: fs.FileSystem, goal: str) -> bool:
    there, staged = target.get_file_info(goal), storage.get_file_info(place)
    if there.type == fs.FileType.NotFound:
        return True
    if there.type != fs.FileType.File or there.size != staged.size:
        return False
    with storage.open_input_stream(place) as a, target.open_input_stream(goal) as b:
        while block := a.read(1 << 20):
            if block != b.read(len(block)):
                return False
    return True


def _materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Run a side-effecting plan exactly once and return its result from storage."""
    path = new_workspace(spark, label)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)
