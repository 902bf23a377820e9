"""All-or-nothing tables on any Hadoop-compatible file system.

A table is a folder ``{root}/{name}/``. Replacing its content writes a fresh
version folder ``v=<nanoseconds>-<id>/``, with a key where one is given; adding rows writes a folder
``a=<nanoseconds>-<id>-<key>/``, or for many keys at once ``k=<nanoseconds>-<id>/`` with a
folder ``key=<key>/`` for each. Spark's job commit writes the ``_SUCCESS``
marker only once every task has committed, and readers take the newest version
with the marker and the additions made since. A failed or stopped write
therefore never changes what readers see, and can simply run again.

Versions of earlier runs are left in place; how long to keep them is for the
operator of the warehouse to decide.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_MARKER = "_SUCCESS"
_VERSION = "v="
_ADDITION = "a="
_KEYED = "k="


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def table_folder(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _writes_newest_first(spark: SparkSession, root: str, name: str):
    """The file system and the folder names of all writes to a table, unfinished ones too."""
    fs, folder = _hadoop_path(spark, table_folder(root, name))
    if not fs.exists(folder):
        return fs, []
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    writes = [n for n in names if n.startswith((_VERSION, _ADDITION, _KEYED))]
    return fs, sorted(writes, key=lambda n: n[len(_VERSION):], reverse=True)


def _committed(spark: SparkSession, fs, root: str, name: str, write: str) -> bool:
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_folder(root, name)}/{write}/{_MARKER}"))


def _folders_by_key(spark: SparkSession, fs, root: str, name: str, write: str) -> dict[str | None, str]:
    """The folders of one write by the key that their rows were added under, None for a version."""
    path = f"{table_folder(root, name)}/{write}"
    if write.startswith(_VERSION):
        return {None: path}
    if write.startswith(_ADDITION):
        return {write.split("-", 2)[2]: path}
    folders = [s.getPath().getName() for s in fs.listStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path))]
    return {f[len("key="):]: f"{path}/{f}" for f in folders if f.startswith("key=")}


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    """Paths of the committed versions of a table, oldest first."""
    fs, writes = _writes_newest_first(spark, root, name)
    return [f"{table_folder(root, name)}/{w}" for w in reversed(writes)
            if w.startswith(_VERSION) and _committed(spark, fs, root, name, w)]


def current_paths(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders that hold a table's rows now, newest first: the newest committed version and the
    committed additions since, of those with one key the newest. Empty for a table never written."""
    fs, writes = _writes_newest_first(spark, root, name)
    paths, replaced = [], set()
    for write in writes:
        if not _committed(spark, fs, root, name, write):
            continue
        folders = _folders_by_key(spark, fs, root, name, write)
        paths += [folder for key, folder in folders.items() if key not in replaced]
        if write.startswith(_VERSION):
            break
        replaced |= folders.keys()
    return paths


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return bool(current_paths(spark, root, name))


def _write_name(prefix: str, after: str | None = None) -> str:
    moment = int(re.findall(r"/[vak]=(\d+)-", after)[-1]) + 1 if after else time.time_ns()
    return f"{prefix}{moment:020d}-{uuid.uuid4().hex[:8]}"


def _written(spark: SparkSession, root: str, name: str, prefix: str, key: str) -> str | None:
    """Path of the committed write that carries ``key``, if there is one."""
    fs, writes = _writes_newest_first(spark, root, name)
    done = [w for w in writes if w.startswith(prefix) and w.endswith(f"-{key}") and _committed(spark, fs, root, name, w)]
    return f"{table_folder(root, name)}/{done[0]}" if done else None


def write_table(df: DataFrame, root: str, name: str, key: str | None = None, after: str | None = None) -> str:
    """Replace a table's content with ``df`` as one new version; returns its path.

    Readers switch to the new content only when the whole write has committed.
    With a ``key``, nothing is written when a version with it has committed before.
    ``after`` is the newest folder that ``df`` was made from: rows that others add
    while this version is made then come after it, and readers keep them.
    """
    if key and (done := _written(df.sparkSession, root, name, _VERSION, key)):
        return done
    path = f"{table_folder(root, name)}/{_write_name(_VERSION, after)}" + (f"-{key}" if key else "")
    df.write.mode("errorifexists").parquet(path)
    return path


def add_rows(df: DataFrame, root: str, name: str, key: str) -> None:
    """Add the rows of ``df`` to a table, once for each ``key``.

    When an addition with this key has committed before, nothing is written, so
    a batch that runs again after a failure doubles no row.
    """
    if not _written(df.sparkSession, root, name, _ADDITION, key):
        df.write.mode("errorifexists").parquet(f"{table_folder(root, name)}/{_write_name(_ADDITION)}-{key}")


def _replaceable(spark: SparkSession, root: str, name: str, keys: set[str]) -> set[str]:
    """Those of ``keys`` that rows have been added under. Once a newer version holds such rows
    they cannot be told apart, which is an error."""
    fs, writes = _writes_newest_first(spark, root, name)
    newest: dict[str | None, str] = {}
    for write in writes:
        if not write.startswith(_VERSION) and _committed(spark, fs, root, name, write):
            newest = _folders_by_key(spark, fs, root, name, write) | newest
    current = set(current_paths(spark, root, name))
    for key in keys & newest.keys():
        if newest[key] not in current:
            raise ValueError(f"table {name!r} was rewritten since {key} was added; load the table anew")
    return keys & newest.keys()


def replace_rows(df: DataFrame, root: str, name: str, keys: set[str]) -> None:
    """Put the rows of ``df`` in place of those added to a table under ``keys``, or add them if there are none.

    The column ``key`` of ``df`` says which key a row belongs to. One write takes in all keys. Readers switch
    from the old rows of a key to its new ones when the write has committed; no other row is written again.
    """
    spark = df.sparkSession
    old = _replaceable(spark, root, name, keys)
    write = _write_name(_KEYED)
    df.write.mode("errorifexists").partitionBy("key").parquet(f"{table_folder(root, name)}/{write}")
    fs, _ = _hadoop_path(spark, root)
    without_rows = keys - _folders_by_key(spark, fs, root, name, write).keys()
    # A key without rows has no folder in that write; an empty addition replaces what it had.
    for key in sorted(without_rows):
        if key in old or not table_exists(spark, root, name):
            spark.createDataFrame([], df.drop("key").schema).write.parquet(
                f"{table_folder(root, name)}/{_write_name(_ADDITION)}-{key}")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current content of a stored table."""
    paths = current_paths(spark, root, name)
    if not paths:
        raise FileNotFoundError(f"table {name!r} has no committed version under {root}")
    return spark.read.parquet(*paths)


def drop_version(spark: SparkSession, path: str) -> None:
    """Remove one version folder that the calling job wrote in the same run.

    A job passes back the path that :func:`write_table` returned to it, never a
    path from elsewhere.
    """
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)
