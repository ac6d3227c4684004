"""Small file-system helpers over Hadoop's FileSystem API, so paths work on any cluster store.

Jobs publish a folder by writing it under a staging name and renaming it into place; a reader
therefore sees a finished folder or none. Deletion is limited to paths this process created.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession

_CREATED: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _created(path: str) -> bool:
    return any(path == c or path.startswith(c.rstrip("/") + "/") for c in _CREATED)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def same_path(spark: SparkSession, one: str, other: str) -> bool:
    """Whether two spellings, such as with and without a scheme, name one path."""
    return len({(fs.getUri().toString(), fs.makeQualified(p).toUri().getPath()) for fs, p in (_fs(spark, one), _fs(spark, other))}) == 1


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, bytes) of the data files under `path`, recursively, skipping hidden files."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        s = it.next()
        name = s.getPath().getName()
        if not name.startswith(("_", ".")):
            out.append((s.getPath().toString(), int(s.getLen())))
    return out


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise IOError(f"could not move {src} to {dst}")
    if _created(src):
        _CREATED.add(dst)


def staging_path(parent: str, label: str) -> str:
    path = os.path.join(parent, "_staging", f"{label}-{uuid.uuid4().hex}")
    _CREATED.add(path)
    return path


def write_json(spark: SparkSession, path: str, value) -> bool:
    """Write a new small JSON document under a staging name, then rename it into place.

    Documents are never overwritten: returns False when `path` already exists.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    tmp = spark._jvm.org.apache.hadoop.fs.Path(path + f".tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(json.dumps(value, default=str).encode("utf-8")))
    out.close()
    moved = bool(fs.rename(tmp, p))
    if not moved:
        fs.delete(tmp, False)
    _CREATED.add(path)
    return moved


def latest_json(spark: SparkSession, folder: str, default=None):
    """The document with the highest numbered name (`<n>.json`) in `folder`."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return default
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    numbered = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
    return read_json(spark, os.path.join(folder, f"{numbered[-1]}.json"), default) if numbered else default


def read_json(spark: SparkSession, path: str, default=None):
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return default
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return json.loads("\n".join(lines))


def delete_created(spark: SparkSession, path: str) -> bool:
    """Delete a path only if this process created it (or it lies under one it created)."""
    if not _created(path):
        return False
    fs, p = _fs(spark, path)
    return bool(fs.delete(p, True))


def mark_created(path: str) -> None:
    _CREATED.add(path)
