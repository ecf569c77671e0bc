"""File-system access for the commit step and the per-feed tasks, through ``pyarrow.fs``.

``pyarrow.fs`` reaches local disks, HDFS and object stores with one API, from the driver and from
Python workers alike. Only metadata and small files (control, DDL, marker) are handled on the
driver; data files are streamed by executor tasks.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyarrow import fs as pafs

CHUNK = 1 << 20


def filesystem(path: str):
    """``(FileSystem, path inside it)`` for a local path or a URL."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), local_path(path)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), os.path.abspath(path)


def local_path(uri: str) -> str:
    """``/a/b`` for ``file:/a/b``, ``file:///a/b`` or ``/a/b``."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        if rest.startswith("//"):
            rest = rest[2:]
        return rest
    return uri


def path_key(c):
    """Spark column form of :func:`local_path`, to match listed paths against known ones."""
    from pyspark.sql import functions as F

    return F.regexp_replace(c, r"^file:(//)?", "")


def makedirs(folder: str) -> None:
    fs, p = filesystem(folder)
    fs.create_dir(p, recursive=True)


def exists(path: str) -> bool:
    fs, p = filesystem(path)
    return fs.get_file_info(p).type != pafs.FileType.NotFound


def list_files(folder: str, hidden: bool = False):
    """``(name, size)`` of the files directly in ``folder``, sorted by name in byte order.

    Names starting with ``_`` or ``.`` (commit markers, checksums, scratch) are skipped unless
    ``hidden`` is set.
    """
    fs, p = filesystem(folder)
    info = fs.get_file_info(pafs.FileSelector(p.rstrip("/"), allow_not_found=True))
    out = []
    for entry in info:
        if entry.type != pafs.FileType.File:
            continue
        name = entry.base_name
        if not hidden and name[:1] in ("_", "."):
            continue
        out.append((name, entry.size))
    return sorted(out, key=lambda item: item[0].encode("utf-8"))


def list_tree(folder: str):
    """``(path, modification time, size)`` of every file under ``folder``, zero-byte ones included.

    Paths keep the scheme of a URL, so that they can be opened again.
    """
    fs, p = filesystem(folder)
    info = fs.get_file_info(pafs.FileSelector(p.rstrip("/"), recursive=True, allow_not_found=True))
    before = folder[: folder.rindex(p.strip("/"))].removesuffix("/" * p.startswith("/")) if "://" in folder and not folder.startswith("file:") else ""
    return [(before + e.path, e.mtime, e.size) for e in info if e.type == pafs.FileType.File]


def write_bytes(path: str, data: bytes) -> None:
    fs, p = filesystem(path)
    fs.create_dir(os.path.dirname(p), recursive=True)
    with fs.open_output_stream(p, compression=None) as out:
        out.write(data)


def read_bytes(path: str) -> bytes:
    fs, p = filesystem(path)
    with fs.open_input_stream(p, compression=None) as f:
        return f.read()


def delete_file(path: str) -> None:
    fs, p = filesystem(path)
    if fs.get_file_info(p).type == pafs.FileType.File:
        fs.delete_file(p)


def move(src: str, dst: str) -> None:
    """Move a file that this run made; between file systems it is copied and then removed."""
    fs, s = filesystem(src)
    target, d = filesystem(dst)
    target.create_dir(os.path.dirname(d), recursive=True)
    if target.equals(fs):
        fs.move(s, d)
    else:
        pafs.copy_files(s, d, fs, target, chunk_size=CHUNK, use_threads=False)
        fs.delete_file(s)


def work_root(spark, explicit: str = None) -> str:
    """The shared folder for scratch output of this library.

    The caller's ``spark.checkpoint.dir`` (or the context's checkpoint folder) is used. Only in a
    local-mode session without one is a temporary folder made and set as the checkpoint folder.
    """
    if explicit:
        return explicit
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="feedforge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def saved(df):
    """``df``, computed once and kept in the shared checkpoint folder, where no lost executor takes it."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def new_run_dir(spark, label: str = "run", explicit: str = None) -> str:
    """A fresh folder for one run under the work root."""
    base = work_root(spark, explicit)
    if base.startswith("file:"):
        base = base[len("file:"):]
        while base.startswith("//"):
            base = base[1:]
    path = os.path.join(base, "feedforge", f"{label}-{uuid.uuid4().hex[:12]}")
    makedirs(path)
    return path
