"""Commit of a bundle into its delivery folder: data, control, DDL, then the ready marker.

The marker is the only signal that a bundle is complete, because renames on object stores are not
atomic. So an older marker of the same stem is removed before anything is rewritten, every file is
written in order, any failure stops the sequence, and the marker goes last and only for a ready
extract.
"""

from __future__ import annotations

import hashlib

from feedforge import storage
from feedforge.functions.naming import BundleNames

EMPTY_MD5 = hashlib.md5(b"").hexdigest()

KINDS = ("data", "control", "ddl", "marker")


def publish_bundle(
    names: BundleNames,
    delivery_dir: str,
    data_path: str,
    data_checksum: str,
    control_text: str,
    ddl_text: str,
    ready: bool,
    step_hook=None,
) -> list:
    """Deliver one bundle; returns one manifest row per delivered file, in delivery order.

    ``data_path`` is the assembled gzip file, moved into place. ``data_checksum`` is the MD5 of its
    decompressed bytes. ``step_hook(kind, names)``, when given, runs after each delivered file.
    """
    base = delivery_dir.rstrip("/")
    storage.makedirs(base)
    marker = f"{base}/{names.ok_file}"
    withdraw_marker(names, base)
    delivered = []

    def done(seq, kind, file_name, size, md5):
        delivered.append({"seq": seq, "kind": kind, "file_name": file_name, "bytes": size, "content_md5": md5})
        if step_hook is not None:
            step_hook(kind, names)

    data_target = f"{base}/{names.data_file}"
    storage.delete_file(data_target)
    storage.move(data_path, data_target)
    done(1, "data", names.data_file, _size(data_target), data_checksum)

    ctl = control_text.encode("utf-8")
    storage.write_bytes(f"{base}/{names.ctl_file}", ctl)
    done(2, "control", names.ctl_file, len(ctl), hashlib.md5(ctl).hexdigest())

    ddl = ddl_text.encode("utf-8")
    storage.write_bytes(f"{base}/{names.ddl_file}", ddl)
    done(3, "ddl", names.ddl_file, len(ddl), hashlib.md5(ddl).hexdigest())

    if ready:
        storage.write_bytes(marker, b"")
        done(4, "marker", names.ok_file, 0, EMPTY_MD5)
    return delivered


def withdraw_marker(names: BundleNames, delivery_dir: str) -> None:
    """Take back the ready marker of a stem, so that no consumer loads a bundle that no longer holds."""
    storage.delete_file(f"{delivery_dir.rstrip('/')}/{names.ok_file}")


def _size(path: str) -> int:
    fs, p = storage.filesystem(path)
    return fs.get_file_info(p).size
