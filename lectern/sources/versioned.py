"""Folders whose contents are replaced by publishing new versions, never by deleting.

A write goes to `<folder>/v=<n>/` and is published by a commit marker
`<folder>/_commits/<n>` after all its files are written; readers take the
newest committed version.  "Replacing" a folder's contents therefore never
removes the files a reader may be using, and a stopped writer leaves an
unpublished version that nobody reads.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

from lectern.sources import storage

COMMITS = "_commits"


def committed(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(n) for n in storage.list_dir(spark, f"{folder}/{COMMITS}") if n.isdigit())


def version_path(folder: str, version: int) -> str:
    return f"{folder}/v={version:08d}"


def latest_path(spark: SparkSession, folder: str) -> str | None:
    versions = committed(spark, folder)
    return version_path(folder, versions[-1]) if versions else None


def publish(spark: SparkSession, folder: str, write: Callable[[str], None], info: dict | None = None) -> int:
    """Run `write(target)` into the next version folder, then publish it; returns the version."""
    taken = [int(n[2:]) for n in storage.list_dir(spark, folder) if n.startswith("v=") and n[2:].isdigit()]
    version = max(committed(spark, folder) + taken + [0]) + 1
    write(version_path(folder, version))
    storage.write_marker(spark, f"{folder}/{COMMITS}/{version:08d}", json.dumps(info or {}))
    return version


def read_info(spark: SparkSession, folder: str, version: int) -> dict:
    text = storage.read_marker(spark, f"{folder}/{COMMITS}/{version:08d}")
    return json.loads(text) if text else {}
