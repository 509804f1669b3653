"""Versioned output for external consumers, where each version fully replaces the previous one.

Every write goes to a new numbered directory, such as ``edition-000001``. The current version is the
highest one that contains Spark's ``_SUCCESS`` marker. Readers therefore never see partial output or
a mix of versions, and no files are deleted while being read.
"""

import re

from pyspark.sql import SparkSession

from paged_events.storage.files import Location

_VERSION_PATTERN = re.compile(r"edition-([0-9]+)")


def next_version_path(spark: SparkSession, base_path: str) -> str:
    """Return the output path for the next version."""
    return _version_path(
        base_path, max(_list_versions(spark, base_path), default=0) + 1
    )


def current_version_path(spark: SparkSession, base_path: str) -> str | None:
    """Return the path of the latest fully written version, or None if there isn't one."""
    for version in sorted(_list_versions(spark, base_path), reverse=True):
        path = _version_path(base_path, version)
        if Location(spark, f"{path}/_SUCCESS").exists():
            return path
    return None


def _list_versions(spark: SparkSession, base_path: str) -> list[int]:
    matches = map(_VERSION_PATTERN.fullmatch, Location(spark, base_path).child_names())
    return [int(match[1]) for match in matches if match]


def _version_path(base_path: str, version: int) -> str:
    return f"{base_path}/edition-{version:06d}"
