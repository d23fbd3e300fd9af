"""Atomic writes to a directory using commit markers.

Each attempt writes to its own subdirectory and, on success, creates an empty marker file with the
same name under ``_commits``. Readers only follow the markers, so partial writes are never visible
and retries need no cleanup. Concurrent writers to the same directory are not supported.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from linernotes import folders

_COMMIT_MARKER_DIR = "_commits"


@dataclass(frozen=True)
class Commit:
    """A committed write. ``label`` is a writer-defined string of letters, digits and dashes."""

    version: int
    kind: str
    path: str
    label: str = ""


def list_commits(spark: SparkSession, base_dir: str) -> list[Commit]:
    """List the commits in a directory in ascending version order."""
    return [
        _parse_commit(base_dir, name)
        for name in folders.list_dir(spark, f"{base_dir}/{_COMMIT_MARKER_DIR}")
    ]


def commit(
    spark: SparkSession,
    base_dir: str,
    version: int,
    kind: str,
    write_fn: Callable[[str], None],
    label: str = "",
) -> Commit:
    """Call ``write_fn`` with a new subdirectory path, then create its commit marker."""
    name = f"{version:010d}-{kind}-{uuid.uuid4().hex[:12]}-{label}".rstrip("-")
    write_fn(f"{base_dir}/{name}")
    folders.create_file(spark, f"{base_dir}/{_COMMIT_MARKER_DIR}/{name}")
    return _parse_commit(base_dir, name)


def _parse_commit(base_dir: str, name: str) -> Commit:
    version, kind, _, *label = name.split("-", 3)
    return Commit(int(version), kind, f"{base_dir}/{name}", *label)
