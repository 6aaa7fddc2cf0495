"""Versioned outputs that each run fully replaces, such as an export or a model.

Each run writes to the next numbered directory under the output root. Readers use the latest
complete version, so they never see a partial write or a missing output between versions.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rosterfold.runtime import files

_COMPLETE_MARKER = "_COMPLETE"


@contextmanager
def new_edition(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield the path of a new version, and mark it complete if the block exits without an error."""
    next_version = max(map(int, _list_versions(spark, root)), default=0) + 1
    version_path = f"{root}/{next_version:06d}"
    yield version_path
    files.create_atomically(spark, f"{version_path}/{_COMPLETE_MARKER}", "")


def get_current_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest complete version."""
    for version in reversed(_list_versions(spark, root)):
        if files.exists(spark, f"{root}/{version}/{_COMPLETE_MARKER}"):
            return f"{root}/{version}"
    raise FileNotFoundError(f"nothing complete has been written to {root}")


def _list_versions(spark: SparkSession, root: str) -> list[str]:
    return [name for name in files.list_names(spark, root) if name.isdecimal()]
