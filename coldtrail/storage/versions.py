"""Replace a directory's contents atomically using versioned writes.

Overwriting Parquet in place deletes the old rows before the new ones exist, and fails outright when the
new rows are derived from the old. Instead, each write goes to a new numbered subdirectory, and a small commit
file, written last, makes it the current version. Assumes a single writer at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from coldtrail.storage.location import Location

_COMMIT_FILE = "_COMMIT"
_VERSION_NAME = re.compile(r"v[0-9]{8}")


@dataclass(frozen=True)
class Version:
    """A committed version directory and its commit metadata."""

    folder: Location
    details: dict


def _list_version_names(parent_dir: Location) -> list[str]:
    return [name for name in parent_dir.child_names() if _VERSION_NAME.fullmatch(name)]


def committed_versions(parent_dir: Location) -> Iterator[Version]:
    """Yield the unexpired committed versions under ``parent_dir``, newest first."""
    for name in reversed(_list_version_names(parent_dir)):
        commit_file = parent_dir / name / _COMMIT_FILE
        if commit_file.exists():
            yield Version(parent_dir / name, json.loads(commit_file.read_text()))


def current_version(parent_dir: Location) -> Version | None:
    """Return the latest committed version under ``parent_dir``, if any."""
    return next(committed_versions(parent_dir), None)


def add_version(
    parent_dir: Location, write_fn: Callable[[Location], dict | None], details: dict
) -> Version:
    """Write a new version with ``write_fn`` and commit it, merging any returned metadata with ``details``.

    If the write fails, the previous version stays current.
    """
    version_number = (
        max((int(name[1:]) for name in _list_version_names(parent_dir)), default=0) + 1
    )
    version_dir = parent_dir / f"v{version_number:08d}"
    details = details | (write_fn(version_dir) or {})
    pending_commit = version_dir / f"{_COMMIT_FILE}.pending"
    pending_commit.write_text(json.dumps(details))
    pending_commit.rename(version_dir / _COMMIT_FILE)
    return Version(version_dir, details)


def superseded_versions(parent_dir: Location) -> list[Location]:
    """Return the version directories older than the current one, which a retention policy may expire."""
    current = current_version(parent_dir)
    version_dirs = [parent_dir / name for name in _list_version_names(parent_dir)]
    return version_dirs[: version_dirs.index(current.folder)] if current else []
