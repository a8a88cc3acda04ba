"""A versioned output folder with atomic commits.

Jobs write to new folders under ``data/`` and then add a small numbered commit file under ``commits/`` that lists
them. Readers use the latest commit, so they never see a partial write, and a failed job leaves the previous
version intact.

Data that a run wrote and later replaced is deleted once it is ``RETAINED_VERSIONS`` commits old, so a long-running
stream does not fill the disk and readers of recent versions can finish. A run never deletes data it did not write:
``unused_paths`` lists what earlier runs left behind, for a retention job to clean up.
"""

import json
import posixpath
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from marketsquare.errors import CommitConflict
from marketsquare.storage.files import Folder, RunScopedFolder

RETAINED_VERSIONS = 3


class Version(NamedTuple):
    """A commit's version number and metadata. Version 0 means that the output has no commits yet."""

    number: int
    details: dict[str, Any]

    @property
    def folders(self) -> list[str]:
        """The relative paths of this version's data folders."""
        return self.details.get("folders", [])


class _WrittenFolder(NamedTuple):
    last_version: int
    remove: Callable[[], None]


# Paths that this run has written and not yet deleted, keyed by output root and then by relative path.
_written: defaultdict[str, dict[str, _WrittenFolder]] = defaultdict(dict)


class VersionedFolder(Folder):
    """The commit log and data folders of one output. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._commits = Folder(spark, self.path("commits"))

    def current(self) -> Version:
        """Return the latest committed version."""
        number = self._latest_number()
        return Version(
            number,
            (
                json.loads(self._commits.read_text(_commit_file_name(number)))
                if number
                else {}
            ),
        )

    def new_data_folder(self, prefix: str) -> RunScopedFolder:
        """Return a new data folder whose name starts with ``prefix``. Readers ignore it until it is committed."""
        return RunScopedFolder(self.spark, self.path("data"), prefix)

    def commit(
        self,
        base_version: Version,
        details: dict[str, Any],
        folders: Collection[str],
        new_folders: Collection[RunScopedFolder],
    ) -> None:
        """Commit the version that follows ``base_version``.

        ``folders`` are the data folders, or their direct subfolders, that it references; ``new_folders`` are the
        data folders written for it.
        """
        version = Version(
            base_version.number + 1, {**details, "folders": sorted(folders)}
        )
        name = _commit_file_name(version.number)
        text = json.dumps(version.details, indent=1)
        commit_file = (
            self._commits.add_text(name, text)
            if self._latest_number() == base_version.number
            else None
        )
        if commit_file is None:
            raise CommitConflict(
                f"Another job wrote version {version.number} of {self.root}"
            )

        folder_removers = {
            f"data/{folder.name}": folder.remove for folder in new_folders
        }
        partition_removers = {
            f"{parent}/{partition}": partial(folder_removers[parent], partition)
            for parent, partition in map(posixpath.split, folders)
            if parent in folder_removers
        }
        self._prune(
            version,
            folder_removers
            | partition_removers
            | {f"commits/{name}": commit_file.remove},
        )

    def unused_paths(self) -> list[str]:
        """List the commits and folders not referenced by the current version. Call only while no job is writing."""
        version = self.current()
        referenced_paths = _get_referenced_paths(version)
        parents = {"commits", "data", *map(posixpath.dirname, version.folders)}
        existing_paths = (
            f"{parent}/{name}"
            for parent in sorted(parents)
            for name in self.names(f"{parent}/[!_]*")
        )
        return [
            self.path(path) for path in existing_paths if path not in referenced_paths
        ]

    def _latest_number(self) -> int:
        return int((self._commits.last_name("*.json") or "0").removesuffix(".json"))

    def _prune(self, version: Version, removers: dict[str, Callable[[], None]]) -> None:
        written_paths = _written[self.qualified()]
        referenced_paths = _get_referenced_paths(version)
        written_paths.update(
            {
                path: _WrittenFolder(version.number, remove)
                for path, remove in removers.items()
            }
        )
        for path, entry in list(written_paths.items()):
            if path in referenced_paths:
                written_paths[path] = entry._replace(last_version=version.number)
            elif entry.last_version + RETAINED_VERSIONS <= version.number:
                written_paths.pop(path).remove()


def _commit_file_name(number: int) -> str:
    return f"{number:012d}.json"


def _get_referenced_paths(version: Version) -> set[str]:
    return {
        f"commits/{_commit_file_name(version.number)}",
        *version.folders,
        *map(posixpath.dirname, version.folders),
    }
