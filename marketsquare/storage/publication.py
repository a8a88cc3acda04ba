"""Publish a set of named tables atomically, replacing the previous set."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketsquare.errors import InputError
from marketsquare.session import run_concurrently
from marketsquare.storage.files import RunScopedFolder
from marketsquare.storage.formats import read_files, write_files
from marketsquare.storage.versions import VersionedFolder

GENERATED_AT_FORMAT = "%Y-%m-%d %H:%M"


def _read_table(folder: VersionedFolder, entry: Mapping[str, Any]) -> DataFrame:
    paths = [folder.path(entry["folder"])] if entry["has_files"] else []
    return read_files(
        folder.spark, paths, entry["format"], StructType.fromJson(entry["schema"])
    )


class PublicationDraft:
    """An uncommitted version of a publication, used to stage its tables."""

    def __init__(self, folder: VersionedFolder, title: str, generated_at: datetime):
        self._folder = folder
        self.title = title
        self.generated_at = generated_at.strftime(GENERATED_AT_FORMAT)
        self.entries: dict[str, dict[str, Any]] = {}
        self.folders: list[RunScopedFolder] = []

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a table to the draft."""
        target = self._folder.new_data_folder(name)
        self.folders.append(target)
        write_files(df, target.root, file_format, partition_by)
        self.entries[name] = {
            "folder": f"data/{target.name}",
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "has_files": target.last_name("[!_.]*") is not None,
        }

    def write_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> None:
        """Write several tables to the draft concurrently."""
        writes = [
            partial(self.write, name, df, file_format) for name, df in tables.items()
        ]
        run_concurrently(self._folder.spark, *writes)

    def read(self, name: str) -> DataFrame:
        """Read a table already written to this draft."""
        return _read_table(self._folder, self.entries[name])


class Publication(VersionedFolder):
    """The output of a batch job: its tables, title and generation time."""

    @contextmanager
    def new_version(
        self, title: str, generated_at: datetime | None = None
    ) -> Iterator[PublicationDraft]:
        """Yield a draft and commit it on exit. If the block raises, the previous version stays current."""
        base_version = self.current()
        draft = PublicationDraft(self, title, generated_at or datetime.now())
        try:
            yield draft
        except Exception:
            for folder in draft.folders:
                folder.remove()
            raise
        details = {
            "title": title,
            "generated_at": draft.generated_at,
            "tables": draft.entries,
        }
        self.commit(
            base_version,
            details,
            [entry["folder"] for entry in draft.entries.values()],
            draft.folders,
        )

    def table_names(self) -> list[str]:
        """Return the sorted table names of the current version."""
        return sorted(self.current().details.get("tables", ()))

    def _entry_of(self, name: str) -> dict[str, Any]:
        tables = self.current().details.get("tables", {})
        if name not in tables:
            raise InputError(
                f"{self.root} has no table {name!r}; it has: {', '.join(sorted(tables)) or 'none'}"
            )
        return tables[name]

    def location(self, name: str) -> str:
        """Return the path of a table's data folder, for tools other than Spark."""
        return self.path(self._entry_of(name)["folder"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the current version."""
        return _read_table(self, self._entry_of(name))
