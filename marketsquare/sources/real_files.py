"""Scan all files in a directory with Spark's built-in readers, including the hidden files they normally skip.

Spark skips every path with a name that starts with ``_`` or ``.``, yet ``.DJI.csv`` is a normal name for an index's
price file. Such files are mounted under non-hidden aliases in a Hadoop ViewFs, so executors read them like any other.
Since tools also use hidden names for metadata, a hidden file is included only if it has a data file extension.
"""

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsquare.errors import InputError
from marketsquare.functions.text import decode_path
from marketsquare.storage.files import Folder, escape_glob

_HIDDEN_PATH_PATTERN = re.compile(r"(\A|/)[_.]")
_DATA_FILE_PATTERN = re.compile(
    r"\.(parquet|csv(\.(gz|bz2|zst|lz4|snappy|deflate))?)\Z", re.IGNORECASE
)
# Staging directories where Spark and Hadoop write the uncommitted output of running jobs.
_STAGING_PATH_PATTERN = re.compile(r"(\A|/)(_temporary|\.spark-staging-[^/]*)(/|\Z)")
_SCHEME_AND_HOST_PATTERN = r"\A[^:/]+:(//[^/]*)?"


class FileScan:
    """A recursive scan of the files in a folder, optionally limited to the given relative ``paths``.

    A single file is treated as a folder containing only that file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str,
        paths: Sequence[str] | None = None,
        **options,
    ):
        self._root = root = Folder(spark, folder)
        if not root.exists():
            raise InputError(f"{folder} does not exist")
        if root.is_file():
            parent, file_name = posixpath.split(root.qualified())
            self._root = root = Folder(spark, parent)
            paths = [file_name]
        self._view = f"view{uuid.uuid4().hex}"
        input_paths = []
        for path in ["", *list_hidden_files(root)] if paths is None else paths:
            if _HIDDEN_PATH_PATTERN.search(path):
                # Keep the extension, because it determines the compression codec.
                alias = path.encode().hex() + posixpath.splitext(path)[1].lower()
                options[f"fs.viewfs.mounttable.{self._view}.link./{alias}"] = root.uri(
                    path
                )
                input_paths.append(f"viewfs://{self._view}/{alias}")
            else:
                input_paths.append(escape_glob(root.path(path)))
        self._scan = spark.read.load(
            input_paths, file_format, recursiveFileLookup=True, **options
        )

    def rows(self) -> DataFrame:
        """Return the scanned rows, each with its source file ``uri`` and the byte offset of its input ``split``."""
        metadata = self._scan.metadataColumn("_metadata")
        return self._scan.withColumns(
            {"uri": metadata["file_path"], "split": metadata["file_block_start"]}
        )

    def listing(self) -> DataFrame:
        """Return the ``file_path`` of every file, including empty ones, from the scan's existing file index."""
        spark = self._root.spark
        uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            self._scan._jdf.inputFiles()
        )
        uri_dataset = spark._jsparkSession.createDataset(
            uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
        )
        return self.named(DataFrame(uri_dataset.toDF(), spark).toDF("uri"))

    def named(self, df: DataFrame) -> DataFrame:
        """Replace ``uri`` with ``file_path``, the path relative to the folder."""
        alias = F.regexp_extract("uri", rf"\Aviewfs://{self._view}/([0-9a-f]+)", 1)
        path = F.when(alias != "", F.unhex(alias).cast("string")).otherwise(
            relative_path(self._root, F.col("uri"))
        )
        return df.withColumn("file_path", path).drop("uri")


def relative_path(folder: Folder, uri: Column) -> Column:
    """Convert a file URI reported by Spark to a path relative to ``folder``."""
    prefix_length = len(re.sub(_SCHEME_AND_HOST_PATTERN, "", folder.qualified()))
    return F.substr(
        decode_path(F.regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, "")),
        F.lit(prefix_length + 2),
    )


def list_hidden_files(folder: Folder) -> list[str]:
    """List the relative paths of the hidden data files that Spark's file listing skips."""
    hidden_paths = set()
    for entry in folder.find("[_.]*"):
        if not _STAGING_PATH_PATTERN.search(entry):
            child = Folder(folder.spark, folder.path(entry))
            hidden_paths |= (
                {entry}
                if child.is_file()
                else {f"{entry}/{path}" for path in child.find("*.*")}
            )
    return sorted(
        path
        for path in hidden_paths
        if _DATA_FILE_PATTERN.search(path) and not _STAGING_PATH_PATTERN.search(path)
    )
