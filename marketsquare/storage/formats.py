"""Reader and writer options that round-trip values losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketsquare.storage.files import escape_glob

_CSV_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Multiline CSV files are not splittable (one task reads each file), so cap the records per file.
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        **_PRESERVE_WHITESPACE_OPTIONS,
        "maxRecordsPerFile": "500000",
    }
}
# With a null sentinel that never occurs in the data, an empty field is null and a quoted empty field stays "".
_READ_OPTIONS = {"csv": {**_CSV_OPTIONS, "multiLine": "true", "nullValue": "\uffff"}}


def write_files(
    df: DataFrame, path: str, file_format: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a DataFrame to a folder, which must not already exist."""
    writer = df.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {}))
    writer.partitionBy(*partition_by).save(path)


def read_files(
    spark: SparkSession, paths: Sequence[str], file_format: str, schema: StructType
) -> DataFrame:
    """Read folders written by ``write_files``. With no paths, return an empty DataFrame with the given schema."""
    if not paths:
        return (
            spark.range(0)
            .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
            .limit(0)
        )
    reader = (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS.get(file_format, {}))
    )
    return reader.load([escape_glob(path) for path in paths])
