"""CSV exchange of stage tables that survives quotes, commas, line breaks, padding, empty and
NULL strings.

Writer and reader agree on: a header row, RFC 4180 quoting with doubled quotes, padding and
tabs written as they are, an empty quoted string for '' and an unquoted empty field for NULL, ISO
dates and microsecond UTC timestamps. The reader takes the declared schema and never infers types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

DATE_FORMAT = "yyyy-MM-dd"
# Marker a quoted empty field is read as, before it is turned back into ''.
_EMPTY_MARKER = "\u0000empty\u0000"
#: Fields may hold line breaks, so a file is read by one task; a writer starts a new one after so many rows.
ROWS_PER_FILE = 500_000
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder at ``path`` with ``df``."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with its declared schema."""
    df = (
        spark.read.options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("emptyValue", _EMPTY_MARKER)
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .schema(schema)
        .csv(path)
    )
    strings = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    return df.select(
        *[
            F.when(F.col(c) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(c)).alias(c) if c in strings else F.col(c)
            for c in df.columns
        ]
    )
