"""Read and write lossless CSV dumps.

The files follow RFC 4180 and PostgreSQL's ``COPY``: a header row, quotes escaped by doubling,
an empty field for null and ``""`` for an empty string.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from martwright.model import Table

MALFORMED_RECORD = "malformed_record"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_dump(
    df: DataFrame, dump_dir: str, table: Table, rows_per_file: int = 500_000
) -> None:
    """Write ``df`` to a new ``<table>.csv`` folder. Rows per file are capped because multiline CSV is not splittable."""
    writer = df.select(*table.columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=rows_per_file
    )
    writer.csv(
        _folder(dump_dir, table), mode="errorifexists", nullValue="", emptyValue='""'
    )


def read_dump(spark: SparkSession, dump_dir: str, table: Table) -> DataFrame:
    """Read ``<table>.csv`` with the declared schema. The read fails if the header does not match it.

    ``malformed_record`` holds the raw text of records that do not match the schema, and is null otherwise.
    """
    reader = spark.read.schema(f"{table.schema}, {MALFORMED_RECORD} string").options(
        **_CSV_OPTIONS
    )
    return reader.csv(
        _folder(dump_dir, table),
        multiLine=True,
        enforceSchema=False,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=MALFORMED_RECORD,
        # The default, U+0000, would cause that character to be dropped from quoted strings.
        charToEscapeQuoteEscaping='"',
        # Spark reads empty fields and any string equal to this value as null. With the default, "" would be null too.
        nullValue=uuid4().hex,
    )


def _folder(dump_dir: str, table: Table) -> str:
    return f"{dump_dir}/{table.name}.csv"
