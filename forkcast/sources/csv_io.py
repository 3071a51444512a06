"""CSV export and import with exact quoting.

Written files have one header line of column names.  A field is quoted when
it holds a comma, a double quote, a line break or leading or trailing
whitespace, or is the empty string; inner quotes are doubled; null is an
empty unquoted field.  Spark's CSV writer cannot quote a field only for its
surrounding spaces, so fields are encoded with built-in string expressions
and the lines written as text, with the header line before the first row of
every file, as CSV readers expect.

Reading uses a declared schema, doubled-quote escapes and multi-line records,
and tells a null (unquoted empty field) from an empty string (``""``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forkcast.functions.scalar import MISSING_TOKENS
from forkcast.functions.scalar import null_tokens as null_tokens_of
from forkcast.sources.output import write_table

# Unquoted empty fields read as this marker, which the reader maps to null.
_NULL_MARKER = "\u0000"

# Rows of a written file at most: quoted line breaks keep readers from splitting a file.
ROWS_PER_FILE = 500_000


def csv_field(c: Column) -> Column:
    """One CSV field: quoted when needed, null as an empty unquoted field."""
    s = c.cast("string")
    needs_quotes = s.rlike(r'[,"\r\n]|^\s|\s$') | (s == F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(s)


def csv_lines(df: DataFrame) -> DataFrame:
    """One ``value`` line per row, fields joined by commas."""
    return df.select(F.concat_ws(",", *[csv_field(F.col(c)) for c in df.columns]).alias("value"))


def write_csv(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` as a folder of CSV files of at most ``rows_per_file`` rows, each starting with the header line."""
    header = F.lit(",".join(_header_name(c) for c in df.columns))
    if df.isEmpty():
        write_table(df.sparkSession.range(1, numPartitions=1).select(header.alias("value")), path, fmt="text")
        return
    # The lower 33 bits of these ids number the rows of a partition, which fills one file after the other.
    row = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = csv_lines(df).withColumn("first", row % rows_per_file == 0)
    lines = F.when(F.col("first"), F.array(header, "value")).otherwise(F.array("value"))
    write_table(numbered.select(F.explode(lines).alias("value")), path, fmt="text", rows_per_file=rows_per_file + 1)


def _header_name(name: str) -> str:
    if any(ch in name for ch in ',"\r\n') or name != name.strip() or name == "":
        return '"' + name.replace('"', '""') + '"'
    return name


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` (or any standard CSV) with ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_csv_source(
    spark: SparkSession, path: str, schema: T.StructType, null_tokens: tuple[str, ...] = MISSING_TOKENS
) -> DataFrame:
    """Read an exported CSV table (header, doubled quotes) into ``schema``.

    Every column is read as text first, whole-value missing tokens ('NA',
    'null', '' and the like) become null, and each column is then cast by
    name to its declared type; a value that does not fit its type fails the
    read (ANSI casts).  Columns are matched by header name, not position.
    """
    text = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", _NULL_MARKER)
        .option("inferSchema", False)
        .csv(path)
    )
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(
        [null_tokens_of(F.col(f.name), null_tokens).cast(f.dataType).alias(f.name) for f in schema.fields]
    )
