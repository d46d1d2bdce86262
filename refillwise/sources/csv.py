"""CSV readers with declared schemas for the three source files.

Every field is read as text first (no inference), then converted by explicit
rules, so a malformed value becomes null instead of failing the job:

- only an unquoted empty field is null; a quoted empty field is empty text,
  and text such as ``NA`` or ``NaN`` stays text;
- no trimming: blanks at either end are kept;
- whole-number columns accept an optional sign and digits only;
- booleans accept ``true``/``false`` in any case;
- zip codes of one to four digits are left-padded to five.

Files are read without ``multiLine`` by default so large files split across
tasks; pass ``multi_line=True`` for files with line breaks inside quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refillwise.sources.tables import ACTIVITY_SCHEMA, INCOME_SCHEMA, PATIENT_SCHEMA

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"

# Stand-in the reader gives an unquoted empty field; it is then read as null.
# (With the default empty-text null marker, a quoted empty field would be
# null too.) Text equal to this marker would also read as null.
_UNQUOTED_EMPTY = "\u0000<null>\u0000"

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": _UNQUOTED_EMPTY,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "enforceSchema": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read a headed CSV, every column as text, and select the declared columns by their header names.

    Columns may stand in any order, and others are left out. A missing column is
    an error, and so is a file whose header differs from the first file's.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multi_line).lower())
    header = reader.csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    in_file = T.StructType([T.StructField(name, T.StringType()) for name in header])
    return reader.schema(in_file).csv(path).select(*schema.fieldNames())


def whole_number(c: str, to: str) -> Column:
    """Text to an integer type; anything but sign-and-digits (or an overflow) is null."""
    col = F.col(c)
    return F.when(col.rlike(_WHOLE_NUMBER), col.try_cast(to))


def boolean_text(c: str) -> Column:
    v = F.lower(F.col(c))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def padded_zip(c: str) -> Column:
    col = F.col(c)
    return F.when(col.rlike(r"^[0-9]{1,4}$"), F.lpad(col, 5, "0")).otherwise(col)


def read_patient_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The patient file as the patient table (17 columns, declared types)."""
    raw = read_text_csv(spark, path, PATIENT_SCHEMA, multi_line)
    out = []
    for f in PATIENT_SCHEMA.fields:
        if f.name == "zip_code":
            out.append(padded_zip(f.name).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            out.append(whole_number(f.name, "bigint").alias(f.name))
        elif isinstance(f.dataType, T.IntegerType):
            out.append(whole_number(f.name, "int").alias(f.name))
        else:
            out.append(F.col(f.name))
    return raw.select(*out)


def read_activity_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """The activity file as the activity table; ``time_stamp`` stays text."""
    raw = read_text_csv(spark, path, ACTIVITY_SCHEMA, multi_line)
    out = []
    for f in ACTIVITY_SCHEMA.fields:
        if isinstance(f.dataType, T.BooleanType):
            out.append(boolean_text(f.name).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            out.append(whole_number(f.name, "bigint").alias(f.name))
        elif isinstance(f.dataType, T.IntegerType):
            out.append(whole_number(f.name, "int").alias(f.name))
        else:
            out.append(F.col(f.name))
    return raw.select(*out)


def read_income_csv(spark: SparkSession, path: str) -> DataFrame:
    """The income band file as the income band table (three int columns)."""
    raw = read_text_csv(spark, path, INCOME_SCHEMA)
    return raw.select(*[whole_number(f.name, "int").alias(f.name) for f in INCOME_SCHEMA.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV that :func:`read_text_csv` reads back value for value."""
    df.write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)
