"""CSV export and re-import of result tables with an explicit schema.

Doubles are written with Spark's shortest round-trip representation and dates
as ISO text, so reading back with the same schema restores every value
exactly. A NULL is an empty field and an empty text is a quoted empty field;
blanks, quotes and line breaks inside texts are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_RULES = {"header": True, "dateFormat": "yyyy-MM-dd", "escape": '"',
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: what the reader puts in place of an empty field; files never hold it
NULL_MARK = "\u0001null\u0001"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).options(**TEXT_RULES, nullValue="", emptyValue='""').csv(path)


def _reader(spark: SparkSession):
    return spark.read.options(**TEXT_RULES, nullValue=NULL_MARK, emptyValue="", multiLine=True, mode="FAILFAST")


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return _reader(spark).schema(schema).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All columns as text, named by the header line."""
    return _reader(spark).csv(path)


def csv_round_trip(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new CSV folder at `path` and read it back with df's schema."""
    write_csv(df, path)
    return read_csv(spark, path, df.schema)
