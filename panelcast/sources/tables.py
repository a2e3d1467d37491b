"""Table scans.

Tables live as `<root>/<name>.parquet` (or `.csv`). Scans are lazy; callers
select columns and filter afterwards so that Catalyst pushes both into the
Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources.csv_io import read_csv_text
from panelcast.sources.stage import checkpoint_folder


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read the Parquet table `name` under `root`, optionally projecting columns."""
    checkpoint_folder(spark)  # operators may write intermediate results
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def scan_panel(spark: SparkSession, path: str) -> DataFrame:
    """`unique_id`, `ds` (date) and `y` (double) of a Parquet or CSV panel, one row per stored row.

    `path` is a file or a folder; CSV files end in .csv, or .csv.gz, and have a header line. Dates
    stored as text must read YYYY-MM-DD or be empty; other text fails the job. A `y` that is no finite
    decimal number becomes NULL. A missing path or column is an error.
    """
    files = spark.read.text(path).inputFiles()
    panel = read_csv_text(spark, path) if any(f.endswith((".csv", ".csv.gz")) for f in files) else spark.read.parquet(path)
    missing = [c for c in ("unique_id", "ds", "y") if c not in panel.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    types = dict(panel.dtypes)
    day, y = F.col("ds"), F.col("y")
    if types["ds"] == "string":
        date = F.when(day.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), day.try_cast("date"))
        day = F.when(day != "", F.coalesce(date, F.raise_error(F.concat(F.lit("not a date: "), day)).cast("date")))
    if types["y"] == "string":
        y = F.when(y.rlike(r"\A\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"), y)
    y = y.try_cast("double")
    return panel.select("unique_id", day.cast("date").alias("ds"), F.when(F.abs(y) < float("inf"), y).alias("y"))
