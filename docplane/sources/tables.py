"""Table sources and sinks: folders of Parquet tables, views, CSV and Parquet exports."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docplane.sources.storage import stored_size_bytes


def view_name(file_name: str) -> str:
    """View name of a table file: the name without ``.parquet``; ``-`` and spaces become ``_``."""
    base = re.sub(r"\.parquet$", "", file_name)
    return re.sub(r"[- ]", "_", base)


def find_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """The tables that lie in ``folder``, on any file system: file name to path, in the order of the names.

    A table is a file or a folder whose name ends in ``.parquet``.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [x.getPath().getName() for x in files.listStatus(path)]
    return {n: f"{folder.rstrip('/')}/{n}" for n in sorted(names) if n.endswith(".parquet")}


def read_fully(df: DataFrame) -> None:
    """Read every value of a table and keep none; raises if one can't be read."""
    df.write.format("noop").mode("overwrite").save()


def register_tables(spark: SparkSession, paths: dict[str, str | DataFrame], check: bool = False, parallel: int = 4) -> DataFrame:
    """Expose each table file as a temporary view named after it.

    ``paths`` maps a file name (``orders.parquet``) to its location, or to the table if
    it is open already. A file that
    cannot be read is reported with its error and gets no view. Only the schema is
    read, unless ``check`` asks to read all data first, a few tables at a time.
    """

    def registered(file_name: str) -> tuple[str, str, bool, str | None]:
        name = view_name(file_name)
        try:
            at = paths[file_name]
            table = at if isinstance(at, DataFrame) else spark.read.parquet(at)
            if check:
                read_fully(table)
            table.createOrReplaceTempView(f"`{name}`")
        except Exception as exc:  # an unreadable file is reported, not fatal
            return file_name, name, False, (str(exc) or type(exc).__name__).splitlines()[0][:500]
        return file_name, name, True, None

    with ThreadPoolExecutor(max(1, parallel)) as pool:
        rows = list(pool.map(registered, paths))
    return spark.createDataFrame(rows, "file_name string, view_name string, ok boolean, error string")


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run SQL over the registered views; on failure name the views that exist."""
    try:
        return spark.sql(query)
    except Exception as exc:
        views = sorted(t.name for t in spark.catalog.listTables() if t.isTemporary)
        raise ValueError(f"query failed: {exc}; available views: {', '.join(views) or 'none'}") from exc


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a result as Parquet, replacing an earlier copy; column types are kept."""
    df.write.mode("overwrite").parquet(path)


def csv_records(df: DataFrame) -> DataFrame:
    """The CSV record of each row of text columns, without its line end, as :func:`write_csv` writes it."""

    def field(name: str) -> Column:
        c = F.col(f"`{name}`")
        quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c), F.lit(""))

    return df.select(F.concat_ws(",", *map(field, df.columns)).alias("line"))


def write_csv(df: DataFrame, path: str) -> None:
    """Write a result as CSV with a header, quoted as spreadsheets expect.

    Fields holding a comma, quote, CR or LF are quoted with inner quotes
    doubled; leading and trailing spaces are kept; NULL and '' are both empty.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("encoding", "UTF-8")
        # the writer quotes what would read as a comment, by default fields that begin with #
        .option("comment", "\x01")
        .csv(path)
    )


def written_size_mb(spark: SparkSession, path: str) -> float:
    return stored_size_bytes(spark, path) / 1048576.0


def file_column(df: DataFrame) -> DataFrame:
    """The distinct files behind a file-based DataFrame with their sizes."""
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")).distinct()
