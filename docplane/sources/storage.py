"""Where jobs read tables and write exports, and the run log they keep.

Intermediate and stored results go to the folder named in
``spark.checkpoint.dir``, which driver and executors share. Exports go to
``docplane.export.dir`` or else to the session's warehouse, so they outlive it.
"""

from __future__ import annotations

import datetime as _dt
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

EXPORT_DIR_CONF = "docplane.export.dir"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``{folder}/{name}.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def shared_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting gets a new temporary folder. Any other
    session must name one: executors and driver do not share temporary folders.
    """
    sc = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not named:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="docplane-"))
        named = sc.getCheckpointDir()
    return named.rstrip("/")


def export_dir(spark: SparkSession) -> str:
    """Folder that receives exported tables (``{collection}.parquet``).

    It outlives the session, so a later export replaces an earlier one:
    ``docplane.export.dir`` when set, else a folder in the session's warehouse.
    """
    explicit = spark.conf.get(EXPORT_DIR_CONF, None)
    return explicit.rstrip("/") if explicit else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/docplane-exports"


def stored(df: DataFrame, kind: str, by: str | None = None) -> DataFrame:
    """``df`` written to the shared folder and read back, if asked with a folder for each value of the column ``by``.

    What reads the result does not compute ``df`` again, also when executors are lost.
    """
    path = run_dir(df.sparkSession, kind)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, rows: int | None = None) -> DataFrame:
    """``df`` dealt evenly over all cores, for work on its rows that costs far more than moving them.

    A compact file of documents is otherwise read, and rendered, by a task or two. Where
    the number of ``rows`` is known, few rows take few tasks, as each has a cost of its own.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores if rows is None else min(4 * cores, rows // 2000 + 1))


def run_dir(spark: SparkSession, kind: str) -> str:
    """A new folder for one run's stored results, unique per call."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/docplane-{kind}/{stamp}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, staged: str, path: str) -> None:
    """Move the finished table ``staged`` to ``path`` on the same file system.

    An earlier table there moves to ``_replaced`` beside it. Of several sessions that
    publish at once the last one stays, and none mixes its files with another's.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    source, target = jvm.org.apache.hadoop.fs.Path(staged), jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(conf)
    target = files.makeQualified(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    keep = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)

    def moved(a, b) -> bool:
        try:
            context.rename(files.makeQualified(a), b, keep)
        except Exception:  # another session moved or published this table meanwhile
            return False
        return True

    files.mkdirs(target.getParent())
    for _ in range(100):
        if moved(source, target):
            return
        if not files.exists(source):
            break
        aside = jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_replaced/{uuid.uuid4().hex[:8]}-{target.getName()}")
        files.mkdirs(aside.getParent())
        moved(target, aside)
    raise RuntimeError(f"cannot publish {staged} as {path}")


def copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Copy the few small files of the table ``source`` to the new path ``target``, without a Spark job."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    a, b = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(target)
    to = b.getFileSystem(conf)
    to.mkdirs(b.getParent())
    jvm.org.apache.hadoop.fs.FileUtil.copy(a.getFileSystem(conf), a, to, b, False, conf)


def stored_size_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the files under ``path`` on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


class RunLog:
    """The export job's run log: ``time - name - LEVEL - message`` lines.

    Lines go to the standard ``logging`` logger ``stage1`` (so a deployment's
    handlers receive them) and are kept in order, so a job can store them next
    to its exports and log analytics can read them back.
    """

    def __init__(self, name: str = "stage1") -> None:
        self.name = name
        self.logger = logging.getLogger(name)
        self.lines: list[str] = []

    def _emit(self, level: int, message: str) -> None:
        now = _dt.datetime.now()
        stamp = now.strftime("%Y-%m-%d %H:%M:%S") + f",{now.microsecond // 1000:03d}"
        self.lines.append(f"{stamp} - {self.name} - {logging.getLevelName(level)} - {message}")
        self.logger.log(level, message)

    def info(self, message: str) -> None:
        self._emit(logging.INFO, message)

    def warning(self, message: str) -> None:
        self._emit(logging.WARNING, message)

    def error(self, message: str) -> None:
        self._emit(logging.ERROR, message)

    # messages of the export stage, in the format the log analytics parse
    def stage_start(self, collection: str) -> None:
        self.info(f"Starting Stage1 for collection: {collection}")

    def stage_complete(self, collection: str, rows: int, size_mb: float) -> None:
        self.info(f"Completed Stage1 for collection: {collection} - {rows:,} records processed - {size_mb:.2f} MB")

    def stage_error(self, collection: str, error: str) -> None:
        self.error(f"Error in Stage1 for collection: {collection}: {error}")

    def store(self, spark: SparkSession, folder: str) -> None:
        """Add this run's lines to the text log table under ``folder``, as a partition that no other run writes to."""
        if self.lines:
            rows = [(line,) for line in self.lines]
            spark.createDataFrame(rows, "value string").coalesce(1).write.text(f"{folder}/run={uuid.uuid4().hex}")

