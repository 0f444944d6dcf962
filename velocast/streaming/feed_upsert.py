"""Applying uploaded CSV lines to the rental history as a stream.

Each micro-batch holds whole uploads.  Its lines are validated against the
station table; invalid data lines go to the quarantine table (one folder per
batch), valid records are merged into the history table.  The history is
partitioned by month.  A merge writes a new version beside the old ones.  It
holds only the merged records, and a month is written whole again once such
changes have grown to a share of it, so that small uploads cost little however
long the history is.  Readers merge each month's latest whole copy with its later
changes, from complete versions only, so they never miss one.  Merging keeps, per station-hour, the latest
arrival (ties to an upload over the history, then larger upload id, line
number and record id); it is idempotent, so a batch re-run after a restart
leaves the history as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velocast.operators import history
from velocast.session import materialize
from velocast.sources import feed
from velocast.streaming import sinks

MONTH, CHANGES = "month", "changes"
#: A month is written whole again once its changes take up this share of its bytes.
REWRITE_AT = 0.25
OUTPUT_COLUMNS = ["station_id", "datetime", "system_id", "count", "casual", "registered",
                  "arrived_at", "source"]


def _with_month(df: DataFrame, name: str = MONTH) -> DataFrame:
    return df.withColumn(name, F.trunc(F.to_date("datetime"), "month"))


class _Folder:
    """A folder of any store that Spark can reach, with empty marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path_of = spark._jvm.org.apache.hadoop.fs.Path
        self.path = path
        self.files = self.path_of(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, marker: str) -> bool:
        return self.files.exists(self.path_of(self.path, marker))

    def mark(self, marker: str) -> None:
        self.files.create(self.path_of(self.path, marker)).close()

    def children(self) -> list[str]:
        if not self.files.exists(self.path_of(self.path)):
            return []
        return sorted(s.getPath().toString() for s in self.files.listStatus(self.path_of(self.path)))

    def size(self) -> int:
        return self.files.getContentSummary(self.path_of(self.path)).getLength()


def month_folders(spark: SparkSession, history_dir: str) -> dict[str, list[str]]:
    """By each month's first day, the folder of its latest whole copy and those of later changes."""
    found: dict[str, list[str]] = {}
    for version in _Folder(spark, history_dir).children():  # in ascending order
        folder = _Folder(spark, version)
        if folder.has("_complete"):
            for path in folder.children():
                kind, _, month = path.rpartition("/")[2].partition("=")
                if kind == MONTH:
                    found[month] = [path]
                elif kind == CHANGES:
                    found[month].append(path)
    return found


def write_version(spark: SparkSession, history_dir: str, whole: DataFrame | None, changes: DataFrame | None = None) -> None:
    """Write whole months, changes of others, or both as a new version.  It counts
    once its marker file is there, so one that was cut off is ignored."""
    number = max((int(v.rpartition("=")[2]) for v in _Folder(spark, history_dir).children()), default=0) + 1
    folder = _Folder(spark, f"{history_dir.rstrip('/')}/version={number:08d}")
    for kind, df in ((MONTH, whole), (CHANGES, changes)):
        if df is not None:
            _with_month(df, kind).write.mode("append").partitionBy(kind).parquet(folder.path)
    folder.mark("_complete")


def read_history(spark: SparkSession, history_dir: str, months: list[str] | None = None,
                 columns: list[str] = history.HISTORY_COLUMNS) -> DataFrame:
    """``columns`` of the history, or of some months, by their first day."""
    chosen = [paths for month, paths in month_folders(spark, history_dir).items() if months is None or month in months]
    settled = [paths[0] for paths in chosen if len(paths) == 1]
    changed = [path for paths in chosen if len(paths) > 1 for path in paths]

    def read(paths: list[str]) -> DataFrame:
        return spark.read.schema(history.HISTORY_SCHEMA).parquet(*paths)

    out = read(settled).select(*columns) if settled else spark.createDataFrame([], history.HISTORY_SCHEMA).select(*columns)
    if changed:
        needed = [c for c in history.HISTORY_COLUMNS if c in {*columns, *history.STATION_HOUR, *history.ARRIVAL}]
        out = out.unionByName(history.merge_latest(read(changed).select(*needed)).select(*columns))
    return out


def initialise(rentals: DataFrame, history_dir: str) -> None:
    """Start the history table from the rental records, unless it has begun."""
    if not month_folders(rentals.sparkSession, history_dir):
        write_version(rentals.sparkSession, history_dir, history.merge_latest(history.history_candidates(rentals)))


def apply_batch(lines: DataFrame, stations: DataFrame, history_dir: str,
                quarantine_dir: str, batch_id: int) -> None:
    validated = materialize(feed.validate(lines, stations))
    sinks.write_batch(feed.quarantined(validated), quarantine_dir, batch_id)
    merge_records(feed.valid_records(validated, with_system=True), history_dir)


def _outgrown(spark: SparkSession, paths: list[str]) -> bool:
    whole, *changes = (_Folder(spark, path).size() for path in paths)
    return sum(changes) > REWRITE_AT * whole


def merge_records(records: DataFrame, history_dir: str) -> None:
    """Merge valid upload records into the history table; merging the same
    records again changes nothing.  One merge may run at a time.  Older
    versions stay until the user removes those that no month is read from."""
    spark = records.sparkSession
    new = materialize(history.merge_latest(history.feed_candidates(records)))
    months = [str(r[MONTH]) for r in _with_month(new).select(MONTH).distinct().collect()]
    kept = month_folders(spark, history_dir)
    rewritten = [m for m in months if m not in kept or _outgrown(spark, kept[m])]
    at = F.trunc(F.to_date("datetime"), "month").cast("string").isin(rewritten)
    whole = history.merge_latest(read_history(spark, history_dir, rewritten).unionByName(new.where(at))) if rewritten else None
    if months:
        write_version(spark, history_dir, whole, new.where(~at) if len(rewritten) < len(months) else None)


def start(spark: SparkSession, source_dir: str, schema: T.StructType, stations: DataFrame,
          history_dir: str, quarantine_dir: str, checkpoint_dir: str,
          files_per_batch: int = 1) -> StreamingQuery:
    """Apply every upload file now in ``source_dir`` and stop; a later call
    with the same checkpoint continues with files added since."""
    lines = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))
    return (lines.writeStream.option("checkpointLocation", checkpoint_dir)
            .foreachBatch(lambda df, batch_id: apply_batch(df, stations, history_dir,
                                                           quarantine_dir, batch_id))
            .trigger(availableNow=True).start())


def current_history(spark: SparkSession, history_dir: str) -> DataFrame:
    return read_history(spark, history_dir, columns=OUTPUT_COLUMNS)
