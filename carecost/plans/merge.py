"""Incremental upkeep of stored tables: merge new loads instead of rebuilding.

Stored tables are partitioned into hash buckets of their key. A merge works
out which keys a load touches, recomputes only those keys' rows, and writes the
touched buckets as a new version. Readers take each bucket's newest committed
version, so a merge that stops half-way changes nothing. Raw rows of every load are kept as state, one folder per
load id written with overwrite, so applying the same load twice gives the
same state and the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carecost.operators import cleaning
from carecost.plans import marts, storage
from carecost.sources.tables import SCHEMAS, RawTables, dedupe, drop_copies

BUCKETS = 64
#: Patient id and day of an admission as billed, kept beside the mart's columns to find its row again.
BILLED_AS = ("billed_patient", "billed_day")


def _bucket(col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, location: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _semi(df: DataFrame, keys: DataFrame, pid: str = "patient_id", day: str = "date_of_admission") -> DataFrame:
    """Rows of ``df`` whose admission key is in ``keys``; NULL keys match NULL (an admission of its own)."""
    k = keys.select(F.col("patient_id").alias("__p"), F.col("date_of_admission").alias("__d"))
    cond = F.col(pid).eqNullSafe(k["__p"]) & F.col(day).eqNullSafe(k["__d"])
    return df.join(k, cond, "left_semi")


def _contents(load: dict[str, DataFrame]) -> str:
    """Row counts and sums of two row hashes per table; loads of the same rows in any order agree."""
    found = []
    for name in sorted(load):
        columns = SCHEMAS[name].names
        # A hash passes over NULLs, so it is told where they are.
        sums = [F.sum(F.xxhash64(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")) for seed in (1, 2)]
        found.append(f"{name}:{[str(value) for value in load[name].agg(F.count(F.lit(1)), *sums).first()]}")
    return " ".join(found)


def _write_buckets(df: DataFrame, location: str) -> None:
    """Write new versions of the buckets present in ``df``, each by one task, so a bucket is one file.

    Choose the bucket count so that one bucket fits a task at the table's size.
    """
    storage.write_table(df.repartition("bucket"), location, ["bucket"])


def _bucketed_mart(tables: RawTables, buckets: int) -> DataFrame:
    """Exploration mart with its admissions as billed and their buckets."""
    return marts.exploration_frame(tables, billed_as=BILLED_AS).withColumn("bucket", _bucket(BILLED_AS[0], buckets))


def _newest(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """The merged rows, and the stored rows of admissions that have none; one shuffle brings a bucket to one task."""
    rows = stored.withColumn("__new", F.lit(0)).unionByName(merged.withColumn("__new", F.lit(1))).repartition("bucket")
    admission = Window.partitionBy("bucket", *BILLED_AS)
    return rows.withColumn("__newest", F.max("__new").over(admission)).filter("__new = __newest").drop("__new", "__newest")


def _stored(spark: SparkSession, location: str) -> DataFrame:
    table = storage.read_buckets(spark, location)
    if table is None:
        raise FileNotFoundError(f"no committed rows in {location}")
    return table


class StoredExplorationMart:
    """An exploration mart kept current by merging loads of raw rows.

    Layout under ``location``: ``state/<table>/load=<id>`` for raw rows,
    ``mart`` for the bucketed mart (bucket = hash of the billing patient id)
    and ``log`` for the loads begun and merged.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS):
        self.spark = spark
        self.location = location.rstrip("/")
        self.buckets = buckets
        self.mart_path = f"{self.location}/mart"
        self.log_path = f"{self.location}/log"

    def _state_path(self, name: str) -> str:
        return f"{self.location}/state/{name}"

    def _loaded(self, name: str) -> DataFrame:
        """Raw rows of all loads so far, repeats included."""
        path = self._state_path(name)
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path).select(*SCHEMAS[name].names)

    def _log(self, load_id: str, contents: str | None) -> None:
        """Note that a load is begun (no contents) or merged."""
        step = self.spark.read.parquet(self.log_path).count() if _exists(self.spark, self.log_path) else 0
        self.spark.createDataFrame([(load_id, step, contents)], "load_id string, step long, contents string").coalesce(1).write.mode("append").parquet(self.log_path)

    def _is_merged(self, load_id: str, contents: str) -> bool:
        """Whether the last merge of this load id was of the same rows and came to its end."""
        if not _exists(self.spark, self.log_path):
            return False
        last = self.spark.read.parquet(self.log_path).filter(F.col("load_id") == load_id).orderBy(F.desc("step")).first()
        return last is not None and last["contents"] == contents

    def _touched(self, load: dict[str, DataFrame]) -> DataFrame:
        """Admission keys whose mart rows a load may change; some may have no bill."""
        day, bills = "date_of_admission", self._loaded("bill_id")
        keys = self.spark.createDataFrame([], bills.select("patient_id", day).schema)
        if "bill_id" in load:
            keys = keys.unionByName(load["bill_id"].select("patient_id", day))
        if "bill_amount" in load:
            keys = keys.unionByName(bills.join(load["bill_amount"], "bill_id", "left_semi").select("patient_id", day))
        if "clinical_data" in load:
            keys = keys.unionByName(load["clinical_data"].select(F.col("id").alias("patient_id"), day))
        if "demographics" in load:
            # Distinct days first: a catch-all patient has very many bills but few days.
            days = bills.select("patient_id", day).distinct()
            keys = keys.unionByName(days.join(load["demographics"], "patient_id", "left_semi"))
        return keys.distinct()

    def merge(self, load_id: str, load: dict[str, DataFrame]) -> DataFrame:
        """Merge one load of raw rows (any of the four tables) and return the stored mart.

        Rows of earlier loads are cut to the touched admissions before repeats are removed and tables joined, so
        only these are shuffled. A load that was merged before is known by its rows and changes nothing.
        """
        if not load:
            return self.current()
        contents = _contents(load)
        if self._is_merged(load_id, contents):
            return self.current()
        self._log(load_id, None)
        for name, df in load.items():
            df.select(*SCHEMAS[name].names).write.mode("overwrite").parquet(f"{self._state_path(name)}/load={load_id}")
        if storage.latest_version(self.spark, self.mart_path) is None:
            # There is no mart yet, so every admission is new.
            _write_buckets(_bucketed_mart(RawTables(lambda name: dedupe(self._loaded(name), name)), self.buckets), self.mart_path)
        else:
            self._merge_touched({name: self.spark.read.schema(SCHEMAS[name]).parquet(f"{self._state_path(name)}/load={load_id}") for name in load})
        self._log(load_id, contents)
        return self.current()

    def _merge_touched(self, load: dict[str, DataFrame]) -> None:
        """Compute the touched admissions anew and put them in the place of their stored rows."""
        touched = storage.reuse(self._touched(load))
        bills = storage.reuse(_semi(self._loaded("bill_id"), touched))
        days = touched.withColumnRenamed("patient_id", "id")
        tables = {
            "bill_id": lambda: dedupe(bills, "bill_id"),
            "bill_amount": lambda: drop_copies(self._loaded("bill_amount").join(bills, "bill_id", "left_semi"), "bill_amount"),
            "demographics": lambda: drop_copies(self._loaded("demographics").join(touched, "patient_id", "left_semi"), "demographics"),
            "clinical_data": lambda: drop_copies(self._loaded("clinical_data").join(days, ["id", "date_of_admission"], "left_semi"), "clinical_data"),
        }
        merged = _bucketed_mart(RawTables(lambda name: tables[name]()), self.buckets)
        ids = [r["bucket"] for r in bills.select(_bucket("patient_id", self.buckets).alias("bucket")).distinct().collect()]
        stored = storage.read_buckets(self.spark, self.mart_path, only=ids)
        if stored is None:
            _write_buckets(merged, self.mart_path)
        else:
            storage.write_table(_newest(stored.select(merged.columns), merged), self.mart_path, ["bucket"])

    def current(self) -> DataFrame:
        """The stored mart (the 40 exploration columns)."""
        return _stored(self.spark, self.mart_path).select(*marts.EXPLORATION_COLUMNS)


class StoredPatientDimension:
    """A patient dimension kept current by upserting re-delivered demographics batches."""

    def __init__(self, spark: SparkSession, location: str, buckets: int = BUCKETS):
        self.spark = spark
        self.path = location.rstrip("/") + "/dimension"
        self.buckets = buckets

    def upsert(self, batch: DataFrame) -> DataFrame:
        """Insert new patients and replace changed ones; an identical re-delivery changes nothing."""
        rows = cleaning.patient_dimension(dedupe(batch.select(*SCHEMAS["demographics"].names), "demographics"))
        rows = rows.withColumn("bucket", _bucket("patient_id", self.buckets))
        stored = storage.read_buckets(self.spark, self.path)
        if stored is not None:
            rows = rows.exceptAll(stored.select(rows.columns))
        rows = storage.reuse(rows)
        ids = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        if not ids:
            return self.current()
        if stored is not None:
            old = stored.filter(F.col("bucket").isin(ids))
            keep = old.join(rows.select("patient_id"), "patient_id", "left_anti")
            merged = keep.unionByName(rows)
        else:
            merged = rows
        _write_buckets(merged, self.path)
        return self.current()

    def current(self) -> DataFrame:
        """The stored dimension."""
        return _stored(self.spark, self.path).drop("bucket")
