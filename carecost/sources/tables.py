"""Raw hospital tables: declared schemas, scans and de-duplication.

The four tables arrive uncleaned from a billing and records system. Every
reader here applies a declared schema (never inference) so a drifted file
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BILL_ID_SCHEMA = T.StructType(
    [
        T.StructField("bill_id", T.LongType()),
        T.StructField("patient_id", T.StringType()),
        T.StructField("date_of_admission", T.DateType()),
    ]
)

BILL_AMOUNT_SCHEMA = T.StructType(
    [
        T.StructField("bill_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 6)),
    ]
)

DEMOGRAPHICS_SCHEMA = T.StructType(
    [
        T.StructField("patient_id", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("race", T.StringType()),
        T.StructField("resident_status", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
    ]
)

_CLINICAL_FIELDS = [
    ("id", T.StringType()),
    ("date_of_admission", T.DateType()),
    ("date_of_discharge", T.DateType()),
    ("medical_history_1", T.IntegerType()),
    ("medical_history_2", T.DoubleType()),
    ("medical_history_3", T.StringType()),
    ("medical_history_4", T.IntegerType()),
    ("medical_history_5", T.DoubleType()),
    ("medical_history_6", T.IntegerType()),
    ("medical_history_7", T.IntegerType()),
]
_CLINICAL_FIELDS += [(f"preop_medication_{i}", T.IntegerType()) for i in range(1, 7)]
_CLINICAL_FIELDS += [(f"symptom_{i}", T.IntegerType()) for i in range(1, 6)]
_CLINICAL_FIELDS += [(f"lab_result_{i}", T.DoubleType()) for i in range(1, 4)]
_CLINICAL_FIELDS += [("weight", T.DoubleType()), ("height", T.DoubleType())]

CLINICAL_DATA_SCHEMA = T.StructType([T.StructField(n, t) for n, t in _CLINICAL_FIELDS])

SCHEMAS = {
    "bill_id": BILL_ID_SCHEMA,
    "bill_amount": BILL_AMOUNT_SCHEMA,
    "demographics": DEMOGRAPHICS_SCHEMA,
    "clinical_data": CLINICAL_DATA_SCHEMA,
}

# Tables that only some deliveries hold: what a bill was for and how far subsidy paid it, and ward movements.
DETAIL_SCHEMAS = {
    "bill_detail": T.StructType(
        [
            T.StructField("bill_id", T.LongType()),
            T.StructField("category", T.StringType()),
            T.StructField("subsidy_pct", T.IntegerType()),
        ]
    ),
    "ward_stay": T.StructType(
        [
            T.StructField("patient_id", T.StringType()),
            T.StructField("date_of_admission", T.DateType()),
            T.StructField("moved_in", T.TimestampNTZType()),
            T.StructField("moved_out", T.TimestampNTZType()),
            T.StructField("ward_class", T.StringType()),
        ]
    ),
}

# Natural key of each raw table. Rows that agree on the key are promised to be
# exact copies, so de-duplicating on the key equals dropping exact repeats while
# shuffling on the key only (which later joins on that key can reuse).
KEYS = {
    "bill_id": ["bill_id"],
    "bill_amount": ["bill_id"],
    "demographics": ["patient_id"],
    "clinical_data": ["id", "date_of_admission"],
    "bill_detail": ["bill_id"],
    "ward_stay": ["patient_id", "date_of_admission", "moved_in"],
}


def table_path(folder: str, name: str) -> str:
    """Location of a raw table inside a data folder."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, location: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with a declared schema."""
    return spark.read.schema(schema).format(fmt).load(location)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` as delivered (repeats kept)."""
    return scan_table(spark, table_path(folder, name), SCHEMAS[name])


def dedupe(df: DataFrame, name: str) -> DataFrame:
    """Drop exact repeated rows of raw table ``name``.

    Rows equal in the table's key are copies, so the rows are shuffled on the
    key alone, sorted with the key first, and of equal neighbours the first
    stays. The following join on that key reuses both the partitions and the
    order. Bills are many and short, and a sort holds them in a fraction of the
    memory that hash tables need.

    The session's number of shuffle partitions is asked for by name, since
    Spark would otherwise merge them by their compressed size. Bills are small
    when compressed and large in the sorts of a task.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return drop_copies(df.repartition(partitions, *KEYS[name]), name)


def drop_copies(df: DataFrame, name: str) -> DataFrame:
    """``dedupe`` for rows that an earlier join on the table's key has already brought together."""
    keys = KEYS[name]
    equal = Window.partitionBy(*keys, *[c for c in df.columns if c not in keys]).orderBy(keys[0])
    copies = df.withColumn("__copy", F.row_number().over(equal))
    return copies.filter(F.col("__copy") == 1).drop("__copy")


def load_detail(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one of the detail tables with its declared schema and drop exact repeats."""
    return dedupe(scan_table(spark, table_path(folder, name), DETAIL_SCHEMAS[name]), name)


class RawTables:
    """The four raw tables, each with exact repeats removed; ``read`` opens a table by name when it is first used."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self._read = read

    @cached_property
    def bill_id(self) -> DataFrame:
        return self._read("bill_id")

    @cached_property
    def bill_amount(self) -> DataFrame:
        return self._read("bill_amount")

    @cached_property
    def demographics(self) -> DataFrame:
        return self._read("demographics")

    @cached_property
    def clinical_data(self) -> DataFrame:
        return self._read("clinical_data")


def load_tables(spark: SparkSession, folder: str) -> RawTables:
    """The folder's raw tables with declared schemas and without exact repeats; a job needs only those that it uses."""
    return RawTables(lambda name: dedupe(read_raw(spark, folder, name), name))


def tables_from_frames(frames: dict[str, DataFrame]) -> RawTables:
    """Build ``RawTables`` from already-loaded frames (repeats are dropped here)."""
    return RawTables(lambda name: dedupe(frames[name].select(*SCHEMAS[name].names), name))
