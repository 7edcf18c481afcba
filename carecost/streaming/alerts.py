"""Alerts when a patient comes back to a ward soon after an earlier admission, raised while ward stays stream in.

The state holds the admission days of each patient seen so far, so a late or repeated row finds what came before it
without reading earlier stays again. Alerts are appended to files as soon as the returning stay is read. The stream's
checkpoint and the file log make each of them count once, also after a restart.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carecost.operators.billing import is_person
from carecost.sources.tables import DETAIL_SCHEMAS
from carecost.streaming.incremental import read_table_stream, stream_root

ALERT_SCHEMA = "patient_id string, date_of_admission date, days_since int"
#: Patients are handled in so many groups, since each call into Python costs more than the days of one patient.
GROUPS = 4096
EPOCH = dt.date(1970, 1, 1).toordinal()


def new_alerts(known: set[int], arrived: set[int], within: int) -> list[tuple[int, int]]:
    """Admission days with the days since the one before, where either of the two is new and the gap is short."""
    days = sorted(known | arrived)
    return [(day, day - last) for last, day in zip(days, days[1:]) if day - last < within and not {day, last} <= known]


def _alerts(within: int):
    def alerts(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, arrived = defaultdict(set), defaultdict(set)
        for patient, day in zip(*state.get) if state.exists else ():
            known[patient].add(day)
        for batch in batches:
            for patient, day in zip(batch["patient_id"], batch["day"]):
                arrived[patient].add(int(day))
        found = []
        for patient, days in arrived.items():
            found += [(patient, dt.date.fromordinal(EPOCH + day), gap) for day, gap in new_alerts(known[patient], days, within)]
            known[patient] |= days
        seen = [(patient, day) for patient, days in known.items() for day in sorted(days)]
        state.update(([patient for patient, _ in seen], [day for _, day in seen]))
        yield pd.DataFrame(found, columns=["patient_id", "date_of_admission", "days_since"])

    return alerts


def alert_stream(stays: DataFrame, within: int = 30) -> DataFrame:
    """Streaming alerts for admissions fewer than ``within`` days after an earlier one of the same patient.

    A late stay may raise an alert again with fewer days; the smallest number holds.
    """
    arrivals = stays.filter(is_person(F.col("patient_id")) & F.col("date_of_admission").isNotNull())
    group = F.pmod(F.xxhash64("patient_id"), F.lit(GROUPS)).alias("group")
    days = arrivals.select(group, "patient_id", F.unix_date("date_of_admission").alias("day")).groupBy("group")
    known = "patients array<string>, days array<int>"
    return days.applyInPandasWithState(_alerts(within), ALERT_SCHEMA, known, "append", GroupStateTimeout.NoTimeout)


def readmission_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all ward stays that have arrived since the last run, append their alerts and return those that hold."""
    root = stream_root(spark, "readmission_alerts_grouped", folder)
    stays = read_table_stream(spark, folder, "ward_stay", DETAIL_SCHEMAS["ward_stay"])
    query = (
        alert_stream(stays)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{root}/alerts")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    alerts = spark.read.schema(ALERT_SCHEMA).parquet(f"{root}/alerts")
    return alerts.groupBy("patient_id", "date_of_admission").agg(F.min("days_since").alias("days_since"))
