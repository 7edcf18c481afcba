"""Row-level feature functions: ``Column -> Column`` building blocks.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Code books (spelling variants and codes) are parameters with
the hospital's standard presets below.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code books. Values compare exactly as stored: case and spaces matter.
# Gender: spellings -> code; the first spelling is the standard label.
GENDER_CODES = [(["Female", "f"], 1), (["Male", "m"], 0)]
# Residency: spellings -> code.
RESIDENT_CODES = [(["Singaporean", "Singapore citizen"], 0), (["PR"], 1), (["Foreigner"], 2)]
# Race: spellings -> code.
RACE_CODES = [(["Indian", "India"], 1), (["Chinese", "chinese"], 2), (["Malay"], 3), (["Others"], 4)]
# Race dummies (name, code) and residency dummies (name, code).
RACE_DUMMIES = [("indian", 1), ("chinese", 2), ("malay", 3), ("other", 4)]
RESIDENT_DUMMIES = [("sg", 0), ("pr", 1), ("foreigner", 2)]
# BMI risk bands: lower bounds (exclusive) with code and label, highest first;
# anything else (NULL included) is code 1, "deficiency".
BMI_BANDS = [(27.5, 4, "high"), (23.0, 3, "moderate"), (18.5, 2, "normal")]
BMI_DEFAULT = (1, "deficiency")
# Age groups: a two-group split at 56 and a five-band alternative.
AGE_GROUP_CUT = 56
AGE_BANDS = [(36, "35"), (46, "45"), (56, "55"), (66, "65")]
AGE_BAND_TOP = ">65"

HISTORY_RAW = [f"medical_history_{i}" for i in range(1, 8)]
HISTORY_CLEAN = [
    "medical_history_1",
    "medical_history_2_c",
    "medical_history_3_c",
    "medical_history_4",
    "medical_history_5_c",
    "medical_history_6",
    "medical_history_7",
]
MEDICATIONS = [f"preop_medication_{i}" for i in range(1, 7)]
SYMPTOMS = [f"symptom_{i}" for i in range(1, 6)]
LABS = [f"lab_result_{i}" for i in range(1, 4)]


def recode_category(col: Column, codebook) -> Column:
    """Map spelling variants to an integer code; unknown values and NULL give NULL."""
    expr = None
    for spellings, code in codebook:
        cond = col.isin(*spellings)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.cast("int")


def standardize_label(col: Column, codebook) -> Column:
    """Map spelling variants to the group's first spelling; others pass through unchanged."""
    expr = None
    for spellings, _ in codebook:
        cond = col.isin(*spellings)
        expr = F.when(cond, F.lit(spellings[0])) if expr is None else expr.when(cond, F.lit(spellings[0]))
    return expr.otherwise(col)


def one_hot(code: Column, code_value: int) -> Column:
    """0/1 dummy for one code; NULL or another code gives 0."""
    return F.when(code == F.lit(code_value), F.lit(1)).otherwise(F.lit(0)).cast("int")


def complement_flag(col: Column, values: Sequence[str]) -> Column:
    """1 when ``col`` is non-NULL and none of ``values``; 0 otherwise."""
    return F.when(col.isNotNull() & ~col.isin(*values), F.lit(1)).otherwise(F.lit(0)).cast("int")


def threshold_flag(col: Column, above) -> Column:
    """1 when ``col`` exceeds ``above``; NULL gives 0."""
    return F.when(col > F.lit(above), F.lit(1)).otherwise(F.lit(0)).cast("int")


def normalize_flag(col: Column) -> Column:
    """Yes/No or digit text to an integer flag; NULL stays NULL."""
    return (
        F.when(col == "Yes", F.lit(1))
        .when(col == "No", F.lit(0))
        .otherwise(col.try_cast("int"))
        .cast("int")
    )


def impute_constant(col: Column, value: int = 0) -> Column:
    """An undocumented flag counts as ``value``; otherwise the flag as integer."""
    return F.coalesce(col.try_cast("int"), F.lit(value)).cast("int")


def flag_count(cols: Sequence[Column]) -> Column:
    """Row-wise sum of flags; any NULL term makes the count NULL."""
    return functools.reduce(operator.add, cols).cast("int")


def round_half_up(col: Column, places: int = 2, precision: int = 18) -> Column:
    """Round half away from zero to ``places`` decimals as ``decimal(precision, places)``.

    Doubles go through their shortest decimal text form first, so 1.005 gives
    1.01 rather than the binary value's 1.00; decimals round exactly.
    """
    return F.round(col.try_cast("decimal(38,18)"), places).try_cast(f"decimal({precision},{places})")


def body_mass_index(weight: Column, height_cm: Column) -> Column:
    """Weight over squared height in metres, 2 places; NULL for a missing or zero height."""
    metres = height_cm.cast("double") / F.lit(100.0)
    raw = F.try_divide(weight.cast("double"), metres * metres)
    return round_half_up(F.when(height_cm != 0, raw))


def bmi_band_code(bmi: Column) -> Column:
    """Upper-inclusive risk band code 4..1; NULL BMI falls in band 1."""
    expr = None
    for cut, code, _ in BMI_BANDS:
        cond = bmi > F.lit(cut)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(BMI_DEFAULT[0])).cast("int")


def bmi_band_label(code: Column) -> Column:
    """Risk label of a band code."""
    expr = F.when(code == F.lit(BMI_DEFAULT[0]), F.lit(BMI_DEFAULT[1]))
    for _, c, label in BMI_BANDS:
        expr = expr.when(code == F.lit(c), F.lit(label))
    return expr


def calendar_age(event_date: Column, birth_date: Column) -> Column:
    """Event year minus birth year; birthdays are ignored."""
    return (F.year(event_date) - F.year(birth_date)).cast("int")


def age_group(age: Column, cut: int = AGE_GROUP_CUT) -> Column:
    """0 below ``cut``, else 1; a NULL age lands in group 1."""
    return F.when(age < F.lit(cut), F.lit(0)).otherwise(F.lit(1)).cast("int")


def age_band(age: Column) -> Column:
    """Five-band age label; a NULL age lands in the top band."""
    expr = None
    for cut, label in AGE_BANDS:
        cond = age < F.lit(cut)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(AGE_BAND_TOP))


def length_of_stay(admit: Column, discharge: Column) -> Column:
    """Whole days from admission to discharge; same-day stays are 0."""
    return F.datediff(discharge, admit).cast("int")


def cost_per_day(cost: Column, days: Column, power: int = 1) -> Column:
    """Cost divided by the stay ``power`` times, 2 places; NULL for a zero or missing stay."""
    value = cost.cast("double")
    for _ in range(power):
        value = F.try_divide(value, F.when(days != 0, days.cast("double")))
    return round_half_up(value)


def log_cost(cost: Column) -> Column:
    """Natural log of a cost as double; NULL unless the cost is above 0."""
    return F.when(cost > 0, F.log(cost.cast("double")))
