"""Measurements among specification values, as numbers in common units."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each unit as it is written, the unit it is converted to, and the factor.
UNITS = {
    "in": ("cm", 2.54), "mm": ("cm", 0.1), "cm": ("cm", 1.0),
    "oz": ("kg", 0.028349523125), "lbs": ("kg", 0.45359237), "kg": ("kg", 1.0),
    "GHz": ("MHz", 1000.0), "MHz": ("MHz", 1.0),
    "Watt": ("W", 1.0), "W": ("W", 1.0),
    "V": ("V", 1.0), "Wh": ("Wh", 1.0), "h": ("h", 1.0), "GB": ("GB", 1.0), "dB": ("dB", 1.0),
}
MEASUREMENT = rf"\A *([0-9]+(?:\.[0-9]+)?) *({'|'.join(UNITS)}) *\z"


def measured_specifications(lines: DataFrame) -> DataFrame:
    """``(prodid, name, value, amount, unit)`` for values that are a number and a unit.

    ``lines`` has ``prodid, name, value``. Repeated lines give one row; lines without a product
    id or name are left out, as are values with more text than one measurement.
    """
    found = lines.dropna().where(F.col("value").rlike(MEASUREMENT)).select("prodid", "name", "value").distinct()
    common = F.create_map(*(F.lit(x) for unit, (to, _) in UNITS.items() for x in (unit, to)))
    factor = F.create_map(*(F.lit(x) for unit, (_, by) in UNITS.items() for x in (unit, by)))
    unit = F.regexp_extract("value", MEASUREMENT, 2)
    return found.select(
        "prodid", "name", "value", (F.regexp_extract("value", MEASUREMENT, 1).cast("double") * factor[unit]).alias("amount"), common[unit].alias("unit"))
