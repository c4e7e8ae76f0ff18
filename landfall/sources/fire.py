"""Fire-weather readings from landed ``,``-separated lines.

Layout by position: 0 X, 1 Y (grid cell), 2 month (``jan``..``dec``; case is
kept, so ``Mar`` is its own month), 3 day, 4 FFMC, 5 DMC, 6 DC, 7 ISI, 8 temp,
9 RH, 10 wind, 11 rain, 12 area. There is no header and no quoting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.parse import field, if_number, nullable_number, strict_number

# Fields up to wind (position 10) must be present; the rest stay unsplit.
_SPLIT_LIMIT = 12


def fire_records(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                 with_cell: bool = False) -> DataFrame:
    """Typed readings: ``month`` (text), ``temp`` and ``wind`` (double), and with
    ``with_cell`` the grid cell ``x`` and ``y`` (int). A line with fewer than
    11 fields, or whose temp or wind does not parse, fails the job."""
    line = F.col("line")
    f = F.col("_f")
    cols = [F.col(c) for c in keep if c in lines.columns]
    if with_cell:
        cols += [strict_number(field(f, 0, "x", line), "int", "x").alias("x"),
                 strict_number(field(f, 1, "y", line), "int", "y").alias("y")]
    # Temperatures come with the check of the wind, so a bad or short line also
    # fails the jobs that read no wind.
    wind_text = field(f, 10, "wind", line)
    temp = strict_number(field(f, 8, "temp", line), "double", "temp")
    cols += [field(f, 2, "month", line).alias("month"),
             if_number(wind_text, "double", "wind", temp).alias("temp"),
             strict_number(wind_text, "double", "wind").alias("wind")]
    return lines.withColumn("_f", F.split(line, ",", _SPLIT_LIMIT)).select(*cols)


def burnt_area_records(lines: DataFrame) -> DataFrame:
    """``temp``, ``rh``, ``wind``, ``rain`` and ``area`` of every line that states a
    burnt area; lines that end before it or leave it empty are left out. One of the
    five that doesn't parse fails the job."""
    f, line = F.col("_f"), F.col("line")
    measures = [(8, "temp"), (9, "rh"), (10, "wind"), (11, "rain")]
    return (lines.select("line", F.split(line, ",").alias("_f"))
            .where(F.coalesce(F.get(f, F.lit(12)), F.lit("")) != "")
            .select(*[strict_number(field(f, i, name, line), "double", name).alias(name) for i, name in measures],
                    nullable_number(field(f, 12, "area", line), "double", "area").alias("area")))


def moisture_records(lines: DataFrame) -> DataFrame:
    """Grid cell ``x`` and ``y``, ``month`` and the codes ``dmc``, ``dc`` and ``isi`` of
    every line. One that is missing or doesn't parse fails the job."""
    f, line = F.col("_f"), F.col("line")

    def number(i: int, to: str, name: str):
        return strict_number(field(f, i, name, line), to, name).alias(name)

    return (lines.select("line", F.split("line", ",", 9).alias("_f"))
            .select(number(0, "int", "x"), number(1, "int", "y"), field(f, 2, "month", line).alias("month"),
                    number(5, "double", "dmc"), number(6, "double", "dc"), number(7, "double", "isi")))
