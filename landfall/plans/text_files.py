"""The classic jobs from plain text files to plain text files.

Input is the path of a text file, a folder or a glob; compressed files are decoded by
their suffix. Each job writes ``key<TAB>value`` lines to a folder of its own.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import symbols, weather, words
from landfall.plans.reports import REPORT_NAMES, path_exists, report_cube, reports_from_cube
from landfall.session import cut_lineage
from landfall.sinks.keyvalue import write_key_values
from landfall.sources.fasta import sequence_lines
from landfall.sources.fire import fire_records
from landfall.sources.landing import read_lines
from landfall.sources.trade import trade_records

# The columns that identify a row of each result, and the one or two that it reports.
RESULT_COLUMNS = {
    "trade_count_for_country": (["country_or_area"], ["n"]),
    "trade_count_by_year": (["year"], ["n"]),
    "trade_quantity_by_flow": (["flow"], ["total_quantity"]),
    "trade_avg_value_by_year": (["year"], ["avg_trade_usd"]),
    "trade_avg_value_by_unit_category_year": (["quantity_name", "category", "year"], ["n", "avg_trade_usd"]),
    "trade_max_value_by_unit_year": (["quantity_name", "year"], ["max_trade_usd"]),
    "trade_count_by_flow_year": (["flow", "year"], ["n"]),
    "fire_max_by_month": (["month"], ["max_wind", "max_temp"]),
    "word_count": (["word"], ["n"]),
    "fasta_entropy": (["symbol"], ["entropy_bits"]),
}

# The jobs that read each kind of input.
JOBS = {"trade": REPORT_NAMES, "fire": ["fire_max_by_month"], "text": ["word_count"], "fasta": ["fasta_entropy"]}


def _results(kind: str, lines: DataFrame, country: str, year: int, flow: str) -> dict:
    """``job -> (rows, key text, value text)`` of the jobs that read this kind of lines."""
    if kind == "trade":
        cube = cut_lineage(report_cube(trade_records(lines)), "report_cube")
        return reports_from_cube(cube, country, year, flow)
    if kind == "fire":
        return {"fire_max_by_month": (weather.max_by_month(fire_records(lines)), F.col("month"),
                                      weather.month_maxima_text())}
    if kind == "text":
        return {"word_count": (words.word_count(lines), F.col("word"), F.col("n"))}
    entropy = symbols.entropy_from_counts(symbols.symbol_counts(sequence_lines(lines), with_grand_total=False))
    return {"fasta_entropy": (entropy, F.col("symbol"), F.col("entropy_bits"))}


def run_text_file_jobs(spark: SparkSession, inputs: dict[str, str], output_root: str, country: str = "Brazil",
                       year: int = 2016, flow: str = "Export") -> DataFrame:
    """Run the classic jobs over text files and write each result under ``output_root``.

    ``inputs`` gives the path for each kind of input: ``trade`` (seven reports), ``fire``,
    ``text`` and ``fasta`` (one job each); kinds that are left out are not run. Existing
    output folders are refused before anything is read, and all results are computed
    before the first is written, so a bad record leaves no output.

    Returns all results as ``(job, key, value, value_2)``: the key columns joined by a
    space, and what the job reports; ``value_2`` is null for jobs that report one value.
    """
    unknown = set(inputs) - set(JOBS)
    if unknown or not inputs:
        raise ValueError(f"inputs has to name some of {', '.join(JOBS)}; not {', '.join(unknown) or 'none'}")
    root = output_root.rstrip("/")
    names = [name for kind in inputs for name in JOBS[kind]]
    taken = [name for name in names if path_exists(spark, f"{root}/{name}")]
    if taken:
        raise FileExistsError(f"output folders already exist under {root}: {', '.join(taken)}")
    built = {}
    for kind, path in inputs.items():
        built.update(_results(kind, read_lines(spark, path), country, year, flow))

    # The jobs are independent; several driver threads let Spark run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = dict(zip(names, pool.map(lambda name: cut_lineage(built[name][0], name), names)))
        list(pool.map(lambda name: write_key_values(results[name], f"{root}/{name}", *built[name][1:]), names))

    def stated(name: str) -> DataFrame:
        keys, values = RESULT_COLUMNS[name]
        value, value_2 = [F.col(v).cast("double") for v in values] + [F.lit(None).cast("double")] * (2 - len(values))
        return results[name].select(F.lit(name).alias("job"), F.concat_ws(" ", *keys).alias("key"),
                                    value.alias("value"), value_2.alias("value_2"))

    return reduce(DataFrame.unionByName, [stated(name) for name in names])
