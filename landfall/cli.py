"""Command-line jobs: ``python -m landfall <command> ...``.

Inputs are landing tables stored as Parquet (a file, folder or glob), or plain text
files with ``--text`` and in ``text-jobs``. Text outputs are ``key<TAB>value`` lines in key order; an existing output folder
is refused. The exit status is non-zero when a job fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import symbols, trade, weather, words
from landfall.plans.fasta import run_fasta_entropy
from landfall.plans.ingest import ingest_trade
from landfall.plans.reports import flow_year_key, run_trade_reports
from landfall.plans.text_files import JOBS, run_text_file_jobs
from landfall.session import build_session
from landfall.sinks.keyvalue import write_key_values
from landfall.sources.counts import count_records
from landfall.sources.fasta import sequence_lines
from landfall.sources.fire import fire_records
from landfall.sources.landing import read_landing, read_landing_stream, read_lines
from landfall.sources.trade import trade_records
from landfall.streaming import jobs as streams
from landfall.streaming.running import run_all_to_end, run_to_end

# name -> (result from lines and options, key column, value column) of each single
# text report.
SINGLE_REPORTS = {
    "trade_count_for_country": (lambda l, o: trade.count_for_country(trade_records(l), o.country),
                                lambda: F.col("country_or_area"), lambda: F.col("n")),
    "trade_count_by_year": (lambda l, o: trade.count_by_year(trade_records(l)),
                            lambda: F.col("year"), lambda: F.col("n")),
    "trade_quantity_by_flow": (lambda l, o: trade.quantity_by_flow(trade_records(l), o.year),
                               lambda: F.col("flow"), lambda: F.col("total_quantity")),
    "trade_avg_value_by_year": (lambda l, o: trade.avg_value_by_year(trade_records(l)),
                                lambda: F.col("year"), lambda: F.col("avg_trade_usd")),
    "trade_avg_value_by_unit_category_year": (
        lambda l, o: trade.avg_value_by_unit_category_year(trade_records(l), o.country, o.flow),
        lambda: F.concat_ws(" ", "quantity_name", "category", "year"),
        lambda: F.concat_ws(" ", "n", "avg_trade_usd")),
    "trade_max_value_by_unit_year": (lambda l, o: trade.max_value_by_unit_year(trade_records(l)),
                                     lambda: F.concat_ws(" ", "quantity_name", "year"),
                                     lambda: F.col("max_trade_usd")),
    "trade_count_by_flow_year": (lambda l, o: trade.count_by_flow_year(trade_records(l)),
                                 flow_year_key, lambda: F.col("n")),
    "fire_max_by_month": (lambda l, o: weather.max_by_month(fire_records(l)), lambda: F.col("month"),
                          weather.month_maxima_text),
    "word_count": (lambda l, o: words.word_count(l), lambda: F.col("word"), lambda: F.col("n")),
    "symbol_counts": (lambda l, o: symbols.symbol_counts(sequence_lines(l)),
                      lambda: F.col("symbol"), lambda: F.col("n")),
    "symbol_entropy": (lambda l, o: symbols.entropy_from_count_files(count_records(l, keep=("source", "line_no"))),
                       lambda: F.concat_ws("\t", "source", "symbol"), lambda: F.col("entropy_bits")),
}

# Reports that need the order of a file's lines, which text files don't give.
ORDERED_REPORTS = {"symbol_entropy"}

STREAMS = {
    "trade_count_by_flow_year": (streams.start_trade_count_by_flow_year, "trade_lines"),
    "word_count": (streams.start_word_count, "text_lines"),
    "symbol_counts": (streams.start_symbol_counts, "fasta_lines"),
    "fire_max_by_month": (streams.start_fire_max_by_month, "fire_lines"),
    "trade_records_per_arrival_day": (streams.start_records_per_arrival_day, "trade_lines"),
}


def _selection(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--country", default="Brazil")
    parser.add_argument("--year", type=int, default=2016)
    parser.add_argument("--flow", default="Export")


def _text_flag(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--text", action="store_true", help="the input is plain text files, not a landing table")


def _input(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_lines(spark, args.input) if args.text else read_landing(spark, args.input)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("trade-reports", help="the seven trade reports, one folder each")
    p.add_argument("input"), p.add_argument("output_root")
    _selection(p), _text_flag(p)
    p = sub.add_parser("report", help="one report as key<TAB>value text")
    p.add_argument("name", choices=sorted(SINGLE_REPORTS)), p.add_argument("input"), p.add_argument("output")
    _selection(p), _text_flag(p)
    p = sub.add_parser("text-jobs", help="the classic jobs over plain text files, one folder each")
    p.add_argument("output_root"), _selection(p)
    for kind, jobs in JOBS.items():
        p.add_argument(f"--{kind}", metavar="PATH", help=f"input of {', '.join(jobs)}")
    p = sub.add_parser("fasta-entropy", help="two-stage symbol count and entropy job")
    p.add_argument("input"), p.add_argument("work_dir"), p.add_argument("output"), _text_flag(p)
    p = sub.add_parser("ingest", help="typed trade records and a quarantine")
    p.add_argument("input"), p.add_argument("table"), p.add_argument("quarantine")
    p = sub.add_parser("stream", help="keep a running result up to date from a landing folder")
    p.add_argument("name", choices=sorted(STREAMS)), p.add_argument("landing_dir")
    p.add_argument("result"), p.add_argument("checkpoint")
    p.add_argument("--every", help="run continuously at this interval, e.g. '1 minute'")
    p = sub.add_parser("compact", help="snapshot a running result so reads skip older batches")
    p.add_argument("name", choices=sorted(STREAMS)), p.add_argument("result")
    p = sub.add_parser("ingest-stream", help="continuous trade ingest from a landing folder")
    p.add_argument("landing_dir"), p.add_argument("table"), p.add_argument("quarantine")
    p.add_argument("checkpoint"), p.add_argument("--every")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"landfall-{args.command}")
    try:
        if args.command == "trade-reports":
            records = trade_records(_input(spark, args))
            run_trade_reports(spark, records, args.output_root, args.country, args.year, args.flow).show(
                truncate=False)
        elif args.command == "report":
            if args.text and args.name in ORDERED_REPORTS:
                raise ValueError(f"{args.name} needs a landing table, which numbers the lines")
            build, key, value = SINGLE_REPORTS[args.name]
            write_key_values(build(_input(spark, args), args), args.output, key(), value())
        elif args.command == "text-jobs":
            inputs = {kind: getattr(args, kind) for kind in JOBS if getattr(args, kind)}
            run_text_file_jobs(spark, inputs, args.output_root, args.country, args.year, args.flow)
        elif args.command == "fasta-entropy":
            run_fasta_entropy(spark, _input(spark, args), args.work_dir, args.output)
        elif args.command == "ingest":
            ingest_trade(spark, read_landing(spark, args.input), args.table, args.quarantine)
        elif args.command == "stream":
            start, table = STREAMS[args.name]
            query = start(read_landing_stream(spark, args.landing_dir, table), args.result, args.checkpoint,
                          available_now=not args.every, processing_time=args.every)
            run_to_end(query)
        elif args.command == "compact":
            print(f"compacted through batch {streams.compact(spark, args.name, args.result)}")
        elif args.command == "ingest-stream":
            run_all_to_end(list(streams.start_trade_ingest(
                read_landing_stream(spark, args.landing_dir, "trade_lines"), args.table,
                args.quarantine, args.checkpoint, available_now=not args.every,
                processing_time=args.every)))
    except Exception as error:
        print(f"landfall {args.command} failed: {error}", file=sys.stderr)
        return 1
    return 0
