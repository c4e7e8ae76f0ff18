"""FASTA symbol counts, entropy and records on made-up files."""

import math

import pytest

from landfall.operators import records, symbols
from landfall.sources.fasta import assign_records, sequence_lines
from tests.conftest import landing, landing_files, rows

FASTA = [">seq1 first", "AACG", ">seq2", "AACT"]


def test_symbol_counts(spark):
    got = rows(symbols.symbol_counts(sequence_lines(landing(spark, FASTA))))
    assert got == [["A", 4], ["C", 2], ["G", 1], ["T", 1], ["Total", 8]]


def test_blank_line_is_an_empty_symbol(spark):
    lines = sequence_lines(landing(spark, FASTA + [""]))
    assert ["", 1] in rows(symbols.symbol_counts(lines))
    assert ["Total", 9] in rows(symbols.symbol_counts(lines))
    dropped = rows(symbols.symbol_counts(lines, drop_empty=True))
    assert ["Total", 8] in dropped and all(r[0] != "" for r in dropped)


def test_entropy_terms(spark):
    counts = symbols.symbol_counts(sequence_lines(landing(spark, FASTA)))
    got = rows(symbols.entropy_from_counts(counts))
    assert got == [["A", 4, 0.5, 0.5], ["C", 2, 0.25, 0.5], ["G", 1, 0.125, 0.375], ["T", 1, 0.125, 0.375]]


def test_single_symbol_has_zero_entropy(spark):
    got = rows(symbols.entropy_from_counts(symbols.symbol_counts(landing(spark, ["AAAA"]))))
    assert got == [["A", 4, 1.0, 0.0]]
    assert math.copysign(1.0, got[0][3]) == 1.0


def test_entropy_total(spark):
    got = rows(symbols.entropy_total(sequence_lines(landing(spark, FASTA))))
    assert got == [[8, 4, 1.75]]


def test_entropy_per_source(spark):
    lines = landing_files(spark, {"f1": [">a", "AC"], "f2": [">b", "GG", "G"]})
    got = rows(symbols.entropy_per_source(sequence_lines(lines)))
    assert got == [["f1", "A", 1, 0.5, 0.5], ["f1", "C", 1, 0.5, 0.5], ["f2", "G", 3, 1.0, 0.0]]


# Made-up files: lines before the first record, an empty record, a bare '>',
# soft-masked letters, a blank line and a trailing space.
RECORD_FILES = {
    "f1.fna": ["ACGT", ">r1 first record", "ACgt", "nnA", ">r2", ">", "", "AC "],
    "f2.fna": [">x", "GG"],
}


@pytest.mark.parametrize("bucket_lines", [1, 2, 3, 1 << 17])
def test_assign_records_is_independent_of_buckets(spark, bucket_lines):
    lines = landing_files(spark, RECORD_FILES)
    got = rows(assign_records(lines, bucket_lines).select("source", "line_no", "header_line_no"))
    assert got == [["f1.fna", 1, None], ["f1.fna", 2, 2], ["f1.fna", 3, 2], ["f1.fna", 4, 2],
                   ["f1.fna", 5, 5], ["f1.fna", 6, 6], ["f1.fna", 7, 6], ["f1.fna", 8, 6],
                   ["f2.fna", 1, 1], ["f2.fna", 2, 1]]


def test_record_lengths(spark):
    got = rows(records.record_lengths(landing_files(spark, RECORD_FILES), bucket_lines=2))
    assert got == [["f1.fna", 2, "r1", "first record", 2, 7, 4],
                   ["f1.fna", 5, "r2", None, 0, 0, 0],
                   ["f1.fna", 6, "", None, 2, 3, 0],
                   ["f2.fna", 1, "x", None, 1, 2, 0]]


def test_gc_content_per_record(spark):
    got = rows(records.gc_content_per_record(landing_files(spark, RECORD_FILES), bucket_lines=2))
    assert got == [["f1.fna", 2, "r1", 5, 2, 0.4],
                   ["f1.fna", 5, "r2", 0, 0, None],
                   ["f1.fna", 6, "", 2, 1, 0.5],
                   ["f2.fna", 1, "x", 2, 2, 1.0]]


def test_symbol_counts_per_record(spark):
    got = rows(records.symbol_counts_per_record(landing_files(spark, RECORD_FILES), bucket_lines=3))
    assert got == [["f1.fna", 2, "A", 2], ["f1.fna", 2, "C", 1], ["f1.fna", 2, "g", 1],
                   ["f1.fna", 2, "n", 2], ["f1.fna", 2, "t", 1],
                   ["f1.fna", 6, "", 1], ["f1.fna", 6, " ", 1], ["f1.fna", 6, "A", 1],
                   ["f1.fna", 6, "C", 1], ["f2.fna", 1, "G", 2]]


def test_entropy_per_record(spark):
    got = rows(records.entropy_per_record(landing_files(spark, RECORD_FILES), bucket_lines=2))
    by_key = {(r[0], r[1]): r[2:] for r in got}
    assert by_key[("f1.fna", 5)] == ["r2", 0, None]
    assert by_key[("f2.fna", 1)] == ["x", 2, 0.0]
    assert by_key[("f1.fna", 6)][:2] == ["", 4]
    assert by_key[("f1.fna", 6)][2] == pytest.approx(2.0)
    p = [2 / 7, 1 / 7, 1 / 7, 2 / 7, 1 / 7]
    assert by_key[("f1.fna", 2)][2] == pytest.approx(-sum(x * math.log2(x) for x in p))


# Made-up file: substrings that run over several short lines, an empty line inside a
# record, a record of its own for the same letters, and a character outside the
# Basic Multilingual Plane.
SHORT_LINES = {"f.fna": ["ZZZZ", ">a", "A", "B", "", "C", "DE", ">b", "AB", ">c", "C\U0001F600DEF"]}


@pytest.mark.parametrize("bucket_lines", [1, 2, 3, 1 << 17])
def test_kmers_run_across_lines_but_not_across_records(spark, bucket_lines):
    got = rows(records.kmer_counts(landing_files(spark, SHORT_LINES), 4, bucket_lines))
    assert got == [["ABCD", 1], ["BCDE", 1], ["C\U0001F600DE", 1], ["\U0001F600DEF", 1]]
    pairs = dict(rows(records.kmer_counts(landing_files(spark, SHORT_LINES), 2, bucket_lines)))
    assert pairs == {"AB": 2, "BC": 1, "CD": 1, "DE": 2, "C\U0001F600": 1, "\U0001F600D": 1, "EF": 1}
    letters = dict(rows(records.kmer_counts(landing_files(spark, SHORT_LINES), 1, bucket_lines)))
    assert letters["A"] == 2 and letters["E"] == 2 and "Z" not in letters


def test_kmers_of_a_long_line(spark):
    text = "".join("ACGT"[i * i % 7 % 4] for i in range(3 * records.PIECE_CHARS + 5))
    for k in (3, 300):
        expected = {}
        for i in range(len(text) - k + 1):
            expected[text[i:i + k]] = expected.get(text[i:i + k], 0) + 1
        assert dict(rows(records.kmer_counts(landing(spark, [">a", text]), k))) == expected


def test_assembly_stats(spark):
    files = {
        # lengths 5, 3, 3, 1 and 0: half of 12 is reached by 5 and one of the two 3s
        "a.fna": [">1", "AAAAA", ">2", "CC", "C", ">3", "GGG", ">4", "T", ">5"],
        "b.fna": [">1", ">2", ""],
        "c.fna": ["no record"],
        "d.fna": [">1", "AC", ">2", "GT"],
    }
    assert rows(records.assembly_stats(landing_files(spark, files), bucket_lines=2)) == [
        ["a.fna", 5, 12, 0, 5, 2.4, 3, 2], ["b.fna", 2, 0, 0, 0, 0.0, None, None],
        ["d.fna", 2, 4, 2, 2, 2.0, 2, 1]]


def test_empty_input_has_a_total_of_zero(spark):
    empty = landing(spark, ["ACGT"]).limit(0)
    assert rows(symbols.symbol_counts(empty)) == [["Total", 0]]
    assert rows(symbols.entropy_total(empty)) == [[0, 0, 0.0]]
    assert rows(symbols.symbol_counts(landing(spark, ["AA", ""]))) == [["", 1], ["A", 2], ["Total", 3]]
