"""Word and character statistics on made-up lines."""

import math

import pytest

from landfall.operators import symbols, words
from tests.conftest import landing, landing_files, rows

LINES = ["In the beginning", "the  The earth.", " the ", "", "   "]


def test_word_count_matches_java_split(spark):
    got = rows(words.word_count(landing(spark, LINES)))
    assert got == [["", 3], ["In", 1], ["The", 1], ["beginning", 1], ["earth.", 1], ["the", 3]]


def test_word_count_drop_empty(spark):
    got = rows(words.word_count(landing(spark, LINES), drop_empty=True))
    assert got == [["In", 1], ["The", 1], ["beginning", 1], ["earth.", 1], ["the", 3]]


def test_tabs_and_unicode_stay_in_words(spark):
    # Made-up line with a tab, a full-width letter and a character outside the BMP.
    got = rows(words.word_count(landing(spark, ["a\tb  Ａ \U0001F600x a\t"])))
    assert got == sorted([["", 1], ["\U0001F600x", 1], ["a\t", 1], ["a\tb", 1], ["Ａ", 1]])


def test_word_count_by_source_sums_to_word_count(spark):
    lines = landing_files(spark, {"v1": LINES, "v2": ["the end", ""]})
    per_source = words.word_count_by_source(lines)
    total = per_source.groupBy("word").sum("n").withColumnRenamed("sum(n)", "n")
    assert rows(total) == rows(words.word_count(lines))
    assert ["v2", "", 1] in rows(per_source)


def test_word_entropy_shares_sum_to_one(spark):
    got = words.word_frequency_entropy(landing(spark, LINES)).collect()
    assert sum(r["p"] for r in got) == pytest.approx(1.0)
    the = [r for r in got if r["word"] == "the"][0]
    assert the["p"] == pytest.approx(3 / 10)


def test_frequent_words_bounds(spark):
    lines = landing(spark, ["a a a a b b c"] * 10 + ["d"])
    got = rows(words.frequent_words(lines, support=0.2))
    assert got == [["a", 40], ["b", 20]]


def test_distinct_words_estimate(spark):
    lines = landing_files(spark, {"s1": [" ".join(f"w{i}" for i in range(3000))], "s2": ["x x y"]})
    got = {r[0]: r[1:] for r in rows(words.distinct_words_approx(lines))}
    assert got["s2"] == [3, 2.0]
    assert got["s1"][0] == 3000
    assert abs(got["s1"][1] - 3000) <= 0.05 * 3000


def test_character_counts_of_prose(spark):
    # Made-up prose with a tab and a character outside the BMP.
    got = rows(symbols.symbol_counts(landing(spark, ["ab a", "", "\t\U0001F600"])))
    assert got == sorted([["", 1], ["\t", 1], [" ", 1], ["Total", 7], ["a", 2], ["b", 1], ["\U0001F600", 1]])


def test_plain_and_compressed_text_files(spark, scratch):
    import gzip
    import os
    from landfall.sources.landing import read_lines
    # Made-up text files: one plain, one gzip-compressed.
    folder = os.path.join(scratch, "texts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as out:
        out.write("the cat\nthe  dog\n")
    with gzip.open(os.path.join(folder, "b.txt.gz"), "wt", encoding="utf-8") as out:
        out.write("a cat\n")
    lines = read_lines(spark, folder)
    assert sorted(os.path.basename(r.source) for r in lines.select("source").distinct().collect()) == [
        "a.txt", "b.txt.gz"]
    assert rows(words.word_count(lines)) == [["", 1], ["a", 1], ["cat", 2], ["dog", 1], ["the", 2]]


def test_the_empty_word_counts_in_the_estimate(spark):
    lines = landing_files(spark, {"a": ["a", "", "a"], "b": [""]})
    assert [[s, n, round(d)] for s, n, d in rows(words.distinct_words_approx(lines))] == [["a", 3, 2], ["b", 1, 1]]


def test_keywords_by_source(spark):
    # "the" is in all three files, "cat" in two; ties go to the smaller word.
    lines = landing_files(spark, {"a": ["the cat  cat", "the zoo Zoo"], "b": ["the cat"], "c": ["the", ""], "d": [" "]})
    one, two = math.log(3), math.log(3 / 2)
    assert rows(words.keywords_by_source(lines)) == [
        ["a", 1, "Zoo", 1, 1, pytest.approx(one)], ["a", 2, "zoo", 1, 1, pytest.approx(one)],
        ["a", 3, "cat", 2, 2, pytest.approx(2 * two)], ["a", 4, "the", 2, 3, 0.0],
        ["b", 1, "cat", 1, 2, pytest.approx(two)], ["b", 2, "the", 1, 3, 0.0], ["c", 1, "the", 1, 3, 0.0]]
    assert [r[1] for r in rows(words.keywords_by_source(lines, 2))] == [1, 2, 1, 2, 1]
