"""Exact operators on texts against brute force and the public tokenizers. All texts are made up."""

import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from landfall.llm import bpe, components, decontaminate, personal_data, sharding, similar_documents, token_counts, vector_search

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ODD_TEXTS = ["", " ", "a", "The  cat's\n\n sat 123.  ", "naïve ☃ 漢字  x", "<|endoftext|> hi<|endoftext|>", "ab" * 3000,
             "the " * 500, "\t\r\n", "é🙂"]


@needs_tokenizers
def test_bpe_equals_the_library_and_round_trips(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*ODD_TEXTS, None, "the"])], "id int, text string, ids string")
    found = bpe.decode(bpe.encode(docs, path, keep=["id", "text"]), path).orderBy("id").collect()
    library = Tokenizer.from_file(path)
    for row in found:
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.encode(docs.limit(0), path).count() == 0


@needs_tokenizers
def test_words_merged_together_equal_words_merged_alone():
    rng = random.Random(6)
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = [bytes(rng.choice(b" aaeinrst\xc3\xa9") for _ in range(rng.randrange(1, 40))) for _ in range(500)]
    assert vocabulary.merge_all(words) == [bpe.pack(vocabulary.merge(word)) for word in words]


def test_lexicon_holds_exactly_its_words():
    rng = random.Random(4)
    words = {bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, 7))): [i, i + 1] for i in range(200)}
    lexicon = bpe.Lexicon(bpe.compile_lexicon(words.items()))
    assert all(lexicon.get(w) == ids for w, ids in words.items())
    assert all(lexicon.get(w) is None for w in (b"", b"abcabca", b"d", b"ad") if w not in words)
    asked = [*words, b"abcabca", b"d", b"ad", b"\xff"]
    assert lexicon.get_all(asked) == [bpe.pack(words[w]) if w in words else None for w in asked]
    assert lexicon.get_all([]) == [] and bpe.Lexicon(bpe.compile_lexicon([])).get_all([b"a"]) == [None]


@needs_tokenizers
def test_words_met_lately_are_not_merged_again(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED", 4)
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer = bpe.Tokenizer(vocabulary, bpe.Lexicon(bpe.compile_lexicon([])))
    merged, merge_all = [], vocabulary.merge_all
    monkeypatch.setattr(vocabulary, "merge_all", lambda words: merged.extend(words) or merge_all(words))
    text = "once upon a time there was"
    for other in ("one", "two", "three"):
        found = tokenizer.encode_all([f"{text} {other}"])[0]
        assert tokenizer.decode(found.tolist()) == f"{text} {other}"
    assert sorted(merged) == sorted(set(merged))


@needs_tokenizers
def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    rng = random.Random(8)
    mixed = ["".join(rng.choice("  aeinrstThg.\n0é漢☃▁") for _ in range(rng.randrange(1, 90))) for _ in range(300)]
    texts = [*ODD_TEXTS, "understanding", "understanding" * 9, " " * 99, "漢字☃" * 40, *mixed]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for row in token_counts.count_tokens(docs, path).collect():
        assert row.n_tokens == len(library.encode(row.text or "")), row.text[:40]


def test_contamination_equals_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice(["a", "b", "C,", "é"]) for _ in range(n))
    items = [(i, text(rng.randrange(1, 30) if i % 9 else 12)) for i in range(12)] + [(None, text(9)), (3, None), (4, "...")]
    items = [(i, t) for i, t in items if t is None or len(t.split()) > 5 or t == "..."]
    docs = [(i, text(rng.randrange(0, 80))) for i in range(60)] + [(1, None), (2, "a b a")]
    window = 7
    windows = {}
    for item, content in items:
        words = decontaminate.words_of((content or "").encode())
        size = min(window, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[at:at + size]), set()).add(item)
    for max_words in (20, 100_000):
        found = decontaminate.find_contamination(
            spark.createDataFrame(docs, "id int, text string"), spark.createDataFrame(items, "item_id int, text string"),
            window=window, max_words=max_words).select("*", decontaminate.hit_words().alias("n_hit"))
        for row in found.collect():
            words, hit, held = decontaminate.words_of((row.text or "").encode()), set(), set()
            for size in {len(w) for w in windows}:
                for at in range(len(words) - size + 1):
                    if (names := windows.get(tuple(words[at:at + size]))) is not None:
                        hit |= set(range(at, at + size))
                        held |= names
            assert (row.n_words, row.n_hit) == (len(words), len(hit))
            assert row["items"] == sorted(str(i) for i in held - {None})
    nothing = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_contamination(spark.createDataFrame(docs, "id int, text string"), nothing).where("size(hits) > 0").count() == 0


def test_benchmark_passages_are_cut_out_of_kept_documents(spark, tmp_path):
    item = [f"Item{i}" for i in range(20)]
    passage, around = ", ".join(item), "é word " * 300
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    closing = f"{around}{' '.join(item[:10])} {passage}! {' '.join(item[10:])} end"
    texts = [f"{around}({passage}) end", passage, f" {around}\n", None, f"{passage}\n{around * 2}{passage}", closing]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id int, text string, n_chars long")
    stage = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    kept = {r.doc_id: r.text for r in stage.collect()}
    assert stage.columns == docs.columns and stage.where("n_chars <> length(text)").count() == 0
    assert kept == {0: f"{around}([…]) end", 2: texts[2], 3: None, 4: f"[…]\n{around * 2}[…]",
                    5: f"{around}{' '.join(item[:10])} […]! {' '.join(item[10:])} end"}
    benchmark = spark.read.parquet(f"{tmp_path}/benchmark.parquet")
    assert decontaminate.find_contamination(stage, benchmark).where("size(hits) > 0").count() == 0


def test_personal_data_spans_and_mask():
    """Addresses and numbers are made up; the card and account numbers are public test values."""
    text = "é mail a.b@x.example.org, ip 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    spans = personal_data.find_spans(text)
    assert [(k, text[s:e]) for k, s, e, _ in spans] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    assert personal_data.mask(text, spans).startswith("é mail <email>, ip <ip> or 10.0.0.256, card <card>, call <phone>")
    assert [k for k, *_ in personal_data.find_spans("Account GB82 WEST 1234 5698 7654 32 here")] == ["iban"]
    assert personal_data.find_spans("Account GB82 WEST 1234 5698 7654 33 here") == []
    number = "078-05-1121"
    assert personal_data.find_spans(f"part {number}") == [] and personal_data.find_spans(f"Her SSN: {number}") != []
    for long in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "@" * 200_000, "+1" + " " * 200_000):
        personal_data.find_spans(long)


def test_masking_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, None, "s"), (2, "to a@b.cd", "s"), (2, "to a@b.cd", "s")], "id int, text string, spans string")
    masked = personal_data.mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert sorted((r.id, r.text or "") for r in masked.collect()) == [(1, ""), (2, "to <email>"), (2, "to <email>")]


def test_shards_move_only_into_the_new_one(spark):
    rows = spark.range(3000).select("id", F.lit("x").alias("shard")).union(spark.createDataFrame([(None, "x"), (7, "x")], "id long, shard string"))
    placed = sharding.assign_shards(rows, "id", 5).collect()
    assert len(placed) == 3002
    assert all(r.shard == r.grown_shard or r.grown_shard == 5 for r in placed)
    assert 350 < sum(r.grown_shard == 5 for r in placed) < 650
    for shard in range(5):
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots))) and 450 < len(slots) < 750
    assert sharding.assign_shards(rows.limit(0), "id", 5).count() == 0


def test_nearest_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 60)
    rng = random.Random(6)
    rows = [(i, [rng.randrange(-3, 4) for _ in range(4)]) for i in range(300)]
    odd = [(900, None), (901, [1, None, 2, 3]), (None, [1, 1, 1, 1]), (902, [1, 2]), (903, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>")
    found = vector_search.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, k=7).collect()
    expected = set()
    for own, query in rows[::20]:
        best = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != own)[:7]
        expected |= {(own, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_nearest_vectors_with_large_numbers_and_repeated_keys(spark):
    large = 3 << 60
    rows = [(0, [1, 0]), (0, [0, 1]), (1, [large, 1]), (1, [large, 2]), (2, [-large, 5]), (2, [-large, 5])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.nearest_by_inner_product(table, F.col("vec_id") == 0, k=3).collect()
    assert sorted(map(tuple, found)) == sorted([
        (0, 1, 1, large), (0, 2, 1, large), (0, 3, 0, 0), (0, 1, 2, 5), (0, 2, 2, 5), (0, 3, 1, 2)])
    with pytest.raises(Exception, match="doesn't fit into 64 bits"):
        vector_search.nearest_by_inner_product(table, F.col("vec_id") == 1, k=3).collect()


def test_frequent_words_stay_within_their_limit(spark):
    texts = ["the cat", "the  dog\n", "the cat", None, "", "the end"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert bpe.frequent_words(docs, limit=2) == [" cat", " the"]
    assert bpe.frequent_words(docs, limit=3) == [" cat", " the"]  # of equal counts all or none
    assert bpe.frequent_words(docs, limit=4) == [" cat", " dog", " end", " the"]
    assert bpe.frequent_words(docs.limit(0)) == []


def test_components_of_a_star_a_chain_and_a_ring(spark):
    star = [(7, i) for i in range(100, 400)]
    chain = [(i, i + 1) for i in range(1000, 1040)]
    ring = [(i, 2000 + (i - 1999) % 9) for i in range(2000, 2009)]
    edges = spark.createDataFrame(star + chain + ring + star[:5] + [(5, 5)], "a long, b long")
    found = components.connected_components(edges).collect()
    expected = {**{i: 7 for i in (7, *range(100, 400))}, **{i: 1000 for i in range(1000, 1041)}, **{i: 2000 for i in range(2000, 2009)}}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("similarity, shingle", [(Fraction(9, 10), 3), (Fraction(8, 10), 5)])
def test_similar_groups_equal_brute_force(spark, monkeypatch, similarity, shingle):
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", 2_000)  # several blocks in one family
    monkeypatch.setattr(similar_documents, "BLOCK_SKETCHES", 10)
    rng = random.Random(7)
    texts = []
    for size in (3, 12, 40, 90, 200):
        first = [f"w{rng.randrange(500)}" for _ in range(size)]
        for _ in range(25):
            copy = list(first)
            for _ in range(rng.randrange(0, 1 + size // 25)):
                copy[rng.randrange(size)] = f"n{rng.randrange(500)}"
            texts.append(" ".join(copy[rng.randrange(2):]))
    texts += ["", None, " \n", "one", "One", "one two", "w1  W2"]
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if sets[a] and both >= similarity * (len(sets[a]) + len(sets[b]) - both):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = similar_documents.group_similar(docs, "id", shingle=shingle, similarity=similarity).orderBy("id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    kept = similar_documents.keep_one_of_each(docs, "id", shingle=shingle, similarity=similarity)
    assert {r.id for r in kept.collect()} == set(group)
    assert similar_documents.group_similar(docs.limit(0), "id").count() == 0


def test_texts_with_only_a_line_in_common_are_not_searched(spark, monkeypatch):
    searched, join = {}, similar_documents.join_small_side

    def watched(big, small, on, how="inner", name="join_side"):
        searched[name] = small.count()
        return join(big, small, on, how, name)

    monkeypatch.setattr(similar_documents, "join_small_side", watched)
    monkeypatch.setattr(similar_documents, "BLOCK_SHINGLES", 2_000)
    line = " ".join(f"common{i}" for i in range(40))
    texts = [f"{line} " + " ".join(f"own{n}x{i}" for i in range(60)) for n in range(100)]
    docs = spark.createDataFrame([*enumerate([*texts, f"{texts[7]} more"])], "id long, text string")
    found = similar_documents.group_similar(docs, "id").where("component_id <> id").collect()
    assert [(r.id, r.component_id) for r in found] == [(100, 7)]
    assert searched["placed_sets"] == 2


@pytest.mark.parametrize("similarity", [Fraction(9, 10), Fraction(8, 10)])
def test_sketches_never_part_similar_sets(monkeypatch, similarity):
    monkeypatch.setattr(similar_documents, "COMPARED", 100)
    rng = np.random.default_rng(5)
    for size in (1, 9, 63, 64, 65, 130, 1000):
        first = np.unique(rng.integers(0, 1 << 63, size, np.uint64))
        for taken in range(size // 5 + 1):
            # The smaller set is part of the larger one, or each has shingles of its own.
            for other in (first[taken:], np.append(first[taken:], rng.integers(0, 1 << 63, taken // 2, np.uint64))):
                both = size - taken
                if both < similarity * (size + len(other) - both):
                    continue
                sets = [other, first, np.unique(rng.integers(0, 1 << 63, size, np.uint64))]
                labels = similar_documents.near_sketches([similar_documents.sketch_of(s) for s in sets],
                                                         np.array([*map(len, sets)]), np.array([False, True, False]), similarity)
                assert labels[0] == labels[1]


def test_near_copies_are_dropped_by_row(spark):
    first, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(1, first), (2, f"{first} more"), (2, other), (3, third), (3, third), (None, f"{third} more"),
            (None, f"{other} more"), (None, "alone here"), (None, "alone here"), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "id long, text string")
    kept = similar_documents.keep_one_of_each(docs, "id")
    assert kept.columns == docs.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [
        (1, first), (2, other), (3, third), (None, "alone here"), (4, None), (4, None), (5, "")]))
