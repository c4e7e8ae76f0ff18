"""What the registered corpus queries return, worked out again in plain Python over small
tables with nulls, empty texts and repeated rows. All texts, labels and addresses are made up."""

import hashlib
import math
import os
import re
import zlib

import pytest

import corpus_pipeline
from landfall.llm import queries

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
ITEM = " ".join(f"Item{i}" for i in range(15))
ENGLISH, GERMAN = "the house which was there with the thing ", "das haus ist nicht schön und ich war dort "
TEXTS = [
    *[f"{(ENGLISH, GERMAN)[i % 2] * (2 + i % 3)}n{i} m{i * i}" for i in range(40)],
    None, "", " \n", "12 + 3!", f"short {ITEM} end", f"{ENGLISH * 60}{ITEM}", "mail a.b@x.example.org from 10.0.0.255",
    "é card 4111 1111 1111 1111, call +1 (555) 010-9999", ENGLISH * 9, ENGLISH * 9, "naïve ☃ 漢字",
]
DOCS = [(i, text, (None if i % 10 == 9 else ("en", "de")[i % 2]) if i < 40 else None, "s", len(text or ""))
        for i, text in enumerate(TEXTS)]
DOCS.append(DOCS[0])


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _fold(key, folds):
    return zlib.crc32(str(key).encode()) % folds


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(DOCS, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{folder}/documents.parquet")
    items = [("q1", ITEM), ("q2", "Item3 item4 item5"), ("q3", None), ("q4", "never seen here")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _same(found, expected):
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_languages(spark, tables):
    found = queries.document_languages(spark, tables).collect()
    assert len(found) == len(DOCS)
    for row in found:
        assert row.held_out == (_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        text = TEXTS[row.doc_id]
        if not any(c.isalpha() for c in text or ""):
            assert row.lang_pred == "und"
        elif row.doc_id < 40:
            assert row.lang_pred == ("en", "de")[row.doc_id % 2]


def test_contamination(spark, tables):
    word = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda text: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    items = {"q1": split(ITEM), "q2": ["item3", "item4", "item5"], "q4": ["never", "seen", "here"]}
    expected = []
    for key, text, *_ in DOCS:
        words, hit, held = split(text), set(), set()
        for name, content in items.items():
            size = min(13, len(content))
            windows = [content[at:at + size] for at in range(len(content) - size + 1)]
            for at in range(len(words) - size + 1):
                if words[at:at + size] in windows:
                    hit |= set(range(at, at + size))
                    held.add(name)
        expected.append((key, len(words), len(hit), len(held), _sha(",".join(sorted(held))),
                         bool(hit) and 20 * len(hit) >= len(words)))
    assert {row[-1] for row in expected if row[2]} == {True, False}
    _same(queries.benchmark_contamination(spark, tables), expected)


def test_base_language_scores(spark, tables):
    tokens = {key: [*re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
              for key, text, *_ in DOCS}
    counts = {}
    for key, *_ in DOCS:
        if _fold(key, 7) != 2:
            for token in tokens[key]:
                counts[token] = counts.get(token, 0) + 1
    total, seen = sum(counts.values()), len(counts)
    found = queries.document_language_scores(spark, tables).collect()
    assert sorted(r.doc_id for r in found) == sorted(d[0] for d in DOCS)
    for row in found:
        own = tokens[row.doc_id]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (
            _fold(row.doc_id, 7) == 2, len(own), sum(t in counts for t in own), total)
        base = sum(math.log10((counts.get(t, 0) + 1) / (total + seen + 1)) for t in own)
        assert math.isclose(row.base_score, base, rel_tol=1e-9) and row.score < 0


def test_personal_data(spark, tables):
    found = {r.doc_id: r for r in queries.document_personal_data(spark, tables).collect()}
    mail, card = found[46], found[47]
    assert (mail.n_email, mail.n_ip, mail.n_card, mail.n_phone) == (1, 1, 0, 0)
    assert mail.spans == "email:5:22,ip:28:38" and mail.base_sha256 == _sha(mail.spans)
    assert card.spans == "card:7:26,phone:33:50" and card.base_sha256 == _sha(card.spans)
    assert all(r.spans == "" and r.base_sha256 == _sha("") for key, r in found.items() if key not in (46, 47))


def test_shards(spark, tables):
    found = queries.document_shards(spark, tables).collect()
    content = lambda key: (TEXTS[key] or "").encode()
    assert len(found) == len(DOCS)
    assert all((r["size"], r.text_crc32, r.law) == (len(content(r.doc_id)) + 8, zlib.crc32(content(r.doc_id)), "key") for r in found)
    assert all(0 <= r.shard < 24 and r.grown_shard in (r.shard, 24) for r in found)
    for shard in {r.shard for r in found}:
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


@needs_tokenizers
def test_token_ids(spark, tables):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for key, text, *_ in DOCS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((key, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids, skip_special_tokens=False))))
    _same(queries.document_token_ids(spark, tables), expected)


def test_nearest_embeddings(spark, tmp_path):
    odd = [(900, [1.0, None]), (901, [math.inf, 0.0]), (902, [math.nan, 0.0]), (903, None), (3, [0.5, -0.01]), (904, [-3e16, 0.0])]
    rows = [(i, [math.sin(i), math.cos(3 * i)]) for i in range(45)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    expected = []
    for at, (own, query) in enumerate(kept):
        if own % 20 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for n, (i, v) in enumerate(kept) if n != at)[:20]
            expected += [(own, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    _same(queries.nearest_embeddings(spark, str(tmp_path)), expected)


@needs_tokenizers
def test_pipeline(spark, tables):
    """Texts without a language, copies and contaminated documents go; clean documents stay."""
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {r.doc_id: library.decode(r.ids, skip_special_tokens=False) for r in corpus_pipeline.run(spark, tables).collect()}
    assert not found.keys() & {40, 41, 42, 43, 44}
    # Each of the short English texts has 8 of its 10 shingles in common with text 48.
    assert 0 in found and not found.keys() & {*range(2, 40, 2), 48, 49}
    assert {*range(1, 40, 2), 45, 46, 47, 50} <= found.keys()
    assert "Item7" not in found[45] and found[45].startswith(ENGLISH * 60)
    assert found[46] == "mail <email> from <ip>" and found[50] == TEXTS[50]
