"""Aligned tokens against a comparison byte by byte. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest

from landfall.llm import token_alignment
from landfall.llm.token_alignment import Matrix

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _dense(matrix):
    rows = np.zeros((len(matrix.starts) - 1, matrix.width), int)
    for at in range(len(rows)):
        rows[at, matrix.columns[matrix.starts[at]:matrix.starts[at + 1]]] = 1
    return rows


def test_products_equal_dense_ones():
    rng = np.random.default_rng(2)
    for _ in range(20):
        parts = [rng.random((rng.integers(1, 9), 12)) < 0.3 for _ in range(2)]
        a, b = (Matrix(np.concatenate([[0], np.cumsum(p.sum(1))]), np.nonzero(p)[1], 12) for p in parts)
        assert (_dense(b.transposed()) == _dense(b).T).all()
        rows, columns = token_alignment.product(a, b.transposed(), 0, len(parts[0]))
        expected = np.nonzero(_dense(a) @ _dense(b).T)
        assert rows.tolist() == expected[0].tolist() and columns.tolist() == expected[1].tolist()


def _by_hand(texts, folder):
    """Tokens, groups and links of each text, from the public libraries and single bytes."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    from landfall.llm.bpe import byte_letters
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model, letters, found = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model")), byte_letters(), []
    for text in texts:
        a, b = [], []
        if text:
            a = [(i, bytes(letters[c] for c in a_model.id_to_token(i)))
                 for i in a_model.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode())
                 for i, p in ((i, b_model.id_to_piece(i)) for i in b_model.encode(text))]
            if any(b"".join(t for _, t in side) != b" " + text.encode() for side in (a, b)):
                a, b = [], []
        owners = [[n for n, (_, t) in enumerate(side) for _ in t] for side in (a, b)]
        links = [(a[x][0], b[y][0]) for x, y in sorted(set(zip(*owners)))]
        ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
        groups, start = [], 0
        for end in sorted(ends[0] & ends[1]):
            groups.append("|".join(",".join(str(side[n][0]) for n in dict.fromkeys(owner[start:end]))
                                   for side, owner in zip((a, b), owners)))
            start = end
        found.append((len(a), len(b), links, groups))
    return found


@needs_tokenizers
@pytest.mark.parametrize("block", [7, 1 << 20])
def test_alignment_equals_single_bytes(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "ROW_BYTES", block)
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 100 * block)
    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(3)
    texts = [None, "", "a", " ", "the cat", "the cat", "<|endoftext|> ▁x </s>", "naïve ☃ 漢字🙂 understanding\n\n\tIt's 12345",
             "ab" * 2000, *["".join(rng.choice("  aeinrstThg.\n0é漢") for _ in range(rng.randrange(1, 200))) for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id long, text string, n_a string").repartition(3)
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    got = token_alignment.align_tokens(docs, *files, keep=["id", "n_a"])
    assert got.columns == ["id", "n_a", "n_b", "n_groups", "n_links", "n_shared", "groups", "n_best", "count_sum"]
    expected = _by_hand(texts, folder)
    counts = Counter(pair for _, _, links, _ in expected for pair in set(links))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    rows = got.orderBy("id").collect()
    assert len(rows) == len(texts) and expected[6][0] == 0  # B turns its sign for a space into one
    for row, (n_a, n_b, links, groups) in zip(rows, expected):
        shared = sum(len(x.split(",")) * len(y.split(",")) for x, y in (g.split("|") for g in groups))
        assert tuple(row)[1:] == (n_a, n_b, len(groups), len(links), shared, ";".join(groups),
                                  sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0
