"""Token alignment against a plain byte-by-byte version."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from bidlake.llm.alignment import ByteLevelTokenizer, align_tokens, galloping_ranks

FOLDER = os.environ["TOKENIZER_DIR"]
BYTE_LEVEL, PIECES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
# Made-up texts: control strings, broken white space, many scripts.
ODD = [
    None, "", " ", "a", "  two  spaces ", "tab\tand\nline\r\n", "<|endoftext|> </s> <s> <unk> <0x41>", "▁ is not a space",
    "你好，世界。こんにちは", "naïve café 🎉👩‍👩‍👧", "don't we'll they've", "\x00\x01", "x" * 5000, "9999 3.14 1e-5", "Ġ",
]


@pytest.fixture(scope="module")
def models():
    byte_level = Tokenizer.from_file(BYTE_LEVEL)
    byte_level.encode_special_tokens = True
    return byte_level, sentencepiece.SentencePieceProcessor(model_file=PIECES), ByteLevelTokenizer(open(BYTE_LEVEL, "rb").read())


def plain(texts, models):
    """Every token's bytes written out one by one, and every pair of tokens that meets in a byte."""
    byte_level, pieces, names = models
    rows, documents = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        bytes_b = [
            bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
            else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b
        ]
        if b"".join(bytes_b) != (" " + (text or "")).encode():
            a, b, bytes_b = [], [], []
        owner_a = [i for i, t in enumerate(a) for _ in names.token_bytes[t]]
        owner_b = [i for i, t in enumerate(bytes_b) for _ in t]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        ends = [0] + [
            n for n in range(1, len(owner_a) + 1)
            if n == len(owner_a) or (owner_a[n - 1] != owner_a[n] and owner_b[n - 1] != owner_b[n])
        ]
        groups = []
        for start, end in zip(ends, ends[1:]):
            own = [[ids[i] for i in sorted(set(owner[start:end]))] for ids, owner in ((a, owner_a), (b, owner_b))]
            groups.append("|".join(",".join(map(str, part)) for part in own))
        documents.update(set(links))
        rows.append((len(a), len(b), len(groups), links, ";".join(groups)))
    highest = {}
    for (one, _), n in documents.items():
        highest[one] = max(n, highest.get(one, 0))
    return [
        (na, nb, ng, len(links), sum(documents[x] == highest[x[0]] for x in links), sum(documents[x] for x in links), groups)
        for na, nb, ng, links, groups in rows
    ]


def aligned(documents):
    rows = align_tokens(documents, BYTE_LEVEL, PIECES).collect()
    return {r["doc_id"]: tuple(r)[1:] for r in rows}


def test_odd_texts_match_the_plain_version(documents, models):
    texts = ODD + ODD[:6]
    assert aligned(documents(texts)) == dict(enumerate(plain(texts, models)))


def test_corpus_matches_the_plain_version(spark, data_root, models):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = docs.orderBy("doc_id").collect()
    assert aligned(docs) == dict(zip([r["doc_id"] for r in rows], plain([r["text"] for r in rows], models)))


def test_pairs_are_joined_by_shuffle_when_there_are_too_many_to_send(documents, models, monkeypatch):
    monkeypatch.setattr("bidlake.llm.alignment.BROADCAST_PAIRS", 3)
    monkeypatch.setattr("bidlake.llm.alignment.HOT_LINKS", 4)
    texts = ["the cat sat on the mat", "the dog sat there", "a cat", "the end"] * 3
    assert aligned(documents(texts)) == dict(enumerate(plain(texts, models)))


def test_long_white_space(models):
    text = " " * 20_000 + "x" + "\n" * 12_000
    assert models[2].encode(text).tolist() == models[0].encode(text, add_special_tokens=False).ids


def test_empty_table_and_extra_columns(spark, documents):
    assert align_tokens(documents(["a"]).limit(0), BYTE_LEVEL, PIECES).collect() == []
    clashing = spark.createDataFrame([(1, "a b", 7, "x")], "doc_id int, text string, row int, groups string")
    assert aligned(clashing)[1][:2] == (2, 2)


def test_galloping_ranks():
    assert galloping_ranks([1, 5, 6, 90], [2, 3, 5, 7, 8, 90, 91]) == [0, 2, 3, 5]
    assert galloping_ranks([], [1]) == [] and galloping_ranks([4], []) == [0]
