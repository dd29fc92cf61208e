"""Aligned tokens against groups found byte by byte over whole texts."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citylake.llm.bpe import byte_letters
from citylake.llm.sentence_pieces import read_model
from citylake.llm.tokenizer_alignment import Aligner, align_documents, byte_ends, link_support, linked

#: Pieces of invented texts that meet blanks, markers and characters of several bytes.
PARTS = ["a", "the", "ing", "é", "世界", " ", "  ", " ", "\n", "\t", "\xa0", "　", "\x1c", "🙂", "🙃", "፨", "</s>", "<|endoftext|>", "1234", "!!", "ﬁ", "é"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read(), read_model(f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    chooser = random.Random(6)
    odd = [None, "", " ", "  ", "a ", " a", "\n", "one ▁ two", "x▁"]
    return odd + ["".join(chooser.choices(PARTS, k=chooser.randint(1, 40))) for _ in range(600)]


def whole_text(definition, model):
    """A function that aligns a text without cutting it into words."""
    left, right, letters = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model), byte_letters()
    left.encode_special_tokens = True

    def align(text):
        if not text:
            return []
        a = [(i, bytes(letters[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
        pieces = [(i, right.id_to_piece(i)) for i in right.encode(text)]
        b = [(i, bytes([int(p[3:5], 16)]) if right.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
            return []
        found, x, y, at, bt = [], [], [], 0, 0
        while a or b:
            if at <= bt:
                i, part = a.pop(0)
                x.append(i)
                at += len(part)
            else:
                i, part = b.pop(0)
                y.append(i)
                bt += len(part)
            if at == bt:
                found.append((x, y))
                x, y = [], []
        return found

    return align


def test_shared_characters_end_by_their_bytes():
    for spans, sizes, ends in (
        ([(0, 2), (2, 6), (2, 6), (6, 7)], [2, 3, 1, 1], [2, 5, 6, 7]),
        ([(0, 1), (1, 1), (1, 1), (1, 4)], [1, 1, 1, 1], [1, 2, 3, 4]),
        ([(0, 3), (0, 3), (3, 4)], [1, 2, 1], [1, 3, 4]),
    ):
        assert byte_ends(*np.array(spans).T, np.array(sizes)).tolist() == ends


def test_large_groups_link_every_two_tokens():
    random_ids = np.random.default_rng(2)
    a, b = random_ids.integers(0, 9, 120), random_ids.integers(0, 9, 90)
    a_cut, b_cut = np.array([0, 2, 60, 61, 120]), np.array([0, 3, 40, 41, 90])
    rows, size = linked(a, a_cut, b, b_cut)
    for g, found in enumerate(np.split(rows, np.cumsum(size)[:-1])):
        expected = Counter((i, j) for i in a[a_cut[g] : a_cut[g + 1]].tolist() for j in b[b_cut[g] : b_cut[g + 1]].tolist())
        total = Counter()
        for code, n in found.tolist():
            total[code >> 32, code & 0xFFFFFFFF] += n
        assert total == expected


def test_groups_equal_those_of_whole_texts(vocabularies, texts):
    align = whole_text(*vocabularies)
    for text, (n_a, n_b, n_groups, shown, links) in zip(texts, Aligner(*vocabularies).align(texts)):
        expected = align(text)
        assert shown == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in expected)
        assert (n_a, n_b, n_groups) == (sum(len(x) for x, _ in expected), sum(len(y) for _, y in expected), len(expected))
        pairs = Counter((i, j) for x, y in expected for i in x for j in y)
        assert {(i, j): n for i, j, n in links.tolist()} == pairs


@pytest.mark.parametrize("common_links", [1, 50, 1 << 18])
def test_support_counts_documents_of_each_link(spark, vocabularies, texts, common_links):
    align = whole_text(*vocabularies)
    rows = [(i % 500, t, 1) for i, t in enumerate(texts)]
    found = [[(i, j) for x, y in align(t) for i in x for j in y] for t in texts]
    documents = Counter(pair for pairs in found for pair in set(pairs))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    expected = [(key, len(p), sum(documents[x] == most[x[0]] for x in p), sum(documents[x] for x in p)) for (key, _, _), p in zip(rows, found)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, links int").repartition(3)
    result = link_support(align_documents(frame, *vocabularies), common_links).select("doc_id", "n_links", "n_best", "count_sum")
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_empty_table(spark, vocabularies):
    assert link_support(align_documents(spark.createDataFrame([], "doc_id long, text string"), *vocabularies)).count() == 0
