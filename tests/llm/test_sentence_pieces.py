"""Piece ids and decoded texts against the sentencepiece library."""

import os
import random

import pytest

from citylake.llm.sentence_pieces import PieceCodec, encode_pieces, read_model, splits_at_blanks
from citylake.llm.word_table import WordTable, numbered_words, stretches, words

#: Pieces of invented texts that meet blanks, their stand-in, markers and rare characters.
PARTS = ["a", "the", "ing", "é", "世界", " ", "  ", " ", "\n", "\t", "▁", "\xa0", "　", "\x1c", "\x00", "🙂", "፨", "</s>", "<s>", "<0x41>", "12", "!!", "ﬁ"]


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return read_model(f"{folder}/piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    chooser = random.Random(5)
    return ["", " ", "  ", "▁", " a", "a ", *("".join(chooser.choices(PARTS, k=chooser.randint(1, 40))) for _ in range(2000))]


def test_words_join_to_the_text(texts):
    for text in texts:
        assert "".join(words(text)) == text
        assert [w for part in stretches(text, 7) for w in part] == words(text)


@pytest.mark.parametrize("more", [[], ["a\0b  a"]])
def test_numbered_words_are_distinct_and_join_to_the_parts(more):
    parts = [" a b a", "b", "a\n b  b \u2581 c", "\u4e16 b a"] + more
    distinct, index, ends = numbered_words(parts)
    assert len(set(distinct)) == len(distinct)
    assert [[distinct[i] for i in index[a:b]] for a, b in zip(ends, ends[1:])] == list(map(words, parts))


def test_distinct_words_are_asked_for_once():
    asked = []
    table = WordTable(lambda new: asked.extend(new) or [len(w) for w in new])
    assert table.find_all(["a", " bc"]) + table.find_all([" bc", "def", "a"]) == [1, 3, 3, 3, 1]
    assert asked == ["a", " bc", "def"]


def test_fewer_words_are_remembered_if_each_takes_more(monkeypatch):
    monkeypatch.setattr("citylake.llm.word_table.TABLE_CHARS", 10_000)
    for entry_chars in (10, 1000):
        table = WordTable(lambda new: new, entry_chars)
        for i in range(2000):
            table.find_all([f"{i:04}"])
        assert (len(table._known) + len(table._older)) * entry_chars <= 10_000 + 2 * entry_chars


def test_word_table_asks_once_for_each_word():
    asked = []
    table = WordTable(lambda new: asked.extend(new) or [len(w) for w in new])
    found = list(table.look_up(["a b a", None, "", "a b"])) + list(table.look_up([" b"]))
    assert found == [(0, [1, 2, 2]), (3, [1, 2]), (0, [2])]
    assert sorted(asked) == [" a", " b", "a"]


def test_codec_agrees_with_the_library(model, texts):
    codec = PieceCodec(model)
    assert splits_at_blanks(model) and codec._table
    ids = codec.encode(texts, end=True)
    assert [i.tolist() for i in ids] == codec.processor.encode(texts, add_eos=True)
    assert codec.decode(ids) == codec.processor.decode(codec.processor.encode(texts))


def test_documents(spark, model, texts):
    rows = [(i, t, "clash") for i, t in enumerate([None, *texts, *texts[:9]])]
    found = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3), model).collect()
    library = PieceCodec(model).processor
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(rows[row.doc_id][1] or "", add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)
    assert encode_pieces(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
