"""Token ids against the tokenizers library, and round trips through files."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from citylake.llm.bpe import BytePairCodec, encode_documents
from citylake.llm.token_files import TokenTable, decode_block, encode_block, read_token_files, splits_at_words, summarize_token_files, write_token_files

#: Pieces that meet the split pattern's special cases; the markers are made up input.
PIECES = ["a", "b", "the", "ing", "é", "ß", "世界", " ", "  ", "\n", "\t", "'s", "'", "!!", "12", "<|endoftext|>", "<|end", "　", "\xa0", "🙂", "\x1c"]


@pytest.fixture(scope="module")
def definition():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    chooser = random.Random(3)
    short = ["".join(chooser.choices(PIECES, k=chooser.randint(0, 50))) for _ in range(800)]
    unsplit = [["a"], ["the", "ing", "er"], ["é", "o"], ["!", "?"], ["1", "22"], ["世", "界"], ["x", "1", "!"]]
    return short + ["x " + "".join(chooser.choices(letters, k=9_000)) + " y" for letters in unsplit]


def test_codec_agrees_with_the_tokenizers_library(definition, texts):
    codec, reference = BytePairCodec(definition), Tokenizer.from_str(definition)
    for text in texts:
        ids = reference.encode(text, add_special_tokens=False).ids
        assert codec.encode(text) == ids
        assert codec.decode(ids).decode() == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("space", [" ", "\n", " \n\t", "\u3000", "\x1c "])
def test_long_white_space(definition, space):
    codec, reference = BytePairCodec(definition), Tokenizer.from_str(definition)
    text = "a" + space * 9_000 + "b" + space * 400 + "c"
    assert codec.encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_two_million_blanks(definition):
    codec, text = BytePairCodec(definition), "a" + " " * 2_000_000 + "b"
    assert codec.decode(codec.encode(text)).decode() == text


def test_words_give_the_ids_of_whole_texts(definition, texts):
    table, reference = TokenTable(definition), Tokenizer.from_str(definition)
    assert splits_at_words(definition)
    whole = [reference.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(ids, np.uint32).tolist() for ids in table.encode(texts)] == whole


def test_words_with_different_ends_are_encoded_once(definition):
    table, asked = TokenTable(definition), []
    encoded = table._encoded
    table._encoded = lambda texts: asked.extend(texts) or encoded(texts)
    text = "one house, two house. the house! a house\nhouse"
    ids = np.frombuffer(table.encode([text])[0], np.uint32).tolist()
    assert ids == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert "".join(asked).count(" house") == 1


def test_pieces_never_make_up_a_special_token(definition):
    table, reference = TokenTable(definition), Tokenizer.from_str(definition)
    texts = ["a <|endoftext|> b", "a <|endoftext b", "x |> y", "a\0b c, d", "it's 'street' 12ab!"]  # made up for the test
    for group in (texts, texts[:3], texts[4:]):
        whole = [reference.encode(t, add_special_tokens=False).ids for t in group]
        assert [np.frombuffer(ids, np.uint32).tolist() for ids in table.encode(group)] == whole


def test_blocks_round_trip():
    random_ids = np.random.default_rng(1)
    for ids in ([], [7], [5] * 9, random_ids.integers(0, 70_000, 200_001), [0, 2**32 - 1]):
        ids = np.array(ids, np.uint32)
        assert (decode_block(*encode_block(ids), len(ids)) == ids).all()


def test_files_hold_every_document_in_order(spark, definition, texts, scratch_dir):
    documents = [(len(texts) - i, t, "clash") for i, t in enumerate([None, *texts])]
    frame = spark.createDataFrame(documents, "doc_id long, text string, ids string").repartition(5)
    path = f"{scratch_dir}/tokens"
    write_token_files(frame, definition, path, block_ids=2000)
    codec, start = BytePairCodec(definition), 0
    read = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    summary = {r.doc_id: r for r in summarize_token_files(spark, path).collect()}
    assert len(read) == len(summary) == len(documents)
    for key, text, _ in sorted(documents):
        ids = np.array([*codec.encode(text or ""), 0], "<u4").tobytes()
        assert (read[key].start, bytes(read[key].ids)) == (start, ids)
        assert (summary[key].start, summary[key].ids_crc32) == (start, zlib.crc32(ids))
        start += len(ids) // 4


def test_encoded_documents_round_trip(spark, definition, texts):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([None, *texts])], "doc_id long, text string")
    rows = encode_documents(frame, definition).collect()
    assert len(rows) == len(texts) + 1 and all(r.round_trip for r in rows)
    assert {r.decoded for r in rows if r.doc_id == 0} == {""}
