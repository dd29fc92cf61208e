"""SentencePiece encoding and decoding of whole texts by a table of words.

If no piece of a model holds a blank after another character, no piece crosses
the start of a word. Each distinct word, marked by its blank, is then segmented
once, and the ids of a text are those of its words in their order. Models with
other rules segment whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from citylake.llm.word_table import BLANK, WordTable

BATCH_TEXTS = 256
_loaded: dict[int, "PieceCodec"] = {}


def read_model(path: str) -> bytes:
    """A model file, read on the driver."""
    with open(path, "rb") as file:
        return file.read()


def splits_at_blanks(model: bytes) -> bool:
    """Whether words with their leading blank are segmented alike alone and in a
    text: byte-pair merges, texts taken as they are, and no piece with a blank
    after another character."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, trainer = spec.normalizer_spec, spec.trainer_spec
    plain = not rules.precompiled_charsmap and not rules.remove_extra_whitespaces and rules.add_dummy_prefix and rules.escape_whitespaces
    kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
    return (
        plain
        and trainer.model_type == trainer.BPE
        and not trainer.treat_whitespace_as_suffix
        and not any(p.type == kinds.USER_DEFINED or BLANK in p.piece.lstrip(BLANK) for p in spec.pieces)
    )


class PieceCodec:
    """Encodes and decodes as the model does, without sampling."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        self._blank = self.processor.piece_to_id(BLANK)
        self._table = WordTable(self._segment) if splits_at_blanks(model) else None

    def _segment(self, words: list[str]) -> list[bytes]:
        """The ids of each word, which starts with a blank. The model puts one
        before every text that isn't empty, so it is given the rest."""
        found = self.processor.encode([word[1:] for word in words], num_threads=1)
        return [np.array(ids if len(word) > 1 else [self._blank], np.int32).tobytes() for word, ids in zip(words, found)]

    def encode(self, texts: list[str | None], end: bool = False) -> list[np.ndarray]:
        """Ids of every text; ``end`` adds the model's end id to each."""
        last = np.array([self.processor.eos_id()] if end else [], np.int32).tobytes()
        if not self._table:
            return [np.array(ids, np.int32) for ids in self.processor.encode([t or "" for t in texts], add_eos=end, num_threads=1)]
        parts: list[list[bytes]] = [[] for _ in texts]
        for number, found in self._table.look_up([" " + t if t else None for t in texts]):
            parts[number].append(b"".join(found))
        return [np.frombuffer(b"".join([*part, last]), np.int32) for part in parts]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of every sequence of ids; control ids have none."""
        return self.processor.decode([i.tolist() for i in ids], num_threads=1) if ids else []


def load_codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each Python process."""
    key = hash(model)
    if key not in _loaded:
        _loaded[key] = PieceCodec(model)
    return _loaded[key]


def encode_pieces(documents: DataFrame, model: bytes, end: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) for every document: its piece ids, closed by the end
    id unless ``end`` is false, and the text decoded from them.

    Whole texts are encoded; a null text counts as empty. U+2581 decodes to a
    blank, for which models use it. Copies get equal ids. An empty table gives an
    empty result. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(lo, BATCH_TEXTS)
                ids = codec.encode(part.column(1).to_pylist(), end)
                ends = np.cumsum([0, *map(len, ids)])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.record_batch([part.column(0), lists, pa.array(codec.decode(ids), pa.string())], names=[key, "ids", "decoded"])

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids array<int>, decoded string")
