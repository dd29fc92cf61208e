"""Token ids in compact binary blocks, written and read by Spark.

A block holds the ids of consecutive documents. Its ids are ranked by frequency
and stored as ranks of one to four bytes; the lengths lie apart from the data,
two bits each, four to a control byte. Reading looks the lengths of each control
byte up in a table, so that numpy decodes a block without a loop.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citylake.llm.word_table import groups, places, split_words

BLOCK_IDS = 1 << 20
END_ID = 0
BATCH_TEXTS = 4096
#: Texts of this size together are looked up at once; each word that they share counts once.
GROUP_CHARS = 16 << 20
JOINED_WORDS = 64
#: Where words are cut further. Only characters that every version of Unicode files alike.
CUTS = (r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-@\[-`{-~])", r"([!-~])([\t-\r ])")
JOINABLE = r"(?s)\A[\t-\r ].*[^\pZ\x00-\x20\x7f-\x9f]\z"
_loaded: dict[int, "TokenTable"] = {}
#: Bytes of the four values that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ids by falling frequency, control bytes, data bytes) of unsigned 32-bit ids."""
    if len(ids) and ids.max() < BLOCK_IDS:  # counted in place, without sorting all ids
        counts = np.bincount(ids)
        values = np.flatnonzero(counts).astype(np.uint32)
        counts, index = counts[values], (np.cumsum(counts > 0) - 1)[ids]
    else:
        values, index, counts = np.unique(ids, return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(values), np.uint32)
    rank[order] = np.arange(len(values))
    ranks = rank[index].astype("<u4")
    extra = (ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    four = np.concatenate((extra, np.zeros(-len(extra) % 4, np.uint8))).reshape(-1, 4)
    control = four[:, 0] | four[:, 1] << 2 | four[:, 2] << 4 | four[:, 3] << 6
    return values[order].astype("<u4").tobytes(), control.astype(np.uint8).tobytes(), data.tobytes()


def decode_block(table: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    length = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    start = np.cumsum(length) - length
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    rank = padded[start].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(length > k)
        rank[longer] |= padded[start[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(table, "<u4")[rank]


def load_tokenizer(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, for whole texts of any length."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def splits_at_words(definition: str) -> bool:
    """Whether a word with its leading blank has the same tokens alone and in a
    text: byte-level splitting by the usual pattern, and no special token that
    holds or takes up white space."""
    spec = json.loads(definition)
    split = spec["pre_tokenizer"] or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not spec["normalizer"]
    return plain and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in spec["added_tokens"])


class TokenTable:
    """Ids of texts as the tokenizers library gives them, each distinct word of many
    texts being encoded once if the tokenizer allows it."""

    def __init__(self, definition: str):
        # Spark runs a task on every core, so the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = load_tokenizer(definition)
        self._by_word = splits_at_words(definition)
        # Byte-level tokens have a letter for each byte; special ones are plain text.
        added = json.loads(definition)["added_tokens"]
        special, self._special = {t["id"] for t in added}, [t["content"] for t in added]
        tokens = enumerate(map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())))
        self._sizes = np.array([len((t or "").encode()) if i in special else len(t or "") for i, t in tokens], np.int64)

    def _encoded(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _cut(self, words: pa.StringArray) -> pa.ListArray:
        """The pieces of each word that the tokenizer never joins: the split pattern
        ends one between a letter and a sign and where white space begins."""
        if pc.any(pc.match_substring(words, "\0")).as_py():
            return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1), pa.int32()), words)
        cut = words
        for pattern in CUTS:
            cut = pc.replace_substring_regex(cut, pattern, "\\1\0\\2")
        for content in self._special:
            cut = pc.if_else(pc.match_substring(words, content), words, cut)
        return pc.split_pattern(cut, "\0")

    def _encoded_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all words, number of ids before each word and in all). Of the words'
        distinct pieces, those that begin with white space and don't end in it have the
        same ids one after the other: many are encoded as one text, whose ids are then
        cut by the bytes they stand for."""
        cut = self._cut(words)
        found = cut.flatten().dictionary_encode()
        inner = pc.match_substring_regex(found.dictionary, JOINABLE)
        joined, others = found.dictionary.filter(inner), found.dictionary.filter(pc.invert(inner))
        ends = np.cumsum(pc.binary_length(joined).to_numpy())
        bounds = np.arange(0, len(joined) + JOINED_WORDS, JOINED_WORDS).clip(max=len(joined))
        chunks = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), joined), "")
        encoded = self._encoded(chunks.to_pylist() + others.to_pylist())
        ids, alone = np.concatenate(encoded), np.array([len(e) for e in encoded[len(chunks) :]], np.int64)
        sizes, inner = np.empty(len(found.dictionary), np.int64), inner.to_numpy(zero_copy_only=False)
        sizes[inner] = np.diff(np.searchsorted(np.cumsum(self._sizes[ids]), ends, "right"), prepend=0)
        sizes[~inner] = alone
        starts = np.empty_like(sizes)
        starts[inner] = np.cumsum(sizes[inner]) - sizes[inner]
        starts[~inner] = len(ids) - alone.sum() + np.cumsum(alone) - alone
        place, before = places(found.indices.to_numpy(), starts, sizes)
        return ids[place], before[cut.offsets.to_numpy()]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as unsigned 32-bit integers."""
        if not self._by_word:
            return [self._encoded([t or ""])[0].tobytes() for t in texts]
        parts: list[list[bytes]] = [[] for _ in texts]
        for group in groups(texts, GROUP_CHARS):
            distinct, index, offsets = split_words([part for _, part in group])
            ids, before = self._encoded_words(distinct)
            place, ends = places(index, before[:-1], np.diff(before))
            ids, cuts = ids[place], ends[offsets].tolist()
            for (number, _), start, end in zip(group, cuts, cuts[1:]):
                parts[number].append(ids[start:end].tobytes())
        return [b"".join(p) for p in parts]


def load_table(definition: str) -> TokenTable:
    """The table of a definition, built once in each Python process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = TokenTable(definition)
    return _loaded[key]


def write_token_files(documents: DataFrame, definition: str, path: str, key: str = "doc_id", text: str = "text", block_ids: int = BLOCK_IDS) -> None:
    """Encode whole texts and write their ids under ``path`` in ascending key
    order, each document closed by id 0.

    Rows are dealt out by key range before they are encoded, so texts are encoded
    once and a lost task only repeats its own range. A null text gives the end id
    alone. A block closes at the first document that fills it, so it is bounded
    by ``block_ids`` and one document. Rows that repeat a key are all written,
    next to each other. An empty table gives files without blocks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = load_table(shared.value), TaskContext.get().partitionId()
        keys: list = []
        sizes: list[int] = []
        ids = array("I")
        number = 0
        for batch in (b.slice(lo, BATCH_TEXTS) for b in batches for lo in range(0, b.num_rows, BATCH_TEXTS)):
            for k, own in zip(batch.column(0), table.encode(batch.column(1).to_pylist())):
                ids.frombytes(own)
                ids.append(END_ID)
                keys.append(k)
                sizes.append(len(own) // ids.itemsize + 1)
                if len(ids) >= block_ids:
                    yield block(part, number, keys, sizes, ids)
                    keys, sizes, ids, number = [], [], array("I"), number + 1
        if keys:
            yield block(part, number, keys, sizes, ids)

    def block(part: int, number: int, keys: list, sizes: list[int], ids) -> pa.RecordBatch:
        table, control, data = encode_block(np.frombuffer(ids, np.uint32))
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "n_ids": pa.array([len(ids)], pa.int64()),
            "keys": pa.array([[k.as_py() for k in keys]], pa.list_(keys[0].type)), "sizes": pa.array([sizes], pa.list_(pa.int64())),
            "id_table": pa.array([table], pa.binary()), "control": pa.array([control], pa.binary()), "data": pa.array([data], pa.binary()),
        })

    rows = documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    schema = f"part int, block int, n_ids bigint, keys array<{kind}>, sizes array<bigint>, id_table binary, control binary, data binary"
    rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, ids) of every written document: the number of ids before it
    in all files, and its own ids as unsigned 32-bit integers."""
    return _read(spark, path, key, "ids binary", lambda ids: pa.array([i.tobytes() for i in ids], pa.binary()))


def summarize_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """(key, start, n_tokens, ids_crc32) of every written document, from the files."""
    return _read(spark, path, key, "ids_crc32 bigint", lambda ids: pa.array([zlib.crc32(i) for i in ids], pa.int64()))


def _read(spark: SparkSession, path: str, key: str, column: str, value) -> DataFrame:
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = decode_block(b["id_table"], b["control"], b["data"], b["n_ids"])
                ends = np.cumsum(b["sizes"])
                starts = ends - b["sizes"]
                n = len(ends)
                yield pa.record_batch(
                    [pa.array(np.full(n, b["part"]), pa.int32()), pa.array(np.full(n, b["block"]), pa.int32()), pa.array(b["keys"], batch.schema.field("keys").type.value_type), pa.array(starts), pa.array(ends - starts), value([ids[s:e] for s, e in zip(starts, ends)])],
                    names=["part", "block", "key", "inside", "n_tokens", column.split()[0]],
                )

    documents = files.mapInArrow(run, f"part int, block int, key {kind}, inside bigint, n_tokens bigint, {column}")
    sizes = files.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before_part = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    in_part = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    offsets = sizes.withColumn("block_start", in_part).join(before_part, "part").select("part", "block", (F.col("part_start") + F.col("block_start")).alias("offset"))
    return documents.join(offsets, ["part", "block"]).select(F.col("key").alias(key), (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", column.split()[0])
