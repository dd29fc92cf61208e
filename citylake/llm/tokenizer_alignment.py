"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizers say which part of a text each token covers: one in characters,
the other in bytes. Where these spans follow each other they are exact and serve
as they are. Tokens that share a character (parts of a multi-byte one, or its
bytes one by one) claim it all or nothing; their ends come from the bytes that
each stands for. Ends that both tokenizers have in common cut the tokens into
groups, and every two tokens of a group are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citylake.llm.bpe import byte_letters
from citylake.llm.sentence_pieces import splits_at_blanks
from citylake.llm.tables import stored
from citylake.llm.word_table import BLANK, WordTable

BATCH_TEXTS = 256
#: The links broadcast are those found in at least this part of all documents'
#: links, so there are never more than this number of them.
COMMON_LINKS = 1 << 18
SMALL_GROUP = 256
JOINED_WORDS = 512
#: What the table keeps of a word: its counts, groups as text and links.
ENTRY_CHARS = 160
#: What follows an id: another of its side, the other side, a group, a word.
MARKS = [",", "|", ";", "\n"]
LINKS = "array<struct<a:int,b:int,times:bigint>>"
_loaded: dict[int, "Aligner"] = {}


def byte_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes. ``starts`` and ``ends`` are the tokenizer's
    own spans, taken as they are where a span is not empty and the next begins
    behind it. Other tokens share a character; they are counted on from the last
    such end by the ``sizes`` in bytes of what they stand for."""
    exact = (ends > starts) & (np.append(starts[1:], ends[-1:]) >= ends)
    last = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    before = np.concatenate(([0], np.cumsum(sizes)))
    return np.where(last < 0, 0, ends[last]) + before[1:] - before[last + 1]


def linked(a: np.ndarray, a_cut: np.ndarray, b: np.ndarray, b_cut: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (code of two linked ids, how often), and how many rows each group has.
    Groups lie between consecutive cuts. Small ones give a row for every two
    tokens, large ones a row for every two different ids."""
    n_a, n_b = np.diff(a_cut), np.diff(b_cut)
    size = np.where(n_a * n_b <= SMALL_GROUP, n_a * n_b, 0)
    group = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(group)) - np.repeat(np.cumsum(size) - size, size)
    codes = a[a_cut[group] + place // n_b[group]] << 32 | b[b_cut[group] + place % n_b[group]]
    rows = np.stack((codes, np.ones_like(codes)), axis=1)
    for g in np.flatnonzero(n_a * n_b > SMALL_GROUP):
        x, n = np.unique(a[a_cut[g] : a_cut[g + 1]], return_counts=True)
        y, m = np.unique(b[b_cut[g] : b_cut[g + 1]], return_counts=True)
        own = np.stack(((x[:, None] << 32 | y).ravel(), np.outer(n, m).ravel()), axis=1)
        rows = np.insert(rows, size[:g].sum(), own, axis=0)
        size[g] = len(own)
    return rows, size


class Aligner:
    """Aligns the byte-level tokenizer of ``definition`` with the piece ``model``.

    Each distinct word is tokenised and aligned once: a blank after a character
    that is no white space begins a token of both tokenizers.
    """

    def __init__(self, definition: str, model: bytes):
        if not splits_at_blanks(model):
            raise ValueError("the model's pieces don't end where words do")
        self._a = Tokenizer.from_str(definition)
        self._a.no_truncation()
        self._a.no_padding()
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=model)
        letters = byte_letters()
        n_a, n_b = self._a.get_vocab_size(), self._b.get_piece_size()
        pieces = [self._b.id_to_piece(i) for i in range(n_b)]
        self._a_bytes = [bytes(letters[c] for c in self._a.id_to_token(i) if c in letters) for i in range(n_a)]
        self._b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(pieces)]
        self._a_sizes, self._b_sizes = (np.fromiter(map(len, x), np.int64) for x in (self._a_bytes, self._b_bytes))
        self._shown = np.array([[f"{i}{mark}" for i in range(max(n_a, n_b))] for mark in MARKS], object)
        self._table = WordTable(self._align_words, ENTRY_CHARS)

    def _align_words(self, words: list[str]) -> list[tuple | None]:
        """(tokens of each side, groups, their text, links) of each word, which
        starts with a blank; None if a side's bytes aren't the word's.

        Words that end in neither white space nor a blank's stand-in are the same
        alone as one after the other, so many are tokenised as one text."""
        joined = [w for w in words if BLANK not in w and not w[-1].isspace()]
        found: dict[str, tuple] = {}
        for lo in range(0, len(joined), JOINED_WORDS):
            part = joined[lo : lo + JOINED_WORDS]
            found.update(zip(part, self._align(part) or []))
        return [found[w] if w in found else (self._align([w]) or [None])[0] for w in words]

    def _align(self, words: list[str]) -> list[tuple] | None:
        text = "".join(words)
        data = text.encode()
        left = self._a.encode(text, add_special_tokens=False)
        a_ids = left.ids
        a, spans = np.array(a_ids, np.int64), np.fromiter(chain.from_iterable(left.offsets), np.int64, 2 * len(a_ids)).reshape(-1, 2)
        pieces = self._b.encode(text[1:], return_type="proto").pieces
        b_ids = [p.id for p in pieces] or [self._b.piece_to_id(BLANK)]
        # Each piece's span begins where the one before it ends.
        b, ends = np.array(b_ids, np.int64), np.array([p.end for p in pieces] or [0], np.int64) + 1
        starts = np.append(0, ends[:-1])
        if b"".join(map(self._a_bytes.__getitem__, a_ids)) != data or b"".join(map(self._b_bytes.__getitem__, b_ids)) != data:
            return None
        if len(data) != len(text):
            first = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
            spans = np.append(first, len(data))[spans]
        a_ends, b_ends = byte_ends(spans[:, 0], spans[:, 1], self._a_sizes[a]), byte_ends(starts, ends, self._b_sizes[b])
        a_last, b_last = np.isin(a_ends, b_ends), np.isin(b_ends, a_ends)
        a_cut, b_cut = (np.concatenate(([0], np.flatnonzero(last) + 1)) for last in (a_last, b_last))
        # Words end with a group: the number of groups up to each word's end.
        word_cut = np.searchsorted(a_ends[a_last], np.cumsum([len(w.encode()) for w in words]), "right")
        links, size = linked(a, a_cut, b, b_cut)
        link_cut = np.concatenate(([0], np.cumsum(size)))[word_cut].tolist()
        shown = self._listed(a, a_last, a_cut, b, b_last, b_cut, word_cut)
        counts = [np.diff(c, prepend=0).tolist() for c in (a_cut[word_cut], b_cut[word_cut], word_cut)]
        packed = links.tobytes()
        return list(zip(*counts, shown, [packed[16 * s : 16 * e] for s, e in zip([0, *link_cut], link_cut)]))

    def _listed(self, a: np.ndarray, a_last: np.ndarray, a_cut: np.ndarray, b: np.ndarray, b_last: np.ndarray, b_cut: np.ndarray, word_cut: np.ndarray) -> list[str]:
        """The groups of each word as text: ids with the mark that follows them."""
        a_group, b_group = (np.cumsum(last) - last for last in (a_last, b_last))
        mark = b_last.astype(np.int64) * MARKS.index(";")
        mark[b_cut[word_cut] - 1] = MARKS.index("\n")
        out = np.empty(len(a) + len(b), object)
        out[np.arange(len(a)) + b_cut[a_group]] = self._shown[a_last * MARKS.index("|"), a]
        out[np.arange(len(b)) + a_cut[b_group + 1]] = self._shown[mark, b]
        return "".join(out.tolist()).split("\n")[:-1]

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """(tokens of each side, groups, their text, links as rows of two ids and
        how often) of each text, to which a leading blank is added."""
        parts: list[list[tuple]] = [[] for _ in texts]
        broken = set()
        for number, found in self._table.look_up([" " + t if t else None for t in texts]):
            if number in broken or None in found:
                broken.add(number)
                parts[number] = []
                continue
            a, b, n, shown, links = zip(*found)
            parts[number].append((sum(a), sum(b), sum(n), ";".join(shown), _added([b"".join(links)])))
        return [(*(sum(p[k] for p in part) for k in range(3)), ";".join(p[3] for p in part), _pairs([p[4] for p in part])) for part in parts]


def _added(links: list[bytes]) -> bytes:
    """Rows of (code, how often) with those of equal codes added up."""
    rows = np.frombuffer(b"".join(links), np.int64).reshape(-1, 2)
    code, place = np.unique(rows[:, 0], return_inverse=True)
    return np.stack((code, np.bincount(place, rows[:, 1], len(code)).astype(np.int64)), axis=1).tobytes()


def _pairs(links: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(_added(links) if len(links) > 1 else b"".join(links), np.int64).reshape(-1, 2)
    return np.stack((rows[:, 0] >> 32, rows[:, 0] & 0xFFFFFFFF, rows[:, 1]), axis=1)


def load_aligner(definition: str, model: bytes) -> Aligner:
    """The aligner of two vocabularies, built once in each Python process."""
    key = hash((definition, model))
    if key not in _loaded:
        _loaded[key] = Aligner(definition, model)
    return _loaded[key]


def align_documents(documents: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, groups, links) for every document.

    Texts are tokenised whole with a leading blank and without special tokens,
    whose strings are plain text. ``groups`` lists the ids of both sides, as in
    ``a1,a2|b1;a3|b2,b3``; ``links`` has each linked pair of ids once, with how
    often it occurs. A null or empty text has no tokens, and neither has one that
    a side doesn't reproduce byte by byte, as with U+2581, which pieces use for
    the blank. Copies get equal rows. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast((definition, model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(*shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(lo, BATCH_TEXTS)
                a, b, n, shown, links = zip(*aligner.align(part.column(1).to_pylist()))
                rows = np.concatenate(links)
                pairs = pa.StructArray.from_arrays([pa.array(rows[:, 0], pa.int32()), pa.array(rows[:, 1], pa.int32()), pa.array(rows[:, 2])], ["a", "b", "times"])
                ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
                counts = [pa.array(x, pa.int64()) for x in (a, b, n)]
                yield pa.record_batch([part.column(0), *counts, pa.array(shown, pa.string()), pa.ListArray.from_arrays(ends, pairs)], names=[key, "n_a", "n_b", "n_groups", "groups", "links"])

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_a bigint, n_b bigint, n_groups bigint, groups string, links {LINKS}")


def link_counts(links: DataFrame) -> DataFrame:
    """(a, b, n, best): in how many documents each pair of ids is linked, and
    whether ``a`` is linked with no other id in more. ``links`` has one row per
    document and pair. The most of each ``a`` are as many as its vocabulary."""
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("n")), "link-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(F.broadcast(most), "a").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def link_support(aligned: DataFrame, common_links: int = COMMON_LINKS) -> DataFrame:
    """``aligned`` (as by ``align_documents``, further columns kept) with three
    columns in place of ``links``: ``n_links``, how many of them are their first
    id's most frequent one in the whole table (``n_best``, ties included), and
    the sum of their document counts (``count_sum``).

    The links held by most documents are broadcast, ``common_links`` at most, so
    they never meet in one task; the others are joined by shuffle, each with no
    more than that part of all links.
    """
    rows = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = rows.select("row", F.explode("links").alias("link")).select("row", "link.*")
    counts = stored(link_counts(links), "links")
    least = F.lit((counts.agg(F.sum("n")).first()[0] or 0) // common_links)
    common = F.broadcast(counts.where(F.col("n") > least))
    met = links.join(common, ["a", "b"])
    others = links.join(common.select("a", "b"), ["a", "b"], "left_anti").join(counts.where(F.col("n") <= least), ["a", "b"])
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    found = met.groupBy("row").agg(*sums).unionByName(others.groupBy("row").agg(*sums)).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    n_links = F.aggregate("links.times", F.lit(0).cast("bigint"), lambda total, n: total + n)
    return rows.withColumn("links", n_links).withColumnRenamed("links", "n_links").join(found, "row", "left").drop("row").na.fill(0, ["n_best", "count_sum"])
