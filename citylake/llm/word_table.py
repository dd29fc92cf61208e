"""Texts cut into words that tokenizers treat alone, each worked on once.

Vocabularies that only let white space stand at the start of a token give a
word with its leading blank the same tokens wherever it stands. A table keeps
what was found for every distinct word; a text's result is joined from them.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands for a blank inside some vocabularies, so it's no safe neighbour.
BLANK = "▁"
CUT = re.compile(f"(?<=[^\\s{BLANK}])(?= )")
#: A blank behind white space or a blank's stand-in, where texts aren't cut.
UNCUT = [chr(c) + " " for c in range(sys.maxunicode) if chr(c).isspace() or chr(c) == BLANK]
#: Finds every text that has one of these or begins with a blank.
UNCUT_BLANK = f"(?:\\A|[\\pZ\\x00-\\x20\\x85{BLANK}]) "
STRETCH_CHARS = 1 << 20
TABLE_CHARS = 64 << 20
ENTRY_CHARS = 64  # what a word takes beside its characters, about


def marked(text: str) -> str | None:
    """``text`` with a null character wherever it is cut: before every blank that
    follows neither white space nor a blank's stand-in. None if it holds that
    character itself."""
    if "\0" in text:
        return None
    if any(pair in text for pair in UNCUT):
        return CUT.sub("\0", text)
    return text[:1] + text[1:].replace(" ", "\0 ")


def words(text: str) -> list[str]:
    """The words of ``text``. Joined they are the text; an empty one has none."""
    if not text:
        return []
    cut = marked(text)
    return CUT.split(text) if cut is None else cut.split("\0")


def cut_text(text: str, size: int = STRETCH_CHARS) -> Iterator[str]:
    """A text in parts of some ``size`` characters that end with a word."""
    at = 0
    while len(text) - at > size:
        cut = CUT.search(text, at + size)
        if not cut:
            break
        yield text[at : cut.start()]
        at = cut.start()
    yield text[at:] if at else text


def stretches(text: str, size: int = STRETCH_CHARS) -> Iterator[list[str]]:
    """The words of a text, some ``size`` characters at a time."""
    return map(words, cut_text(text, size))


def groups(texts: Sequence[str | None], size: int) -> Iterator[list[tuple[int, str]]]:
    """(number of the text, part of it), in order, some ``size`` characters at a
    time. A long text comes in several parts, a null or empty one not at all."""
    group: list[tuple[int, str]] = []
    held = 0
    for number, text in enumerate(texts):
        for part in cut_text(text or ""):
            if part:
                group.append((number, part))
                held += len(part)
            if held >= size:
                yield group
                group, held = [], 0
    if group:
        yield group


def split_words(parts: list[str]) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """(distinct words, place of each word among them, number of words before each
    part and in all), found without a Python object for every word."""
    texts = pa.array(parts, pa.string())
    if pc.any(pc.match_substring(texts, "\0")).as_py():
        lists = pa.array(map(words, parts), pa.list_(pa.string()))
    else:
        # The blanks of most texts all follow a word; the others are cut one by one.
        simple = pc.invert(pc.match_substring_regex(texts, UNCUT_BLANK))
        cut = pc.replace_substring(texts, " ", "\0 ")
        others = [marked(parts[i]) for i in np.flatnonzero(~simple.to_numpy(zero_copy_only=False))]
        lists = pc.split_pattern(pc.replace_with_mask(cut, pc.invert(simple), pa.array(others, pa.string())), "\0")
    found = lists.flatten().dictionary_encode()
    return found.dictionary, found.indices.to_numpy(), lists.offsets.to_numpy()


def numbered_words(parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """As ``split_words``, the distinct words being Python's."""
    distinct, index, offsets = split_words(parts)
    if any("\0" in part for part in parts):
        return distinct.to_pylist(), index, offsets
    # Taken apart as one string, which is faster than one by one.
    whole = pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct)
    return pc.binary_join(whole, "\0")[0].as_py().split("\0"), index, offsets


def places(index: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places of all values of a sequence of words, number of values before each
    word and in all); word ``i`` has ``sizes[i]`` values from ``starts[i]`` on."""
    own = sizes[index]
    ends = np.concatenate(([0], np.cumsum(own)))
    return np.repeat(starts[index] - ends[:-1], own) + np.arange(ends[-1]), ends


class WordTable:
    """What ``find`` gives for distinct words, each asked for once while it is
    remembered; it takes some ``entry_chars`` beside the word. When half of ``TABLE_CHARS`` is full, words not met since the last
    time are forgotten, so memory is bounded whatever the texts hold."""

    def __init__(self, find: Callable[[list[str]], Sequence], entry_chars: int = ENTRY_CHARS):
        self._find = find
        self._entry_chars = entry_chars
        self._known: dict[str, object] = {}
        self._older: dict[str, object] = {}
        self._size = 0

    def look_up(self, texts: Sequence[str | None]) -> Iterator[tuple[int, list]]:
        """(number of the text, findings of consecutive words), in order. A long
        text comes in several parts, a null or empty one not at all."""
        for group in groups(texts, STRETCH_CHARS):
            parts = [(number, words(part)) for number, part in group]
            self._learn(set().union(*(part for _, part in parts)))
            for number, part in parts:
                yield number, list(map(self._known.__getitem__, part))

    def find_all(self, distinct: list[str]) -> list:
        """The findings of words that differ from each other."""
        self._forget()
        found = list(map(self._known.get, distinct))
        places = [i for i, f in enumerate(found) if f is None]
        if places:
            unmet = [distinct[i] for i in places]
            self._add(unmet)
            for i, word in zip(places, unmet):
                found[i] = self._known[word]
        return found

    def _learn(self, met: set[str]) -> None:
        self._forget()
        self._add(met.difference(self._known))

    def _forget(self) -> None:
        if 2 * self._size > TABLE_CHARS:
            self._known, self._older, self._size = {}, self._known, 0

    def _add(self, unmet: Collection[str]) -> None:
        new = [word for word in unmet if word not in self._older]
        if len(new) < len(unmet):
            self._known.update((word, self._older[word]) for word in unmet if word in self._older)
        if new:
            self._known.update(zip(new, self._find(new)))
        self._size += sum(map(len, unmet)) + self._entry_chars * len(unmet)
