"""Main text of web pages by consensus of each host's pages.

Every page's containers are scored by the text they hold. The best one is
widened to the whole article around it; its path of tags and classes, with
numbers generalised, is the page's vote. The path with the most votes of a host then gives the text of all its pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.tables import stored

BROADCAST_HOSTS = 200_000
SALTS = 32
#: Elements whose content is never text of the page.
HIDDEN = frozenset("script style noscript template svg math iframe object canvas audio video head title textarea select button datalist".split())
#: Elements that hold what stands around an article.
AROUND = frozenset("nav footer aside dialog menu".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template svg".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What each tag ends if it is still open, as its closing tag may be left out.
ENDS = {
    "p": {"p"}, "li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"tr", "td", "th"}, **dict.fromkeys(("thead", "tbody", "tfoot"), {"thead", "tbody", "tfoot", "tr", "td", "th"}),
}
#: Tags that mark written text, unlike bare containers.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre dd td".split())
INVISIBLE = re.compile(r"(?:^|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)\b", re.I)
#: A bare container right in the body with at most this share of the article's text
#: is a scrap beside it.
SCRAP = 0.1
CONTAINERS = frozenset("article main section div td body".split())
#: Words in a class, id or role that may mark menus, notices, adverts and comments.
AROUND_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu|modal|nav\w*|newsletter|notices?|overlay|pager|pagination|popup|promo\w*|recommend\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|teasers?|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
#: Those of them that tell what a text is, not only where it stands.
OTHER_TEXTS = re.compile(r"(?:^|[_-])(?:ads?|advert\w*|comments?|consent|cookies?|disqus|newsletter|notices?|promo\w*|replies|sponsor\w*|subscribe)(?:$|[_-])", re.I)
#: An element so named is dropped up to this share of the page's text outside
#: links: the first in general, the second if all its names tell of other texts.
SMALL_SHARE, OTHER_SHARE = 0.1, 0.75
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)([^>"']*+(?:(?:"[^"]*"|'[^']*')[^>"']*+)*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
#: Every attribute in turn, so that no value or longer name is taken for one.
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")


@dataclass
class Doubt:
    """An element with a name that may mark what stands around an article."""

    name: str
    outer: int
    share: float
    names: frozenset[str]  # its own and those of the doubtful elements around it
    holds_article: bool = False


class Page:
    """A page's text blocks, each with the container it lies in."""

    def __init__(self, source: str):
        self.labels: list[str] = ["html"]
        self.places: list[int] = [0]  # equal for containers with equal paths
        self.known: dict[tuple[int, str], int] = {}
        self.prose: list[bool] = [False]
        self.parents: list[int] = [0]
        self.wholes: list[str] = [""]  # "article" or "main" for containers that are one
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self.doubts = [Doubt("", 0, 0.0, frozenset())]  # elements whose names may mark them as no part of the article
        self._keep(self._read(source))

    def _read(self, source: str) -> list[tuple[int, list[tuple[str, bool, int]]]]:
        """Each block's container and pieces: text, whether linked, doubtful element."""
        stack: list[tuple[str, int, bool, int]] = []  # tag, container, hidden, doubtful element
        container, hidden, doubt, links = 0, False, 0, False
        blocks: list[tuple[int, list[tuple[str, bool, int]]]] = []
        words: list[tuple[str, bool, int]] = []
        at = 0

        def close_block() -> None:
            nonlocal words
            if words:
                blocks.append((container, words))
                words = []

        while True:
            tag = TAG.search(source, at)
            text = source[at : tag.start() if tag else len(source)]
            if text and not hidden:
                words.append((text, links, doubt))
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or tag[5] or "").lower()
            if not name:
                continue
            if name not in INLINE and name not in RAW:
                close_block()
            elif name == "br":
                words.append((" ", False, doubt))
            if tag[1] or tag[4]:
                for k in range(len(stack) - 1, -1, -1):
                    if stack[k][0] == name:
                        del stack[k:]
                        break
                    if name in INLINE and stack[k][0] not in INLINE:
                        break
            elif name not in VOID:
                if name in ENDS:
                    self._close_open(stack, name)
                given = tag[3] or tag[6]
                attributes = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(given)} if given else {}
                aside = hidden or name in HIDDEN or name in AROUND or self._is_around(name, attributes, stack)
                within = stack[-1][3] if stack else 0
                names = [n for a in ("class", "id", "role") for n in attributes.get(a, "").split()] if attributes and not aside else []
                marks = [n for n in names if AROUND_NAMES.search(n)]
                if name in ("article", "main"):
                    if not marks and not aside:
                        self._note_article(within)
                elif name == "form" and not aside:
                    within = self._add_doubt(name, within, True)
                elif marks and name not in ("html", "body"):
                    within = self._add_doubt(marks[0].lower(), within, all(map(OTHER_TEXTS.search, names)))
                own = stack[-1][1] if stack else 0
                if name in CONTAINERS and not aside:
                    label = re.sub(r"\d+", "#", ".".join([name, *sorted(attributes.get("class", "").lower().split())]))
                    self.labels.append(label)
                    self.places.append(self.known.setdefault((self.places[own], label), len(self.known) + 1))
                    self.parents.append(own)
                    self.prose.append(False)
                    self.wholes.append(name if name in ("article", "main") and not marks else "")
                    own = len(self.labels) - 1
                if name in PROSE:
                    self.prose[own] = True
                if name in RAW:
                    end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                    continue
                stack.append((name, own, aside, within))
            container, hidden, doubt = stack[-1][1:] if stack else (0, False, 0)
            if name == "a":
                links = any(s[0] == "a" for s in stack)
        close_block()
        return blocks

    def _add_doubt(self, name: str, outer: int, other: bool) -> int:
        self.doubts.append(Doubt(name, outer, OTHER_SHARE if other else SMALL_SHARE, self.doubts[outer].names | {name}))
        return len(self.doubts) - 1

    def _note_article(self, doubt: int) -> None:
        while doubt and not self.doubts[doubt].holds_article:
            self.doubts[doubt].holds_article = True
            doubt = self.doubts[doubt].outer

    def _keep(self, blocks: list[tuple[int, list[tuple[str, bool, int]]]]) -> None:
        """Join the pieces of each block, less those of doubtful elements that hold
        no article and, with all others of the same name, little of the text."""
        dropped = [False]
        if len(self.doubts) > 1:
            sizes = [0] * len(self.doubts)
            for _, pieces in blocks:
                for text, linked, doubt in pieces:
                    sizes[doubt] += 0 if linked else len(text.strip())
            total, named = sum(sizes), Counter()
            for doubt, size in zip(self.doubts, sizes):
                for name in doubt.names if size else ():
                    named[name] += size
            for doubt in self.doubts[1:]:
                dropped.append(dropped[doubt.outer] or (not doubt.holds_article and named[doubt.name] <= doubt.share * total))
        for container, pieces in blocks:
            kept = [p for p in pieces if not dropped[p[2]]]
            text = "".join(p[0] for p in kept)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                self.blocks.append((container, text, sum(len(p[0]) for p in kept if p[1])))

    @staticmethod
    def _close_open(stack: list[tuple[str, int, bool, int]], name: str) -> None:
        """A new paragraph, item or cell ends an unclosed one before it."""
        ended = len(stack)
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ENDS[name]:
                ended = k
            elif stack[k][0] not in INLINE and stack[k][0] != "p":
                break
        del stack[ended:]

    @staticmethod
    def _is_around(name: str, attributes: dict[str, str], stack: list) -> bool:
        if name == "header":
            return not any(s[0] in ("article", "main") for s in stack)
        return "hidden" in attributes or attributes.get("aria-hidden") == "true" or bool(INVISIBLE.search(attributes.get("style", "")))

    def path(self, container: int) -> str:
        """Tags and classes from the root down; neither holds white space."""
        labels = []
        while container:
            labels.append(self.labels[container])
            container = self.parents[container]
        return " ".join([self.labels[0], *reversed(labels)])

    def _sizes(self) -> tuple[list[float], list[int], list[int], list[bool]]:
        """Score, characters, those in links and whether there is written text, of
        each container with all inside it. Inner ones come later in the page, so one
        pass from the end adds them up."""
        score = [0.0] * len(self.labels)
        size, links, prose = [0] * len(score), [0] * len(score), self.prose.copy()
        for container, text, linked in self.blocks:
            score[container] += max(0, len(text) - 2 * linked)
            size[container] += len(text)
            links[container] += min(linked, len(text))
        for k in range(len(score) - 1, 0, -1):
            outer = self.parents[k]
            score[outer] += score[k] / 2
            size[outer] += size[k]
            links[outer] += links[k]
            prose[outer] = prose[outer] or (prose[k] and size[k] > 0)
        return score, size, links, prose

    def best_path(self) -> str:
        """Path of the container with the article. Text outside links scores for
        each container it lies in, half as much with each one further out, so the
        innermost one that holds most paragraphs wins; it is then widened."""
        score, size, links, prose = self._sizes()
        best = max(range(len(score)), key=lambda k: (score[k], k))
        return self.path(self._widened(best, size, links, prose)) if score[best] else ""

    def _widened(self, best: int, size: list[int], links: list[int], prose: list[bool]) -> int:
        """The outermost article around a container, or else the main element.
        Without either, the outermost container whose further text is not mostly
        links: titles, leads and other sections lie beside the longest one. Scraps
        in bare containers, such as a menu without links, don't count."""
        around = [best]
        while around[-1]:
            around.append(self.parents[around[-1]])
        for whole in ("article", "main"):
            found = [k for k in around if self.wholes[k] == whole]
            if found:
                return found[-1]
        inside, scraps = set(around), dict.fromkeys(around, 0)
        for k, outer in enumerate(self.parents):
            if outer in inside and k not in inside and self._is_scrap(k, size[best], size, prose):
                scraps[outer] += size[k]
        left_out = 0
        for k in around:
            left_out += scraps[k]
            further = size[k] - size[best] - left_out
            if further and 2 * (links[k] - links[best]) <= further:
                best, left_out = k, 0
        return best

    def text(self, path: str | None) -> str:
        """Blocks within the containers on ``path``; if there are none, within
        the page's own best container."""
        wanted = self._at(path or "") or self._at(self.best_path())
        if len(wanted) > 1:
            _, size, _, prose = self._sizes()
            most = max(size[k] for k in wanted)
            wanted = {k for k in wanted if not self._is_scrap(k, most, size, prose)}
        for k, parent in enumerate(self.parents):
            if parent in wanted:
                wanted.add(k)
        return "\n".join(text for container, text, _ in self.blocks if container in wanted)

    def _is_scrap(self, k: int, most: int, size: list[int], prose: list[bool]) -> bool:
        outermost = self.labels[self.parents[k]].split(".")[0] in ("html", "body")
        return outermost and not prose[k] and size[k] <= SCRAP * most

    def _at(self, path: str) -> set[int]:
        """The containers on a path."""
        root, *labels = path.split(" ")
        place: int | None = 0 if root == self.labels[0] else None
        for label in labels:
            place = self.known.get((place, label)) if place is not None else None
        return set() if place is None else {k for k, p in enumerate(self.places) if p == place}


def _map_pages(pages: DataFrame, columns: list[str], kind: str, result) -> DataFrame:
    """Append one string computed from the last column to the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([result(row) for row in batch.select(columns).to_pylist()], pa.string())
            kept = [batch.column(c) for c in batch.schema.names if c not in columns]
            yield pa.record_batch([*kept, found], names=[*(c for c in batch.schema.names if c not in columns), kind])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name not in columns)
    return pages.mapInArrow(run, f"{kept}, {kind} string")


def _with_paths(rows: DataFrame, winners: DataFrame) -> DataFrame:
    """Each page with its host's path. Up to ``BROADCAST_HOSTS`` hosts, counted
    first, are broadcast, so pages stay where they are; more are joined with
    every host's pages dealt over ``SALTS`` tasks."""
    if winners.count() <= BROADCAST_HOSTS:
        return rows.join(F.broadcast(winners), "host", "left")
    salted = winners.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    dealt = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int"))
    return dealt.join(salted, ["host", "salt"], "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every page of ``pages`` (page_id, url, html).

    Votes are counted for each host; equal counts go to the smaller path. A page
    without the winning path uses its own best container, as do pages whose url
    names no host together. A null or empty page gives an empty text. White
    space in a block becomes one space, blocks are joined by a newline. Further
    columns are not read.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))
    rows = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    votes = _map_pages(rows.select("host", "html"), ["html"], "path", lambda r: Page(r["html"]).best_path())
    counted = votes.where("path != ''").groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = counted.groupBy("host").agg(F.min(F.struct((-F.col("n")).alias("n"), "path"))["path"].alias("path"))
    ready = _with_paths(rows, stored(winners, "host-paths")).select("page_id", "url", "path", "html")
    return _map_pages(ready, ["path", "html"], "text", lambda r: Page(r["html"]).text(r["path"]))
