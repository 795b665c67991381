"""Main text of web pages: a recurrent network labels every block of a page.

A page is cut into blocks of text at its block-level tags. Each block is described by its tag path (tag names, and the words of class,
id and role), by all its words, both as hashed vectors, and by its length and share of links. A bidirectional LSTM reads the
blocks in page order, so each one is judged in the context of the whole document.

Pages whose markup names its parts teach the network: text inside article or main is main text, text inside nav,
footer, aside, forms and the like is not, and other blocks teach nothing. In training some tag names are hidden, and
parts like those are also put inside the main text, so the network also learns from words and neighbours and can label pages with plain markup. It is trained on
different pages that name their main text, at most `max_pages`, and as many that name other parts: those with the smallest hashes
of their html. Pages above `MAX_LESSON` bytes or tag names teach nothing. Every page is labelled. Scripts, styles and comments never count as text.

Very long pages: pages are read together by bytes and labelled together by blocks, so a long one doesn't stretch
others to its length. A page takes about two kilobytes of memory for each of its blocks, however deep its tags are nested.

Nulls, ties and odd rows: a null page is an empty one, and a page without main text gives an empty text. Unclosed and
stray tags are taken as browsers do in simple cases. If no page names its main text, all blocks are main text. An empty table gives
an empty result, and further columns may have any name.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from reelsync.llm.text import give_back, utf8
from reelsync.llm.windows import slices

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SILENT = set("script style template noscript svg iframe object textarea select option title".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var br img wbr".split())
MAIN_PARTS = set("article main".split())
OTHER_PARTS = set(
    "nav header footer aside form button menu dialog ad ads advert advertisement banner sponsored promo sidebar cookie cookies consent notice "
    "comment comments navigation contentinfo complementary search breadcrumb breadcrumbs related newsletter".split()
)
INSET_PARTS = sorted(OTHER_PARTS)
PATHS, WORDS, PATH_VECTOR, WORD_VECTOR, HIDDEN = 1 << 12, 1 << 12, 80, 12, 16
INPUTS = PATH_VECTOR + WORD_VECTOR + 3
#: Pages labelled together, and the blocks that they may have once all are as long as the longest.
TOGETHER, PADDED = 64, 1 << 14
#: The most bytes of a page that teaches, and the most names on the tag paths of all its blocks.
MAX_LESSON = 1 << 18
CLASS_WORDS = regex.compile(r"[a-z]+").findall


@dataclass
class Block:
    """Text between two block-level tags."""

    path: tuple[str, ...]
    text: str
    linked: int = 0
    place: np.ndarray | None = None  # the sum of the path's vectors, in place of the path

    @property
    def lesson(self) -> int:
        """1: main text by its markup, 0: not, -1: the markup doesn't say."""
        main = max((i for i, name in enumerate(self.path) if name in MAIN_PARTS), default=-1)
        other = max((i for i, name in enumerate(self.path) if name in OTHER_PARTS and not (name == "header" and main >= 0)), default=-1)
        return -1 if main == other == -1 else int(main > other)


class _Blocks(HTMLParser):
    """Cuts a page. With `vectors`, a row for each hashed name, blocks have the sum of their path's vectors and no path."""

    def __init__(self, vectors: np.ndarray | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.vectors = vectors
        self.open: list[tuple[str, tuple[str, ...], np.ndarray | None]] = []
        self.within: Counter[str] = Counter()  # how many of each tag are open
        self.silent = self.named = 0  # open tags without text of the page, and names on the paths of all blocks
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = 0

    def cut(self) -> None:
        if self.parts and (text := " ".join("".join(self.parts).split())):
            if self.vectors is not None:
                self.blocks.append(Block((), text, self.linked, self.open[-1][2] if self.open else np.zeros(self.vectors.shape[1])))
            elif self.named <= MAX_LESSON:
                path = tuple(chain.from_iterable(names for _, names, _ in self.open))
                self.named += len(path)
                self.blocks.append(Block(path, text, self.linked))
        self.parts, self.linked = [], 0

    def enter(self, tag: str, named: str) -> None:
        """Open `tag`; inline tags add nothing to the path."""
        names = () if tag in INLINE else (tag, *CLASS_WORDS(named.lower()))
        place = None
        if self.vectors is not None:
            place = self.open[-1][2] if self.open else np.zeros(self.vectors.shape[1])
            for name in names:
                place = place + self.vectors[_place(name)]
        self.open.append((tag, names, place))
        self.within[tag] += 1
        self.silent += tag in SILENT

    def leave(self, tag: str) -> None:
        """Close the innermost `tag` and what is open inside it."""
        closed = None if self.within[tag] else tag
        while closed != tag:
            closed = self.open.pop()[0]
            self.within[closed] -= 1
            self.silent -= closed in SILENT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.cut()
            self.leave("p")
            if tag == "li" and any(name == "li" for name, *_ in self.open[-2:]):
                self.leave("li")
        if tag not in VOID:
            self.enter(tag, " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        self.leave(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) * (self.within["a"] > 0)


def page_blocks(html: str, vectors: np.ndarray | None = None) -> list[Block]:
    """The blocks of a page, in order, with their paths or, given a vector for each hashed name, the sums of these.

    Paths serve only to learn from: a page with more than `MAX_LESSON` names on them has no blocks then.
    """
    parser = _Blocks(vectors)
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser.blocks if parser.named <= MAX_LESSON else []


@lru_cache(maxsize=100_000)
def _place(name: str) -> int:
    return xxh32_intdigest(name) % PATHS


def _means(lists: list[list[int]], table: np.ndarray) -> np.ndarray:
    """The mean vector of each list of rows."""
    counts = np.array([len(x) for x in lists])
    flat = table[np.array([i for x in lists for i in x], np.int64)]
    sums = np.zeros((len(lists), table.shape[1]))
    if len(flat):
        sums[counts > 0] = np.add.reduceat(flat, (np.cumsum(counts) - counts)[counts > 0])
    return sums / np.maximum(1, counts)[:, None]


def _with_insets(blocks: list[Block], pick: np.random.Generator) -> list[Block]:
    """The blocks, with some of those outside the main text repeated among it, in a part of their own."""
    found, others = [], [block for block in blocks if block.lesson == 0]
    for block in blocks:
        found.append(block)
        if others and block.lesson == 1 and pick.random() < 0.5:
            other = others[pick.integers(len(others))]
            part = INSET_PARTS[pick.integers(len(INSET_PARTS))]
            around = block.path[: pick.integers(1, len(block.path) + 1)] if part != "header" else block.path[:2]
            found.append(Block((*around, *["div"] * int(pick.integers(2)), part, *["p"] * int(pick.integers(2))), other.text, other.linked))
    return found


@dataclass
class Labeller:
    """A bidirectional LSTM over blocks, with one output each."""

    seed: int = 7
    trained: bool = False
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        pick, size = np.random.default_rng(self.seed), INPUTS
        self.paths, self.words = pick.normal(size=(PATHS, PATH_VECTOR)), pick.normal(size=(WORDS, WORD_VECTOR))  # fixed random vectors
        for way in ("ahead", "back"):
            self.weights[way] = pick.normal(size=(size + HIDDEN + 1, 4 * HIDDEN)) / np.sqrt(size + HIDDEN)
        self.weights["out"] = pick.normal(size=2 * HIDDEN + size + 1) * 0.1

    def describe(self, blocks: list[Block], hide: np.random.Generator | None = None) -> np.ndarray:
        """A row for each block; in training, `hide` leaves out some names of each path."""
        if all(block.place is not None for block in blocks):
            sums = np.array([block.place for block in blocks])
        else:
            paths = [[_place(name) for name in block.path if hide is None or hide.random() > 0.05] for block in blocks]
            sums = _means(paths, self.paths) * [[len(x)] for x in paths]
        words = [[xxh32_intdigest(word) % WORDS for word in block.text.lower().split()] for block in blocks]
        plain = [[np.log1p(len(b.text)) / 5, b.linked / len(b.text), b.text[-1] in ".!?…。"] for b in blocks]
        return np.hstack([sums / 3, _means(words, self.words), np.array(plain, float)])

    def advance(self, way: str, rows: np.ndarray, hidden: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """The next hidden and inner states of all pages, and what the gradient needs."""
        seen = np.hstack([rows, hidden, np.ones((len(rows), 1))])
        gates = seen @ self.weights[way]
        enter, keep, show = np.split(1 / (1 + np.exp(-gates[:, : 3 * HIDDEN])), 3, axis=1)
        new = np.tanh(gates[:, 3 * HIDDEN :])
        state = keep * before + enter * new
        return show * np.tanh(state), state, (seen, enter, keep, show, new, before, state)

    def read(self, way: str, rows: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states (steps, pages, HIDDEN) for rows (steps, pages, size), and what the gradient needs."""
        steps, pages, _ = rows.shape
        hidden = state = np.zeros((pages, HIDDEN))
        states, trace = np.zeros((steps, pages, HIDDEN)), []
        for step in range(steps):
            hidden, state, needed = self.advance(way, rows[step], hidden, state)
            states[step] = hidden
            trace.append(needed)
        return states, trace

    def learn(self, way: str, trace: list, slopes: np.ndarray) -> np.ndarray:
        """The gradient of the weights, given that of the hidden states."""
        total, ahead, held = np.zeros_like(self.weights[way]), 0.0, 0.0
        for (seen, enter, keep, show, new, before, state), slope in zip(reversed(trace), slopes[::-1], strict=True):
            bent, slope = np.tanh(state), slope + ahead
            held = held + slope * show * (1 - bent**2)
            gates = np.hstack([
                held * new * enter * (1 - enter), held * before * keep * (1 - keep), slope * bent * show * (1 - show), held * enter * (1 - new**2),
            ])
            total += seen.T @ gates
            ahead, held = (gates @ self.weights[way].T)[:, -HIDDEN - 1 : -1], held * keep
        return total

    def chances(self, pages: list[np.ndarray]) -> tuple[np.ndarray, tuple]:
        """The chance of each block, (steps, pages), to be main text. Shorter pages are filled up behind their end."""
        lengths = np.array([len(rows) for rows in pages])
        steps = np.arange(lengths.max())[:, None]
        turned = np.where(steps < lengths, lengths - 1 - steps, steps)  # each page's blocks backwards, its filling in place
        rows = np.zeros((len(steps), len(pages), pages[0].shape[1]))
        for i, own in enumerate(pages):
            rows[: len(own), i] = own
        column = np.arange(len(pages))
        ahead, trace = self.read("ahead", rows)
        back, back_trace = self.read("back", rows[turned, column])
        seen = np.concatenate([ahead, back[turned, column], rows, np.ones((*rows.shape[:2], 1))], axis=2)
        return 1 / (1 + np.exp(-(seen @ self.weights["out"]))), (seen, trace, back_trace, turned, column)

    def judge(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The same chances, page by page, with nothing kept to learn from."""
        lengths, column = np.array([len(rows) for rows in pages]), np.arange(len(pages))
        rows = np.zeros((lengths.max(), len(pages), INPUTS))
        for i, own in enumerate(pages):
            rows[: len(own), i] = own
        ahead, back, plain, base = np.split(self.weights["out"], [HIDDEN, 2 * HIDDEN, -1])
        scores = rows @ plain + base
        for way, weights in (("ahead", ahead), ("back", back)):
            hidden = state = np.zeros((len(pages), HIDDEN))
            for step in range(len(rows)):
                at = np.where(step < lengths, lengths - 1 - step, step) if way == "back" else np.full(len(pages), step)
                hidden, state, _ = self.advance(way, rows[at, column], hidden, state)
                scores[at, column] += hidden @ weights
        return [1 / (1 + np.exp(-scores[:length, i])) for i, length in enumerate(lengths)]

    def train(self, pages: list[list[Block]], epochs: int = 16, together: int = 16, rate: float = 0.02) -> None:
        """Adam steps on the cross-entropy of the blocks whose markup says what they are."""
        pages = [blocks for blocks in pages if any(block.lesson >= 0 for block in blocks)]
        pick, first, second, count = np.random.default_rng(self.seed), {}, {}, 0
        for epoch in range(epochs):
            order = pick.permutation(len(pages))
            for at in range(0, len(order), together):
                own = [_with_insets(pages[i], pick) for i in order[at : at + together]]
                chance, (seen, trace, back_trace, turned, column) = self.chances([self.describe(blocks, pick) for blocks in own])
                slope = np.zeros_like(chance)
                for i, blocks in enumerate(own):
                    lessons = np.array([block.lesson for block in blocks])
                    slope[: len(blocks), i] = np.where(lessons >= 0, chance[: len(blocks), i] - lessons, 0) / len(blocks)
                slope /= len(own)
                states = slope[:, :, None] * self.weights["out"][: 2 * HIDDEN]
                slopes = {
                    "out": np.einsum("sp,spk->k", slope, seen), "ahead": self.learn("ahead", trace, states[:, :, :HIDDEN]),
                    "back": self.learn("back", back_trace, states[turned, column][:, :, HIDDEN:]),
                }
                count += 1
                for name, x in slopes.items():
                    first[name] = 0.9 * first.get(name, 0) + 0.1 * x
                    second[name] = 0.999 * second.get(name, 0) + 0.001 * x**2
                    self.weights[name] -= rate * (1 - epoch / epochs) * first[name] / (1 - 0.9**count) / (np.sqrt(second[name] / (1 - 0.999**count)) + 1e-8)
        self.trained = bool(pages)

    def main_text(self, pages: list[str]) -> list[str]:
        """The main text of each page, its blocks joined by line ends."""
        blocks = [page_blocks(html, self.paths) for html in pages]
        texts, some = [""] * len(pages), []

        def label() -> None:
            chances = self.judge([self.describe(blocks[i]) for i in some]) if self.trained else [np.ones(len(blocks[i])) for i in some]
            for i, chance in zip(some, chances, strict=True):
                texts[i] = "\n".join(block.text for block, x in zip(blocks[i], chance, strict=True) if x >= 0.5)
                blocks[i] = []

        for i in sorted((i for i, own in enumerate(blocks) if own), key=lambda i: len(blocks[i])):  # pages of similar length together
            if some and (len(some) == TOGETHER or (len(some) + 1) * len(blocks[i]) > PADDED):
                label()
                some = []
            some.append(i)
        if some:
            label()
        return texts


def _lessons(html: Column) -> Column:
    """What the markup of each page teaches: 1 for text that isn't main text, plus 2 for main text."""

    def each(pages: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pages], ["html"])
        found = ({block.lesson for block in page_blocks(html.decode())} for part in slices(batch, 0) for html in utf8(part.column(0)))
        return pa.array([(0 in lessons) + 2 * (1 in lessons) for lessons in found], pa.int32())

    return F.arrow_udf(each, "int").asNondeterministic()(html)  # so that Spark removes copies first, and parses one of each


def _teachers(html: DataFrame, rows: int, kind: int, most: int) -> list[str]:
    """The `most` different pages with the smallest hashes among those that teach `kind`.

    Pages are parsed in slices of the hashes' range, from the lowest up, until enough are found.
    """
    found, low, high = [], 0.0, 1.5 * most / max(1, rows)
    place = F.xxhash64("html") / 2.0**64 + 0.5
    while low < 1 and len(found) < most:
        part = html.where((place >= low) & (place < high if high < 1 else F.lit(True))).distinct()
        taught = part.where(_lessons(F.col("html")).bitwiseAND(kind) > 0)
        found += [row["html"] for row in taught.orderBy(F.xxhash64("html"), "html").limit(most - len(found)).collect()]
        low, high = high, 8 * high
    return found


def fit(pages: DataFrame, max_pages: int = 300, html_column: str = "html") -> Labeller:
    """A labeller that has learnt from at most `max_pages` pages that name their main text, and as many that name other parts."""
    html, rows = pages.select(pages[html_column].alias("html")).where(F.octet_length("html") <= MAX_LESSON), pages.count()
    labeller = Labeller()
    if main := _teachers(html, rows, 2, max_pages):  # without any, it would learn that nothing is main text
        labeller.train([page_blocks(page) for page in dict.fromkeys(main + _teachers(html, rows, 1, max_pages))])
    return labeller


def main_text(html: Column, labeller: Labeller) -> Column:
    """The main text of each page."""

    def texts(pages: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.RecordBatch.from_arrays([pages], ["html"]), 0):
            found += labeller.main_text([html.decode() for html in utf8(part.column(0))])
        give_back()
        return pa.array(found, pa.string())

    return F.arrow_udf(texts, "string")(html)
