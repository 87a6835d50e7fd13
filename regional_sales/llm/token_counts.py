"""Token counts from finite-state transducers compiled from a BPE vocabulary.

Two deterministic transducers read a text. The first reads characters and
marks where the tokenizer's pattern splits a text into words. Texts are cut
into chunks of equal length, each chunk is summed up as a map from the state
before it to the state after it, and a parallel prefix scan composes these
maps, so every chunk then knows the state it starts in.

The second reads the bytes of a word. Its transitions carry the change in the
number of tokens of what has been read so far, which may be negative when a
longer merge replaces several tokens. Its states are compiled as texts need
them: a state holds every place where a token that is still open may have
begun, with the token that ends there. All words advance together, one byte
at a time. The table of states is emptied when it is full, so memory stays
bounded and counts stay exact.

Null texts count as empty, with no tokens. Strings of special tokens inside a
text are one token each.
"""

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .common import text_slices, texts_of
from .merges import MAX_KNOWN, MergeRules
from .vocabulary import ByteVocabulary, load_vocabulary

CHUNK = 64
MAX_STATES = 120_000
FEW = 12                  # tokens that are tried one by one to tell states apart
# Classes of characters; END stands between texts.
SPACE, BLANK, NUMBER, SIGN, QUOTE, LETTER, SHORT, R, V, E, L, END = range(12)
# States of the splitter, named by what was read last.
FRESH, WORD, DIGITS, SIGNS, AFTER_SPACE, AFTER_BLANK, QUOTED, QUOTED_R, QUOTED_V, QUOTED_L = range(10)
BEFORE, ONE_BACK = 1, 2   # a word starts at this character; at the one before it


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, and of END after the last one."""
    classes = np.full(0x110001, SIGN, np.uint8)
    points = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, value in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        for run in regex.finditer(pattern, points):
            first = ord(run[0][0])
            classes[first:first + len(run[0])] = value
    for text, value in ((" ", SPACE), ("'", QUOTE), ("stmd", SHORT), ("r", R), ("v", V), ("e", E), ("l", L)):
        for letter in text:
            classes[ord(letter)] = value
    classes[0x110000] = END
    return classes


@cache
def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks, by state and class."""
    state, marks = np.zeros((10, 12), np.uint8), np.zeros((10, 12), np.uint8)
    letters = {LETTER, SHORT, R, V, E, L}
    shortened = {(QUOTED, SHORT): FRESH, (QUOTED, R): QUOTED_R, (QUOTED, V): QUOTED_V, (QUOTED, L): QUOTED_L,
                 (QUOTED_R, E): FRESH, (QUOTED_V, E): FRESH, (QUOTED_L, L): FRESH}
    kinds = {NUMBER: DIGITS, SIGN: SIGNS, QUOTE: SIGNS, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK} | dict.fromkeys(letters, WORD)
    for now in range(10):
        for read in range(12):
            if read == END:
                state[now, read] = FRESH
                marks[now, read] = ONE_BACK * (now in (QUOTED_R, QUOTED_V, QUOTED_L))
                continue
            if (now, read) in shortened:
                state[now, read] = shortened[now, read]
                continue
            then, mark = kinds[read], BEFORE
            blank = then in (AFTER_SPACE, AFTER_BLANK)
            if now in (QUOTED_R, QUOTED_V, QUOTED_L):      # the quote stood alone, a word began after it
                mark = ONE_BACK | BEFORE * (then != WORD)
            elif now == QUOTED:
                mark = BEFORE * (then != SIGNS)
            elif now == AFTER_SPACE:                       # the space belongs to the word after it
                mark = 0 if blank else ONE_BACK
            elif now == AFTER_BLANK:
                mark = 0 if blank else ONE_BACK | BEFORE
            elif now == then:
                mark = 0
            if read == QUOTE and mark & BEFORE:
                then = QUOTED
            state[now, read], marks[now, read] = then, mark
    return state, marks


def word_starts(points: np.ndarray) -> np.ndarray:
    """Positions of code points at which the pattern starts a new word."""
    state, marks = splitter()
    state, marks = state.ravel() * np.uint8(12), marks.ravel()   # states as the first place of their row
    rows = -(-len(points) // CHUNK)
    classes = np.full(rows * CHUNK, END, np.uint8)
    classes[:len(points)] = character_classes()[points]
    columns = np.ascontiguousarray(classes.reshape(rows, CHUNK).T)
    maps = np.repeat(np.arange(0, 120, 12, dtype=np.uint8)[:, None], rows, axis=1)
    for column in columns:
        maps = np.take(state, maps + column)
    maps = np.ascontiguousarray(maps.T) // 12
    reach = 1
    while reach < rows:                                    # prefix scan: each map after the one `reach` before it
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    now = np.append(np.uint8(FRESH), maps[:-1, FRESH] * np.uint8(12))
    found = np.empty((CHUNK, rows), np.uint8)
    for k, column in enumerate(columns):
        at = now + column
        found[k], now = marks[at], state[at]
    found = found.T.ravel()
    starts = (found & BEFORE).astype(bool)
    starts[:-1] |= (found[1:] & ONE_BACK).astype(bool)
    return np.flatnonzero(starts[:len(points)])


class TokenTransducer:
    """Counts the tokens of words, byte by byte."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.rules = MergeRules(vocabulary.ranks)
        self.children: list[dict[int, int]] = [{}]         # trie of all tokens
        self.token_at = [-1]
        for token, number in vocabulary.ranks.items():
            node = 0
            for byte in token:
                node = self.children[node].setdefault(byte, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.token_at.append(-1)
            self.token_at[node] = number
        self.longer: list[list[int] | None] = [[] for _ in self.children]   # tokens through a node, if few
        for node in range(len(self.children) - 1, -1, -1):
            for child in self.children[node].values():
                own = self.longer[child]
                if own is None or self.longer[node] is None or len(own) + len(self.longer[node]) >= FEW:
                    self.longer[node] = None
                else:
                    self.longer[node] += own + [self.token_at[child]] * (self.token_at[child] >= 0)
        self.opens: dict[tuple[int, int], int | None] = {}
        self.reset()

    def reset(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.numbers = [start], {start: 0}
        self.next = np.full((1024, 256), -1, np.int32)
        self.emit = np.zeros((1024, 256), np.int8)

    def open_after(self, node: int, last: int) -> int | None:
        """What must be remembered of `last` for longer tokens through `node`: None if none can follow it.

        Where all of them can, any token will do, and -1 stands for it.
        """
        if last < 0 or (longer := self.longer[node]) is None:
            return last
        if (found := self.opens.get((node, last), 0)) == 0:
            fit = [self.rules.follows(last, token) for token in longer]
            found = self.opens[node, last] = (-1 if all(fit) else last) if any(fit) else None
        return found

    def compile(self, state: int, byte: int) -> None:
        """Add the transition of `state` on `byte`."""
        moved, ends = [], None
        for node, last, depth in self.states[state]:
            child = self.children[node].get(byte)
            if child is None:
                continue
            token = self.token_at[child]
            if ends is None and token >= 0 and self.rules.follows(last, token):
                ends = token, depth + 1
            if self.children[child] and (last := self.open_after(child, last)) is not None:
                moved.append((child, last, depth))
        token, emitted = ends
        target = (*((node, last, depth - emitted) for node, last, depth in moved), (0, token, 0))
        number = self.numbers.get(target)
        if number is None:
            number = self.numbers[target] = len(self.states)
            self.states.append(target)
            if number == len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
                self.emit = np.concatenate([self.emit, np.zeros_like(self.emit)])
        self.next[state, byte], self.emit[state, byte] = number, emitted

    def counts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each word, given where it starts in `data` and its size."""
        if len(self.states) > MAX_STATES:
            self.reset()
        if len(self.opens) > MAX_KNOWN:
            self.opens.clear()
        order = np.argsort(-sizes, kind="stable")
        at, left = starts[order], sizes[order]
        state, total = np.zeros(len(order), np.int32), np.zeros(len(order), np.int32)
        active = len(order)
        for k in range(int(sizes.max(initial=0))):
            active = int(np.searchsorted(-left[:active], -k, side="left"))
            place = state[:active].astype(np.intp) * 256 + data[at[:active] + k]
            after = self.next.ravel()[place]
            if (missing := after < 0).any():
                for value in np.unique(place[missing]).tolist():
                    self.compile(value >> 8, value & 255)
                after = self.next.ravel()[place]
            total[:active] += self.emit.ravel()[place]
            state[:active] = after
        found = np.empty_like(total)
        found[order] = total
        return found


@cache
def transducer(path: str) -> TokenTransducer:
    return TokenTransducer(load_vocabulary(path))


def count_tokens(texts: list[str], vocabulary_file: str) -> np.ndarray:
    """The number of tokens of each text."""
    specials = load_vocabulary(vocabulary_file).specials
    counts = np.zeros(len(texts), np.int64)
    parts, owner = [], []
    mark = re.compile("|".join(map(re.escape, specials)) or r"(?!)")
    for i, text in enumerate(texts):
        pieces = mark.split(text)
        counts[i] = len(pieces) - 1
        parts += pieces
        owner += [i] * len(pieces)
    joined = "".join(parts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(p) for p in parts])
    starts = word_starts(np.insert(points, ends, 0x110000))
    sizes = np.ones(len(points) + 1, np.int64)
    sizes[1:] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
    sizes[0] = 0
    offsets = np.cumsum(sizes)                             # byte offset of each code point
    part = np.searchsorted(ends + np.arange(len(ends)), starts, side="left")
    first = offsets[starts - part]
    data = np.frombuffer(joined.encode("utf-8"), np.uint8)
    found = transducer(vocabulary_file).counts(data, first, np.diff(np.append(first, len(data))))
    owner = np.array(owner, np.int64)[part]
    return counts + np.bincount(owner, found, len(texts)).astype(np.int64)


def token_counts(documents: DataFrame, vocabulary_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(id, `n_bytes`, `n_tokens`) for every row."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = texts_of(batch.column(0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([len(x.encode()) for x in texts], pa.int64()),
                 pa.array(count_tokens(texts, vocabulary_file))], names=[id_column, "n_bytes", "n_tokens"])

    return documents.select(text_column, id_column).mapInArrow(
        counted, f"`{id_column}` {dict(documents.dtypes)[id_column]}, n_bytes long, n_tokens long")
