"""Encodes and decodes texts with a SentencePiece BPE model, by suffix arrays.

No piece crosses from a word into the space after it, so texts fall into words
that are encoded on their own, each different one of a batch once. These words
are joined into one text, the vocabulary is put behind them, and the suffixes
of both are sorted together. All places where a piece occurs then lie between
two suffixes of the vocabulary, so one pass over the sorted suffixes gives the
longest piece at every place.

All words are cut into pieces together, from left to right. A piece holds if
no merge of the model joins parts of it and of the piece before it. If it does
not, the next shorter one is tried, and after the shortest the piece before.
Only one way of cutting a word passes, which is the one that merging gives.
Characters outside the vocabulary are written as bytes.

Null and empty texts have no pieces and decode to an empty text. Repeated
rows get equal pieces.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from .common import text_slices
from .merges import MergeRules

GAP = "▁"
END = "\x00"
BATCH_BYTES = 4 << 20
PAIR_SLOTS = 1 << 20
FEW = 50            # words that are cut one by one when no more are left
NONE = -1           # no piece, or a character that no piece covers


def sorted_suffixes(codes: np.ndarray, bits: int, width: int) -> np.ndarray:
    """Places in the order of the `width` or more codes from there on; each code has at most `bits` bits."""
    step = 63 // bits
    key = np.zeros(len(codes), np.int64)
    for k in range(step):
        key[:len(codes) - k] |= codes[k:] << bits * (step - 1 - k)
    while step < width:                                         # ranks by `step` codes give those by twice as many
        order = np.argsort(key)
        ordered = key[order]
        ranks = np.empty(len(codes), np.int64)
        ranks[order] = np.cumsum(np.append(True, ordered[1:] != ordered[:-1]))
        key = ranks << 32
        key[:-step] |= ranks[step:]
        step *= 2
    return np.argsort(key)


class PieceCodec:
    """Encodes texts to ids and back."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        numbers = range(model.get_piece_size())
        self.bytes = np.zeros(256, np.int32)
        spelling, text = [b""] * len(numbers), {}
        for i in numbers:
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[1:-1], 16)
                self.bytes[value], spelling[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i)):
                text[i] = model.id_to_piece(i)
                spelling[i] = text[i].replace(GAP, " ").encode()
        self.spelling = pa.array(spelling, pa.binary())
        self.gaps = {len(x): i for i, x in text.items() if not x.strip(GAP)}   # runs of spaces, by length
        self.rules = MergeRules({piece: i for i, piece in text.items() if piece == GAP or piece.strip(GAP)})
        self.known_pairs, self.pair_fits = np.full(PAIR_SLOTS, -1), np.zeros(PAIR_SLOTS, bool)
        self.sizes, self.shorter = np.ones(len(numbers), np.int64), np.full(len(numbers), NONE)
        self.sizes[list(text)] = [len(piece) for piece in text.values()]
        for piece, i in self.rules.ranks.items():
            self.shorter[i] = next((self.rules.ranks[piece[:k]] for k in range(len(piece) - 1, 0, -1)
                                    if piece[:k] in self.rules.ranks), NONE)
        self.list_vocabulary()

    def list_vocabulary(self) -> None:
        """Codes of characters, and every piece with a code below and one above all others behind it.

        `inner` has the longest piece at the places behind each of these in sorted order.
        """
        ranks = self.rules.ranks
        letters = sorted({x for piece in ranks for x in piece})
        self.codes = np.ones(0x110000, np.int64)                # 1: outside the vocabulary
        self.codes[[ord(x) for x in letters]] = np.arange(2, len(letters) + 2)
        above = len(letters) + 2
        self.bits, self.width = above.bit_length(), max(map(len, ranks)) + 1
        numbers = np.array(list(ranks.values()))
        sizes = self.sizes[numbers]
        spelled = self.codes[np.frombuffer("".join(ranks).encode("utf-32-le"), np.uint32)]
        stops = np.cumsum(sizes)
        below, over = np.insert(spelled, stops, 0), np.insert(spelled, stops, above)
        begins = np.cumsum(sizes + 1) - sizes                   # behind a first code that is below all others
        self.listed = np.concatenate([[0], below, over])
        inner, self.is_border = np.full(len(self.listed), NONE), np.zeros(len(self.listed), bool)
        inner[begins], inner[begins + len(below)] = numbers, self.shorter[numbers]
        self.is_border[np.concatenate([[0], begins, begins + len(below)])] = True
        order = sorted_suffixes(self.listed, self.bits, self.width)
        self.inner = inner[order[self.is_border[order]]]

    def longest(self, codes: np.ndarray) -> np.ndarray:
        """The longest piece that begins at each place."""
        order = sorted_suffixes(np.concatenate([codes, self.listed]), self.bits, self.width)
        own = order < len(codes)
        border = np.zeros(len(order), bool)
        border[~own] = self.is_border[order[~own] - len(codes)]
        found = np.empty(len(codes), np.int64)
        found[order[own]] = self.inner[np.cumsum(border)[own] - 1]
        return found

    def follows(self, last: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether each piece can come after the one before it; pairs met before are read from a table."""
        pair = (last + 1) * (len(self.known_pairs) + 1) + piece
        slot = (pair * 0x9E3779B97F4A7C1) >> 20 & len(self.known_pairs) - 1
        fits = self.pair_fits[slot]
        if len(new := np.flatnonzero(self.known_pairs[slot] != pair)):
            _, first, back = np.unique(pair[new], return_index=True, return_inverse=True)
            first = new[first]
            found = np.array([self.rules.follows(*x) for x in zip(last[first].tolist(), piece[first].tolist(), strict=True)])
            fits[new] = found[back]
            # One at a time, so that a slot never mixes two pairs.
            slots, one = np.unique(slot[first], return_index=True)
            self.known_pairs[slots], self.pair_fits[slots] = pair[first[one]], found[one]
        return fits

    def cut(self, longest: np.ndarray, here: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cut the words that begin at `here`: whether a piece ends before each place, and which.

        A word ends where no piece begins.
        """
        size = len(longest) + 1
        ends, dead = np.zeros(size, bool), np.zeros(size, bool)         # dead: no way leads on from here
        last, came = np.full(size, NONE), np.zeros(size, np.int64)
        piece = longest[here]
        while len(here) > FEW:
            there = here + self.sizes[piece]
            fits = ~dead[there] & self.follows(last[here], piece)
            new = there[fits]
            ends[new], last[new], came[new] = True, piece[fits], here[fits]
            failed = np.flatnonzero(~fits)
            back = here[failed]
            there[failed], following = back, longest[there]
            following[failed] = self.shorter[piece[failed]]
            stuck = following[failed] == NONE
            failed, back = failed[stuck], back[stuck]
            dead[back], ends[back] = True, False
            there[failed], following[failed] = came[back], last[back]
            last[back] = NONE
            more = following != NONE
            here, piece = there[more], following[more]
        views = [memoryview(x) for x in (longest, self.sizes, self.shorter, ends, dead, last, came)]
        for at, number in zip(here.tolist(), piece.tolist(), strict=True):
            self.cut_one(at, number, *views)
        return ends, last

    def cut_one(self, here: int, piece: int, longest: memoryview, sizes: memoryview, shorter: memoryview,
                ends: memoryview, dead: memoryview, last: memoryview, came: memoryview) -> None:
        """The same for what is left of one word."""
        while piece != NONE:
            there = here + sizes[piece]
            if not dead[there] and self.rules.follows(last[here], piece):
                ends[there], last[there], came[there] = True, piece, here
                here, piece = there, longest[there]
            elif (piece := shorter[piece]) == NONE:
                dead[here], ends[here] = True, False
                piece, last[here], here = last[here], NONE, came[here]

    def spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces, which are merged last and from the left."""
        longest = max(self.gaps)
        sizes, at = [1] * (count % longest), 0
        while at < len(sizes) - 1:
            if sizes[at] + sizes[at + 1] in self.gaps:
                sizes[at:at + 2] = [sizes[at] + sizes[at + 1]]
                at = 0
            else:
                at += 1
        return [self.gaps[longest]] * (count // longest) + [self.gaps[n] for n in sizes]

    def split(self, words: pa.StringArray) -> pa.ListArray:
        """Ids of each word; spaces stand only at its start."""
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), END)[0].as_py() + END
        letters = np.frombuffer(joined.replace(" ", GAP).encode("utf-32-le"), np.uint32)
        borders = np.cumsum(pc.utf8_length(words).to_numpy() + 1, dtype=np.int64)        # behind the END of each word
        longest = self.longest(self.codes[letters])
        gap = letters == ord(GAP)
        begins = longest != NONE
        begins[:-1] &= ~(gap[:-1] & gap[1:])                    # of several spaces, the last one belongs to the word
        begins[1:] &= ~begins[:-1]
        ends, last = self.cut(longest, np.flatnonzero(begins))
        self.join_spaces(gap, ends, last)
        ends[1:] |= longest == NONE
        ends[borders] = False
        places = np.flatnonzero(ends)
        ids, offsets = last[places], np.append(0, np.cumsum(ends)[borders])
        if len(other := np.flatnonzero(ids == NONE)):
            spelled, sizes = letters[places[other] - 1], np.ones(len(places), np.int64)
            sizes[other] += (spelled > 0x7F).astype(np.int64) + (spelled > 0x7FF) + (spelled > 0xFFFF)
            ids = np.repeat(ids, sizes)
            ids[ids == NONE] = self.bytes[np.frombuffer(spelled.tobytes().decode("utf-32-le").encode(), np.uint8)]
            offsets = np.append(0, np.cumsum(sizes))[offsets]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))

    def join_spaces(self, gap: np.ndarray, ends: np.ndarray, last: np.ndarray) -> None:
        """Put in the pieces of several spaces; the last one is among them unless a piece goes on behind it."""
        edges = np.flatnonzero(np.diff(gap, prepend=False, append=False)).reshape(-1, 2)
        starts, stops = edges[edges[:, 1] - edges[:, 0] > 1].T
        counts = stops - starts - ~ends[stops]
        for count in np.unique(counts).tolist():
            ids, own = np.array(self.spaces(count)), starts[counts == count]
            there = own[:, None] + np.cumsum(self.sizes[ids])
            ends[own + count] = False
            ends[there], last[there] = True, ids

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Ids of each text."""
        # A space stands before every text that is not empty.
        whole = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", pc.replace_substring(texts, GAP, " "), " "))
        _, offsets, data = whole.buffers()
        borders = np.frombuffer(offsets, np.int32)[:len(whole) + 1]
        if not borders[-1]:
            return pa.array([[]] * len(texts), pa.list_(pa.int32()))
        space = np.frombuffer(data, np.uint8)[:borders[-1]] == ord(" ")
        starts = space.copy()
        starts[1:] &= ~space[:-1]
        starts[borders[:-1][np.diff(borders) > 0]] = True
        begins = np.append(np.flatnonzero(starts), borders[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(begins) - 1, pa.py_buffer(begins), data).dictionary_encode()
        found = self.split(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(np.searchsorted(begins, borders))), found.values)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """The text of each list of ids, in UTF-8."""
        _, offsets, data = self.spelling.take(ids.values).buffers()
        borders = np.frombuffer(offsets, np.int32)[ids.offsets.to_numpy()]
        filled = np.diff(borders) > 0
        text = np.delete(np.frombuffer(data, np.uint8)[:borders[-1]], borders[:-1][filled])     # without the first space
        borders = borders - np.append(0, np.cumsum(filled)).astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(borders), pa.py_buffer(text)])


@cache
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_pieces(documents: DataFrame, model_file: str, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, `piece_ids`, `restored`) for every row; `restored` tells whether decoding gives the text back."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in text_slices(batches, max_bytes=BATCH_BYTES):
            texts = batch.column(0).cast(pa.string()).fill_null("")
            ids = own.encode(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), ids, pc.equal(own.decode(ids), texts.cast(pa.binary()))],
                names=[id_column, "piece_ids", "restored"])

    return documents.select(text_column, id_column).mapInArrow(
        encoded, f"`{id_column}` {dict(documents.dtypes)[id_column]}, piece_ids array<int>, restored boolean")
