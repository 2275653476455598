"""Pack token sequences into as few fixed-size sequences as possible.

Documents become tokens once. Longer ones than a sequence are cut. What matters
for packing is then only how many pieces there are of each length, a table with
at most one row per length. On it, Martello-Toth reduction fixes sets of up to
two pieces that dominate every alternative: a piece that nothing else fits
beside, a pair that fills a sequence exactly, and the largest partner where no
third piece fits. Best fit, longest pieces first, places the rest. Pieces are
numbered within their length in a distributed sort and look up their place.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import running_total, staged

END_OF_TEXT = 1
MOST_WORDS = 1_000_000
_PUNCTUATION = ".,!?;:#$%&*|"
_encoders: dict[str, WordEncoder] = {}


class WordEncoder(dict):
    """Tokens of texts by a vocabulary whose tokens never cross a space, with the tokens of each word kept.

    The tokenizer drops white space and cuts letters from punctuation before it
    merges, so a text's ids are those of its space-separated words in turn, and
    a word's are those of its letters and of the punctuation after them. Runs of
    Latin-1 letters need no more than lower case and the merges themselves; only
    other words take the tokenizer's whole, slower way. As a mapping, it numbers
    the words met so far.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.ids = array("I", [0])
        self.ends = array("q", [1])  # the tokens of word n lie between ends n and n + 1
        self._add("", [])

    def _add(self, word: str, ids: Iterable[int]) -> int:
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        self[word] = number = len(self.ends) - 2
        return number

    def _ids(self, word: str) -> array:
        number = self[word]
        return self.ids[self.ends[number] : self.ends[number + 1]]

    def __missing__(self, word: str) -> int:
        core = word.rstrip(_PUNCTUATION)
        if not core.isalpha() or max(core) > "\xff":
            return self._add(word, self.tokenizer.encode(word, add_special_tokens=False).ids)
        lower = core.lower()
        if lower != word:
            return self._add(word, self._ids(lower) + self._ids(word[len(core) :]))
        shown = word if word.isascii() else self.byte_level.pre_tokenize_str(word)[0][0]
        return self._add(word, [token.id for token in self.merges.tokenize(shown)])

    def encode(self, text: str) -> np.ndarray:
        if len(self) > MOST_WORDS:
            self.forget()
        numbers = np.array(list(map(self.__getitem__, text.replace("\n", " ").split(" "))))
        ends = np.frombuffer(self.ends, np.int64)
        start, stop = ends[numbers], ends[numbers + 1]
        total = np.cumsum(stop - start)
        return np.frombuffer(self.ids, np.uint32)[np.repeat(stop - total, stop - start) + np.arange(total[-1])]


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token pieces of every row: id, piece, start, length, ids_crc32 (of little-endian 32-bit ids).

    Each document's tokens end with id 1. ``tokenizer`` is the path of a
    vocabulary file of the ``tokenizers`` library on every machine. A NULL text
    counts as empty and gives one piece of length 1.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, WordEncoder(tokenizer))
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    found.append((row, piece, start, len(part), zlib.crc32(part.tobytes())))
            row, piece, start, length, crc = np.array(found, np.int64).reshape(-1, 5).T
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))]
            yield pa.RecordBatch.from_arrays(columns, names=[id_col, "piece", "start", "length", "ids_crc32"])

    id_type = dict(docs.dtypes)[id_col]
    plain = docs.select(id_col, text_col)
    return plain.mapInArrow(rows, f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long")


class Plan:
    """Where the pieces of each length go, in runs: a run puts ``each`` pieces into every sequence from ``first`` on."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = defaultdict(int, counts)
        self.given: dict[int, int] = defaultdict(int)
        self.capacity, self.sequences = capacity, 0
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, number of its first piece, first, each, offset
        self._reduce()
        self._best_fit()

    def _put(self, length: int, pieces: int, first: int, each: int, offset: int) -> None:
        self.runs.append((length, self.given[length], first, each, offset))
        self.given[length] += pieces
        self.left[length] -= pieces

    def _fix(self, lengths: tuple[int, ...], times: int) -> None:
        offset = 0
        for length in lengths:
            self._put(length, times, self.sequences, 1, offset)
            offset += length
        self.sequences += times

    def _reduce(self) -> None:
        for length in sorted(self.left, reverse=True):
            partner = self.capacity - length
            exact = self.left[length] // 2 if partner == length else min(self.left[length], self.left.get(partner, 0))
            if exact > 0:
                self._fix((length, partner), exact)
        changed = True
        while changed:
            changed = False
            lengths = sorted(k for k, n in self.left.items() if n > 0)
            for length in reversed(lengths):
                while self.left[length] > 0:
                    rest = [k for k in lengths[:3] if self.left[k] - (k == length) > 0]
                    room = self.capacity - length
                    if not rest or rest[0] > room:
                        self._fix((length,), self.left[length])
                        changed = True
                        break
                    second = rest[0] if self.left[rest[0]] - (rest[0] == length) > 1 else rest[1] if len(rest) > 1 else self.capacity
                    if rest[0] + second <= room:
                        break
                    partner = next(k for k in reversed(lengths[: bisect_left(lengths, room + 1)]) if self.left[k] - (k == length) > 0)
                    self._fix((length, partner), 1 if partner == length else min(self.left[length], self.left[partner]))
                    changed = True
                    lengths = [k for k in lengths if self.left[k] > 0]

    def _best_fit(self) -> None:
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room left: (first, count)
        rooms: list[int] = []

        def reopen(room: int, first: int, count: int) -> None:
            if count and room:
                if not open_runs[room]:
                    insort(rooms, room)
                open_runs[room].append((first, count))

        for length in sorted((k for k, n in self.left.items() if n > 0), reverse=True):
            while self.left[length] > 0:
                at = bisect_left(rooms, length)
                if at == len(rooms):
                    count = -(-self.left[length] // (self.capacity // length))
                    reopen(self.capacity, self.sequences, count)
                    self.sequences += count
                    continue
                room = rooms[at]
                first, count = open_runs[room].pop()
                if not open_runs[room]:
                    rooms.pop(at)
                each = room // length
                full = min(count, self.left[length] // each)
                if full:
                    self._put(length, full * each, first, each, self.capacity - room)
                    reopen(room - each * length, first, full)
                some = self.left[length] if full < count else 0
                if some:
                    self._put(length, some, first + full, some, self.capacity - room)
                    reopen(room - some * length, first + full, 1)
                reopen(room, first + full + bool(some), count - full - bool(some))


def pack(docs: DataFrame, tokenizer: str, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Give every token piece a sequence and an offset in it, without gaps from 0.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``.
    Repeated rows are packed as often as they occur.
    """
    pieces = staged(token_pieces(docs, tokenizer, capacity, id_col, text_col), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    runs = np.array(Plan(counts, capacity).runs, np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(runs)
    numbered = running_total(pieces, ["length"], [id_col, "piece", "ids_crc32"], F.lit(1), "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs[:, 0] << 48 | runs[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            run = runs[np.searchsorted(keys, length << 48 | number, "right") - 1]
            sequence, place_there = np.divmod(number - run[:, 1], run[:, 3])
            columns = [*batch.columns[:-1], pa.array(run[:, 2] + sequence), pa.array(run[:, 4] + place_there * length)]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return numbered.mapInArrow(place, f"{schema}, sequence_id long, offset long")
