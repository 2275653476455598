"""Byte-level BPE by longest matches and backtracking, with the ids that merging gives.

Merging joins the adjacent pair of lowest rank again and again. Its result is
the one sequence of tokens in which no two neighbours would have merged across
their border. So a piece is encoded from left to right: take the longest token
that starts here and fits its left neighbour; if none does, go back and take a
shorter one before. An automaton over the bytes, mapped to the first 256
characters, finds all tokens in a piece in one pass. Which tokens fit, and the
ids of pieces seen before, are remembered, so time grows with the text alone,
however long a run without white space is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: Contractions, words, numbers and signs, each with a leading space, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 1 << 18
REMEMBERED_PAIRS = 1 << 20
NONE = -1


class Pieces(dict[str, list[int]]):
    """Ids of pieces by their text; a new one is encoded, and remembered unless it is long.

    When full, the pieces move to ``before``, and those used again come back.
    """

    def __init__(self, vocabulary: BytePairs):
        super().__init__()
        self.vocabulary = vocabulary
        self.before: dict[str, list[int]] = {}

    def __missing__(self, piece: str) -> list[int]:
        ids = self.before.get(piece) or self.vocabulary.encode_piece(piece.encode())
        if len(piece) < 64:
            if len(self) >= REMEMBERED_PIECES:
                self.before = dict(self)
                self.clear()
            self[piece] = ids
        return ids


class BytePairs:
    """A vocabulary of byte strings by rank; a lower rank merges first."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.split = regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.halves = cache(self._halves)
        self.shorter = cache(self._shorter)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces = Pieces(self)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte or a token that no merge makes."""
        parts = [self.tokens[token][i : i + 1] for i in range(len(self.tokens[token]))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank == len(self.ranks):
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _shorter(self, token: int) -> int:
        """The longest other token that this one begins with."""
        text = self.tokens[token]
        return next((self.ranks[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.ranks), NONE)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that lie at one end of this token while it is built, each with the rank of the merge that ends it."""
        edge, ends = [], float("inf")
        while True:
            edge.append((token, ends))
            halves = self.halves(token)
            if not halves:
                return edge
            token, ends = halves[side], token

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both gives just these two tokens; with nothing to the left, whether it gives ``right``."""
        if len(self.tokens[right]) > 1 and self.halves(right) is None:
            return False
        for a, a_ends in self._edge(left, 1) if left != NONE else []:
            for b, b_ends in self._edge(right, 0):
                across = self.ranks.get(self.tokens[a] + self.tokens[b])
                # Equal merges happen from left to right, so one that ends b comes after the one across.
                if across is not None and across < a_ends and across <= b_ends:
                    return False
        return True

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [NONE] * (len(piece) + 1)
        for end, (token, length) in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - length] = token
        if len(self.pairs) >= REMEMBERED_PAIRS:
            self.pairs.clear()
        found, pairs, sizes = [NONE], self.pairs, self.sizes
        blocked = bytearray(len(piece) + 1)
        at, token = 0, longest[0]
        while at < len(piece):
            while token != NONE:
                pair = found[-1], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.fit(*pair)
                if fits and not blocked[at + sizes[token]]:
                    break
                token = self.shorter(token)
            if token != NONE:
                found.append(token)
                at += sizes[token]
                token = longest[at]
            elif at:
                blocked[at] = 1
                token = found.pop()
                at -= sizes[token]
                token = self.shorter(token)
            else:
                raise ValueError("the vocabulary lacks a byte of the text")
        return found[1:]

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; each match of the split pattern is encoded by itself."""
        return np.fromiter(chain.from_iterable(map(self.pieces.__getitem__, self.split.findall(text))), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks from a file with a Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@cache
def vocabulary(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def encode_texts(docs: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Add ``ids``: the token ids of each whole text by the rank file at ``path``, which every machine must have.

    An empty or NULL text has no ids. No special tokens are added or looked
    for. Other columns and repeated rows stay, but for an earlier ``ids``.
    """
    docs = docs.drop("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [vocabulary(path).encode(text.as_py() or "") for text in batch.column(text_col)]
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*parts, np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return docs.mapInArrow(run, StructType([*docs.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``: the bytes of each list of ids; none for an empty or NULL list. An unknown id is an error."""
    encoded = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(ids_col)
            known = lists.fill_null([])
            ends = known.offsets.to_numpy()
            ids = known.values.to_numpy(zero_copy_only=False)
            texts = [vocabulary(path).decode(ids[start:end].tolist()) for start, end in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", BinaryType())]))
