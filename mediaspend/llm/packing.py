"""Sequence packing: tokenised documents placed into windows by sums of squares."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mediaspend.llm.common import text_or_empty

PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"


class TokenCache(dict):
    """Token ids (little-endian, 4 bytes each) of space-separated chunks of text.

    For tokenizers that drop white space, a text's ids are its chunks' ids in
    a row.  Forgets all chunks beyond ``most``, which bounds its memory.
    """

    def __init__(self, tokenizer: str, most: int = 600_000):
        self.tokenizer, self.most = Tokenizer.from_str(tokenizer), most
        self[""] = b""
        self.separator = next(iter(sorted(self.tokenizer.get_added_tokens_decoder().items())), None)
        normal = self.tokenizer.normalizer
        self.ignores_case = bool(normal) and normal.normalize_str("A") == "a"
        self.model, self.spelling = self.tokenizer.model, self._spelling()
        self.letters = {chr(letter) for letter in self.spelling}

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            chunks = text.replace("\n", " ").split(" ")
            if new := [chunk for chunk in set(chunks) if chunk not in self]:
                if len(self) + 2 * len(new) > self.most:
                    self.clear()
                    self[""] = b""
                    new = list(set(chunks))
                parts = {chunk: self._parts(chunk) for chunk in new}
                unknown = []
                for part in {part for pair in parts.values() for part in pair}:
                    if part in self:
                        continue
                    if self.letters.issuperset(part):
                        tokens = self.model.tokenize(part.translate(self.spelling))
                        self[part] = array("I", [token.id for token in tokens]).tobytes()
                    else:
                        unknown.append(part)
                for at in range(0, len(unknown), 100):
                    self._learn(unknown[at:at + 100])
                for chunk, (word, signs) in parts.items():
                    self[chunk] = self[word] + self[signs]
            yield b"".join(map(self.__getitem__, chunks))

    def _parts(self, chunk: str) -> tuple[str, str]:
        """A plain word and the signs after it, which are never one token; else the chunk."""
        word = chunk.rstrip(SIGNS)
        signs = chunk[len(word):]
        if self.ignores_case:
            word = word.lower()
        if word.isascii() and word.isalnum() or word and self.letters.issuperset(word):
            return word, signs
        return chunk, ""

    def _spelling(self) -> dict[int, str]:
        """How the model spells Latin letters that are neither normalised nor divided.

        Words of these letters alone can go straight to the model.  Empty if
        the tokenizer treats a run of them otherwise than letter by letter.
        """
        normal, divide = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        letters = [letter for letter in map(chr, range(0x250))
                   if letter.isalpha() and (not normal or normal.normalize_str(letter) == letter)]
        if not divide or not letters:
            return {}
        spelled = ["".join(part for part, _ in divide.pre_tokenize_str(letter)) for letter in letters]
        whole = [part for part, _ in divide.pre_tokenize_str("".join(letters))]
        return str.maketrans(dict(zip(letters, spelled))) if whole == ["".join(spelled)] else {}

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks in one call, kept apart by a special token."""
        if self.separator and len(chunks) > 1:
            number, token = self.separator
            ids = self._encode(token.content.join(chunks))
            ends = np.flatnonzero(ids == number)
            if len(ends) == len(chunks) - 1:
                for chunk, start, end in zip(chunks, (0, *(ends + 1)), (*ends, len(ids))):
                    self[chunk] = ids[start:end].tobytes()
                return
        for chunk in chunks:
            self[chunk] = self._encode(chunk).tobytes()

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")


@lru_cache(maxsize=1)
def token_cache(tokenizer: str) -> TokenCache:
    """The cache that all tasks of one Python worker share."""
    return TokenCache(tokenizer)


class Piece(NamedTuple):
    doc_id: object
    start: int
    ids: bytes
    doc_tokens: int

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:4 * tokens]),
                self._replace(start=self.start + tokens, ids=self.ids[4 * tokens:]))


class Packer:
    """Places pieces online, each where the sum of squares grows least.

    ``levels[f]`` counts the open windows filled with ``f`` tokens.  A piece
    goes to the fill level for which the sum of the squared counts is smallest
    afterwards (a new window is level 0, a full one leaves the array).  That
    keeps windows of every fill at hand, so gaps of every size find a piece.
    """

    def __init__(self, capacity: int, most_open: int = 2048):
        self.capacity, self.most_open = capacity, most_open
        self.levels = np.zeros(capacity + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.n_open = 0

    def place(self, piece: Piece) -> list[list[Piece]]:
        """Place a piece no longer than a window; returns windows that are full."""
        size = len(piece.ids) // 4
        before = self.levels[:self.capacity + 1 - size]
        growth = self.levels[size:] - before + 1
        growth[0] = self.levels[size] + 1  # a new window takes none away
        growth[-1] -= self.levels[-1] + 1  # a full one adds none
        growth[1:][before[1:] == 0] = np.iinfo(np.int64).max
        level = len(growth) - 1 - int(growth[::-1].argmin())
        window = self._take(level) if level else []
        window.append(piece)
        full = self._put(window, level + size)
        return full + (self.pour() if self.n_open > self.most_open else [])

    def pour(self) -> list[list[Piece]]:
        """Fill the fullest open windows from the emptiest, cutting pieces; at most one stays open."""
        left = [(level, window) for level in sorted(self.open) for window in self.open[level]]
        self.levels[:], self.open, self.n_open = 0, {}, 0
        full = []
        spare: list[Piece] = []
        while left:
            level, window = left.pop()
            while level < self.capacity:
                if not spare:
                    if not left:
                        break
                    spare = left.pop(0)[1]
                piece = spare.pop()
                if len(piece.ids) // 4 > self.capacity - level:
                    piece, rest = piece.cut(self.capacity - level)
                    spare.append(rest)
                window.append(piece)
                level += len(piece.ids) // 4
            full += self._put(window, level)
        if spare:
            full += self._put(spare, sum(len(piece.ids) // 4 for piece in spare))
            return full + (self.pour() if self.n_open > 1 else [])
        return full

    def finish(self) -> list[list[Piece]]:
        """Close all windows; the last one is divided at powers of two, which need no padding."""
        closed = self.pour()
        for window in [window for windows in self.open.values() for window in windows]:
            tokens = sum(len(piece.ids) // 4 for piece in window)
            while tokens:
                part, room = [], 1 << (tokens.bit_length() - 1)
                tokens -= room
                while room:
                    piece = window.pop(0)
                    if len(piece.ids) // 4 > room:
                        piece, rest = piece.cut(room)
                        window.insert(0, rest)
                    part.append(piece)
                    room -= len(piece.ids) // 4
                closed.append(part)
        return closed

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, window: list[Piece], level: int) -> list[list[Piece]]:
        if level == self.capacity:
            return [window]
        self.levels[level] += 1
        self.n_open += 1
        self.open.setdefault(level, []).append(window)
        return []


def pack(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of ``capacity`` tokens.

    Each document's ids end with ``end_id``.  Whole windows are cut off long
    documents; the rests are packed by :class:`Packer` within each partition,
    in one pass and bounded memory, without a shuffle.  At the end of a
    partition the gaps are filled by cutting pieces, so every sequence is
    either full or, at most twelve per partition, a power of two long.

    ``tokenizer_path`` (default: ``word_bpe_49k.json`` in ``TOKENIZER_DIR``)
    names a tokenizer that drops white space; its file is read once and sent to
    the tasks.  Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (unsigned little-endian
    32-bit), ``doc_tokens`` (ids of the document), ``sequence_id`` and
    ``offset`` in the sequence.  NULL and empty texts consist of ``end_id``
    alone; repeated rows are packed as often as they occur.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select("doc_id", text_or_empty("text").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    end = array("I", [end_id]).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, packer = token_cache(tokenizer.value), Packer(capacity)
        sequence = TaskContext.get().partitionId() << 32
        schema = None

        def rows_of(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            columns: list[list] = [[] for _ in schema]
            for window in windows:
                offset = 0
                for piece in window:
                    length = len(piece.ids) // 4
                    for column, value in zip(columns, (piece.doc_id, piece.start, length, piece.ids,
                                                       piece.doc_tokens, sequence, offset)):
                        column.append(value)
                    offset += length
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)

        for batch in batches:
            schema = schema or pa.schema([
                pa.field("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("length", pa.int64()),
                ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
            done: list[list[Piece]] = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), cache.ids(batch.column("text").to_pylist())):
                rest = Piece(doc_id, 0, ids + end, len(ids) // 4 + 1)
                while len(rest.ids) >= 4 * capacity:
                    whole, rest = rest.cut(capacity)
                    done.append([whole])
                if rest.ids:
                    done += packer.place(rest)
                if len(done) >= 500:
                    yield rows_of(done)
                    done = []
            yield rows_of(done)
        if schema:
            yield rows_of(packer.finish())

    return rows.mapInArrow(packed, f"doc_id {id_type}, {PIECES}")
