"""Packs tokenised documents into training sequences of fixed length.

Every task tokenises its documents and packs them in groups: longest first into
the fullest sequence with room (best fit), then a local search exchanges pieces
between underfull sequences, each step raising the sum of squared fills, until
sequences run empty.  What is left underfull at the end of a group is packed once
more with the leftovers of other groups, so only a few sequences of the corpus
stay short.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.storage import run_folder, stored

# Splits text into the units that are encoded on their own.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Text that stands for one token of its own, numbered after the byte pairs.
END_OF_TEXT = "<|endoftext|>"
# White space that PATTERN takes as one unit: a run, without its last character if text follows.
SPACE = "[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_SPACE = re.compile(rf"(?<!{SPACE})(?:{SPACE}{{1000,}}+(?=\Z|{re.escape(END_OF_TEXT)})"
                        rf"|{SPACE}{{1000,}}(?={SPACE}))")
GROUP_TOKENS = 4_000_000
SCHEMA = ("doc_id long, piece int, start long, length long, ids binary, "
          "sequence_id long, offset long, underfull boolean")


@lru_cache(maxsize=2)
def _encodings(ranks: bytes) -> tuple[tiktoken.Encoding, tiktoken.Encoding]:
    """One for texts, and one that takes what it gets as a single unit."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    known = {base64.b64decode(t): int(r) for t, r in pairs}
    return (tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=known,
                              special_tokens={END_OF_TEXT: len(known)}),
            tiktoken.Encoding("unit", pat_str="(?s).+", mergeable_ranks=known, special_tokens={}))


def token_ids(ranks: bytes, text: str) -> np.ndarray:
    """Token ids of a whole text."""
    texts, unit = _encodings(ranks)
    encode = lambda part: texts.encode_to_numpy(part, allowed_special="all")
    try:
        return encode(text)
    except ValueError:  # a run of white space is too long for the pattern's look-ahead
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text):
            parts += [encode(text[at:run.start()]), unit.encode_to_numpy(run[0])]
            at = run.end()
        return np.concatenate([*parts, encode(text[at:])])


def two_between(pieces: list[tuple[int, int]], least: int, most: int) -> list[tuple[int, int]] | None:
    """Two pieces whose lengths add up to ``least`` to ``most`` tokens."""
    held = sorted(pieces)
    i, j = 0, len(held) - 1
    while i < j:
        both = held[i][0] + held[j][0]
        if least <= both <= most:
            return [held[i], held[j]]
        i, j = (i + 1, j) if both < least else (i, j - 1)
    return None


class Sequences:
    """Sequences of one group: their pieces, lengths and free room."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.pieces: list[list[tuple[int, int]]] = []  # (length, piece number)
        self.room: list[int] = []
        self.by_room: list[set[int]] = [set() for _ in range(capacity + 1)]
        self.rooms = 0  # bit r is set while some sequence has r tokens of room

    def _file(self, s: int, room: int) -> None:
        self.room[s] = room
        self.by_room[room].add(s)
        self.rooms |= 1 << room

    def change(self, s: int, gone: list, come: list) -> None:
        """Take ``gone`` out of sequence ``s`` and put ``come`` in."""
        room = self.room[s]
        self.by_room[room].discard(s)
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        for p in gone:
            self.pieces[s].remove(p)
        self.pieces[s].extend(come)
        self._file(s, room + sum(p[0] for p in gone) - sum(p[0] for p in come))

    def fullest_with(self, room: int, but: int = -1) -> int | None:
        """The fullest sequence, other than ``but``, with at least ``room`` free."""
        found = self.rooms >> room << room
        while found:
            r = (found & -found).bit_length() - 1
            for s in self.by_room[r]:
                if s != but:
                    return s
            found &= found - 1
        return None

    def add(self, piece: tuple[int, int]) -> None:
        """Best fit, or a new sequence."""
        s = self.fullest_with(piece[0])
        if s is None:
            s = len(self.pieces)
            self.pieces.append([])
            self.room.append(0)
            self._file(s, self.capacity)
        self.change(s, [], [piece])

    def _step(self, low: int, others: list[int]) -> bool:
        """Move or exchange one piece of sequence ``low`` to fill a fuller one."""
        for p in sorted(self.pieces[low], reverse=True):
            s = self.fullest_with(p[0], low)
            if s is not None and self.room[s] < self.capacity:
                self.change(low, [p], [])
                self.change(s, [], [p])
                return True
        for p in sorted(self.pieces[low], reverse=True):
            for s in others:
                room = self.room[s]
                if s == low or not 0 < room <= self.room[low]:
                    continue
                held = self.pieces[s]
                out = max(([q] for q in held if 0 < p[0] - q[0] <= room),
                          key=lambda x: p[0] - x[0][0], default=None)
                if out is None:
                    out = two_between(held, p[0] - room, p[0] - 1)
                if out:
                    self.change(low, [p], out)
                    self.change(s, out, [p])
                    return True
        return False

    def improve(self, effort: int = 300) -> None:
        """Empty the least filled sequences into the others.

        A step is tried against the ``effort`` emptiest sequences, then against all other
        underfull ones; the search ends when the emptiest sequence can't give anything away.
        """
        for _ in range(len(self.pieces)):
            under = sorted((s for r in range(1, self.capacity) for s in self.by_room[r]),
                           key=lambda s: -self.room[s])
            if len(under) < 2 or sum(self.room[s] for s in under) < self.capacity:
                return  # the free room of all is less than one sequence
            low = under[0]
            while self.pieces[low] and (self._step(low, under[1:effort + 1])
                                        or self._step(low, under[effort + 1:])):
                pass
            if self.pieces[low]:
                return


def _placed(lengths: list[int], capacity: int) -> list[tuple[int, int, int, bool]]:
    """Per piece: its sequence, its offset there, and whether that is underfull."""
    packed = Sequences(capacity)
    for n, i in sorted(((n, i) for i, n in enumerate(lengths)), reverse=True):
        packed.add((n, i))
    packed.improve()
    out: list = [None] * len(lengths)
    for s, pieces in enumerate(packed.pieces):
        offset = 0
        for n, i in pieces:
            out[i] = (s, offset, packed.room[s] > 0)
            offset += n
    return out


def _batch(pieces: list[tuple], capacity: int, first: int) -> pa.RecordBatch:
    placed = _placed([p[3] for p in pieces], capacity)
    columns = [*zip(*pieces), *zip(*[(first + s, at, under) for s, at, under in placed])]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(),
             pa.int64(), pa.int64(), pa.bool_()]
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _packed(rows: Iterator[tuple], capacity: int, salt: int) -> Iterator[pa.RecordBatch]:
    """Pack a stream of pieces group by group, with sequence ids of this task."""
    first = (2 * TaskContext.get().partitionId() + salt) << 36
    group, tokens = [], 0
    for piece in rows:
        group.append(piece)
        tokens += piece[3]
        if tokens >= GROUP_TOKENS:
            yield _batch(group, capacity, first)
            first += len(group)
            group, tokens = [], 0
    if group:
        yield _batch(group, capacity, first)


def pack_documents(docs: DataFrame, ranks_path: str | None = None, capacity: int = 1024,
                   end_id: int = 2) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into few sequences.

    A document is the token ids of its text and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Documents longer than ``capacity`` are cut into full pieces after a
    first piece that takes the rest.  ``<|endoftext|>`` in a text is one token.  ``ranks_path`` is a byte-pair rank file in tiktoken's
    format, by default ``byte_bpe_50k.tiktoken`` in ``$TOKENIZER_DIR``.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``sequence_id`` and
    ``offset`` in that sequence.  Repeated rows and null ids are packed like any other row;
    an empty table gives no rows.
    """
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"],
                                         "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = np.append(token_ids(ranks, text.as_py() or ""), end_id).astype("<u4")
                start, end, piece = 0, len(ids) % capacity or capacity, 0
                while start < len(ids):
                    yield doc, piece, start, end - start, ids[start:end].tobytes()
                    start, end, piece = end, end + capacity, piece + 1

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[batch.column(i).to_pylist() for i in range(5)])

    folder = run_folder(docs.sparkSession, "packing")
    first = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda b: _packed(pieces(b), capacity, 0), SCHEMA)
    first = stored(first, folder, "first")
    left = first.where("underfull")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    second = stored(left.repartition(tokens // GROUP_TOKENS + 1).mapInArrow(
        lambda b: _packed(again(b), capacity, 1), SCHEMA), folder, "second")
    return first.where("NOT underfull").union(second).drop("underfull")
