"""Packing of tokenised documents into sequences of one length."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


#: A full stop or comma that ends a word of letters; it is a piece of its own.
_STOP = re.compile(rb"(?<=[a-z])([.,])(?=[ \t-\r]|\Z)")


class WordIds(dict):
    """Token ids of white-space-separated words, as little-endian unsigned 32-bit
    numbers. Right for tokenizers that drop white space and case and never join
    letters with anything else. Forgets all words once it holds ``most``."""

    def __init__(self, content: bytes, most: int = 500_000):
        self.tokenizer = Tokenizer.from_buffer(content)
        self.most = most
        self.letters: dict[str, str] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        text = word.decode()
        if text.isalpha() and max(text) < "\u0130":  # Latin letters are one piece: ask the model directly
            text = text.lower()
            for c in text:
                if c not in self.letters:
                    self.letters[c] = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
            ids = [t.id for t in self.tokenizer.model.tokenize("".join([self.letters[c] for c in text]))]
        elif text[-1] in ".," and text[:-1].isalpha():
            return self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[word] = packed = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def of(self, text: bytes) -> bytes:
        """The ids of a whole text."""
        return b"".join([self[word] for word in _STOP.sub(rb" \1", text.lower()).split()])


@lru_cache(1)
def _word_ids(content: bytes) -> WordIds:
    return WordIds(content)


class OpenSequences:
    """Sequences that still have room, found by best fit.

    A segment tree over the possible remaining capacities marks where an open
    sequence exists, so the tightest one for a piece is found in as many steps
    as the capacity has bits.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(self.leaves)]

    def _mark(self, room: int, open_: int) -> None:
        node = room + self.leaves
        self.tree[node] = open_
        while node > 1:
            node >>= 1
            self.tree[node] = self.tree[2 * node] | self.tree[2 * node + 1]

    def put(self, sequence: int, room: int) -> None:
        if room:
            self.at[room].append(sequence)
            if len(self.at[room]) == 1:
                self._mark(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``length``, and that room."""
        node = length + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.at[room].pop()
        if not self.at[room]:
            self._mark(room, 0)
        return sequence, room


def best_fit(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Best-fit decreasing: for each length (1 to ``window``) its sequence,
    counted from 0, and its offset there."""
    open_, places, used = OpenSequences(window), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        sequence, room = open_.take(lengths[i]) or (used, window)
        used += room == window
        places[i] = sequence, window - room
        open_.put(sequence, room - lengths[i])
    return places


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, group_tokens: int = 16_000_000
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text`` (null: empty). A document's tokens are
    the ids that the file ``tokenizer`` (of the tokenizers library, word by word)
    gives for its text, then ``end_id``. Documents longer than the window are
    first cut into full windows; these, and the rest of every document, are
    packed by best-fit decreasing. Rests are packed together as they lie in an
    input partition, up to ``group_tokens`` at a time, which bounds the memory of
    a task; nothing is shuffled and no document is left out.

    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id``, ``offset`` (of the piece in its sequence). Other columns of
    ``docs`` are not carried over.
    """
    with open(tokenizer, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(content.value)
        end = struct.pack("<I", end_id)
        sequence, rests, held = TaskContext.get().partitionId() << 32, [], 0
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        def pack_rests() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            places = best_fit([len(r[2]) // 4 for r in rests], window)
            rows = [
                (doc, start, len(ids) // 4, ids, total, sequence + number, offset)
                for (doc, start, ids, total), (number, offset) in zip(rests, places)
            ]
            sequence += 1 + max((number for number, _ in places), default=-1)
            for i in range(0, len(rows), 2048):
                yield batch(rows[i : i + 2048])

        for texts in batches:
            id_type, full = texts.column(0).type, []
            # Bytes split at ASCII white space only, as the tokenizer's words may hold other kinds.
            for doc, text in zip(texts.column(0).to_pylist(), texts.column(1).cast(pa.binary()).to_pylist()):
                ids = words.of(text or b"") + end
                total, cut = len(ids) // 4, 0
                for cut in range(window, total + 1, window):
                    full.append((doc, cut - window, window, ids[4 * (cut - window) : 4 * cut], total, sequence, 0))
                    sequence += 1
                    if len(full) == 2048:
                        yield batch(full)
                        full = []
                if cut < total:
                    rests.append((doc, cut, ids[4 * cut :], total))
                    held += total - cut
                if held >= group_tokens:
                    yield from pack_rests()
                    rests, held = [], 0
            if full:
                yield batch(full)
        yield from pack_rests()

    return docs.select("doc_id", "text").mapInArrow(packed, f"doc_id {kind}, {PIECES}")
