"""Encoding of texts into subword pieces that know where they came from."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

#: Stands for white space in pieces.
MARK = "▁"
PAIR = struct.Struct("<ii")
PIECES = "ids array<int>, starts array<int>, ends array<int>, decoded string"


class CharacterMap:
    """The normalisation rules compiled into a model: texts to replace, and by what.

    They are stored as a double-array trie over UTF-8 bytes, in 32-bit units, then
    the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]
        #: Matches where some rule may begin; all between is copied.
        firsts = [b for b in range(1, 256) if self.units and self._step(self._base(0), b) is not None]
        self.first = re.compile(b"[" + re.escape(bytes(firsts)) + b"]") if firsts else None

    def _base(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest rule that fits at a position."""
        found, base = None, self._base(0)
        for i in range(at, len(text)):
            node = self._step(base, text[i])
            if node is None:
                break
            base = self._base(node)
            if self.units[node] >> 8 & 1:
                value = self.units[base] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[value : self.replacements.index(b"\0", value)]
        return found


def _character_end(text: bytes, at: int) -> int:
    at += 1
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return at


class PieceEncoder:
    """Encodes and decodes as the model's own library does, and projects every piece
    to the bytes of the text that it stands for.

    A text is normalised here, by the longest rule that fits at each position, with a
    note of each byte's origin. The library then segments the normalised text word by
    word, which gives the same pieces as long as none reaches over a space into the
    next word; a model with such pieces gets whole texts. Words are remembered until
    there are ``most``.
    """

    def __init__(self, model: bytes, most: int = 300_000, part: int = 1 << 20):
        proto = ModelProto.FromString(model)
        self.rules, self.most, self.part = proto.normalizer_spec, most, part
        kinds = ModelProto.SentencePiece
        if (proto.trainer_spec.treat_whitespace_as_suffix or not self.rules.escape_whitespaces
                or any(p.type == kinds.USER_DEFINED for p in proto.pieces)):
            raise ValueError("models with blanks behind words or with symbols of their own are not supported")
        self.map = CharacterMap(self.rules.precompiled_charsmap)
        self.library = SentencePieceProcessor(model_proto=model)
        self.squeezed = self.rules.remove_extra_whitespaces
        own = ModelProto.FromString(model)
        own.normalizer_spec.Clear()
        own.normalizer_spec.name = "identity"
        own.normalizer_spec.add_dummy_prefix = own.normalizer_spec.remove_extra_whitespaces = False
        self.segmenter = SentencePieceProcessor(model_proto=own.SerializeToString())
        self.unknown = self.segmenter.unk_id()
        self.pairs = [
            PAIR.pack(i, 1 if p.type == kinds.BYTE else len(p.piece.replace(MARK, " ").encode()))
            for i, p in enumerate(proto.pieces)
        ]
        texts = [p.piece for p in proto.pieces if p.type not in (kinds.BYTE, kinds.CONTROL, kinds.UNKNOWN)]
        apart = MARK in texts and not any(re.search(f"[^{MARK}]{MARK}", t) for t in texts)
        self.word = re.compile(rb" *[^ ]+| +" if apart else rb"(?s).+")
        self.words: dict[bytes, bytes] = {}

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray | None, int]:
        """The normalised text; for each of its bytes, and its end, the byte of ``text``
        it comes from; and the number of bytes put in front. Without origins (None),
        nothing but these has changed."""
        front = b" " if self.rules.add_dummy_prefix and text else b""
        if self.map.first is None and not self.squeezed:
            return front + text, None, len(front)
        out, origin, at = bytearray(), [], 0
        while at < len(text):
            rule = self.map.longest(text, at) if self.map.first else None
            if rule:
                end, new = at + rule[0], rule[1]
                out += new
                origin += [at] * len(new)
            else:
                start = _character_end(text, at)
                found = self.map.first.search(text, start) if self.map.first else None
                end = found.start() if found else len(text)
                out += text[at:end]
                origin += range(at, end)
            at = end
        new, origins = bytes(out), np.array([*origin, len(text)])
        if self.squeezed:
            codes = np.frombuffer(new, np.uint8)
            letters = codes != 32
            end = len(new.rstrip(b" "))
            stays = letters.copy()
            stays[1:end] |= letters[: max(end - 1, 0)]  # the first of the blanks between two words
            new, origins = codes[stays].tobytes(), np.append(origins[:-1][stays], origins[end])
        front = front if new else b""
        return front + new, np.append(np.full(len(front), origins[0]), origins), len(front)

    def _blanks(self, text: bytes, origins: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Marks of white space that stood in the text itself, as blanks, which become
        such marks too."""
        codes, stays = np.frombuffer(text, np.uint8).copy(), np.ones(len(text) + 1, bool)
        at = np.array([m.start() for m in re.finditer(MARK.encode(), text)])
        codes[at], stays[at + 1], stays[at + 2] = 32, False, False
        text, origins = codes[stays[:-1]].tobytes(), origins[stays]
        end = len(text.rstrip(b" ")) if self.squeezed else len(text)
        return text[:end], origins[: end + 1]

    def _segment(self, word: bytes) -> bytes:
        """Ids and lengths in bytes of a word's pieces, as pairs of 32-bit numbers."""
        text = word.decode()
        ids = self.segmenter.encode(text)
        pairs = [self.pairs[i] for i in ids]
        if self.unknown in ids:
            surfaces = self.segmenter.encode(text, out_type=str)
            pairs = [PAIR.pack(i, len(p.replace(MARK, " ").encode())) if i == self.unknown else pair
                     for i, p, pair in zip(ids, surfaces, pairs)]
        found = b"".join(pairs)
        if len(word) <= 64:
            if len(self.words) >= self.most:
                self.words.clear()
            self.words[word] = found
        return found

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of a text's pieces, and where each starts and ends in it, in bytes."""
        new, origins, front = self.normalise(text)
        if MARK.encode() in new:
            if origins is None:
                origins = np.maximum(np.arange(len(new) + 1) - front, 0)
            new, origins = self._blanks(new, origins)
        known = self.words.get
        pairs = np.frombuffer(b"".join([known(w) or self._segment(w) for w in self.word.findall(new)]), "<i4")
        ids, ends = pairs[::2], np.cumsum(pairs[1::2], dtype=np.int64)
        starts = ends - pairs[1::2]
        if origins is None:
            return ids, np.maximum(starts - front, 0), ends - front
        return ids, origins[starts], origins[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The library's text for the ids, decoded in parts, which end before a word's
        first piece, so the memory this takes doesn't grow with the text."""
        if len(ids) <= self.part:
            return self.library.decode(ids.tolist())
        parts, at = [], 0
        while at < len(ids):
            end = at + self.part
            while end < len(ids) and not self._begins_word(ids, end):
                end += 1
            # Only the first word of a text loses its blank.
            parts.append((" " if at and (self.rules.add_dummy_prefix or self.squeezed) else "") + self.library.decode(ids[at:end].tolist()))
            at = end
        return "".join(parts)

    def _begins_word(self, ids: np.ndarray, at: int) -> bool:
        before, piece = (self.library.id_to_piece(int(i)) for i in ids[at - 1 : at + 1])
        return piece[0] == MARK and piece[1:2] not in ("", MARK) and before[-1] != MARK


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """Encode every whole text with a model file of the sentencepiece library, without
    marks of begin and end, and decode it again.

    ``docs`` has ``doc_id`` and ``text``; null counts as empty, and bytes that are no
    UTF-8 are taken for U+FFFD first. Returns ``doc_id`` with ``ids``, the pieces; ``starts`` and
    ``ends``, the bytes of the original text that each stands for (a piece for one
    byte of a character has that byte); and ``decoded``. Empty texts have no pieces.
    Repeated rows give repeated results; other columns are not carried over. No row
    depends on another, so nothing is shuffled.
    """
    with open(model, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "ids", "starts", "ends", "decoded"]

    def lists(parts: list[np.ndarray]) -> pa.Array:
        offsets = np.cumsum([0, *map(len, parts)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for batch in batches:
            texts, rows, first, held = batch.column(1).cast(pa.binary()), [], 0, 0
            for i, text in enumerate(texts, 1):
                ids, starts, ends = encoder.encode(text.as_py())
                rows.append((ids, starts, ends, encoder.decode(ids)))
                held += len(ids)
                if held > 500_000 or i == len(texts):
                    *numbers, decoded = zip(*rows)
                    columns = [batch.column(0).slice(first, i - first), *map(lists, numbers), pa.array(decoded, pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names)
                    rows, first, held = [], i, 0

    texts = F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
    return docs.select("doc_id", texts).mapInArrow(encoded, f"doc_id {kind}, {PIECES}")
