"""Ranked search for short texts in a corpus that has no index."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import keep

_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of UTF-8 with A-Z in lower case and all that ends a term as a blank.
_TERMS = bytes.maketrans(
    _SEPARATORS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_SEPARATORS) + b"abcdefghijklmnopqrstuvwxyz"
)


class TermCounter:
    """Counts given terms in texts, all in one pass over each text.

    The terms are joined into one Aho-Corasick automaton, each with a blank at both
    ends, so only whole terms are found. Terms are bytes of UTF-8; the automaton sees
    each byte as one character.
    """

    def __init__(self, terms: list[bytes], part: int = 1 << 20):
        self.terms, self.part = terms, part
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, np.ndarray]:
        """How many terms of any kind a text has, and how often each given one occurs.
        Long texts are searched in parts that end between terms."""
        text, length, start = b" %b " % text.translate(_TERMS), 0, 0
        found = np.zeros(len(self.terms), np.int64)
        while start < len(text) - 1:
            end = text.find(b" ", start + self.part)
            part = text[start : end + 1 if end >= 0 else len(text)]
            length += len(part.split())
            if self.terms:
                hits = map(itemgetter(1), self.automaton.iter(part.decode("latin-1")))
                found += np.bincount(np.fromiter(hits, np.int64), minlength=len(found))
            start += len(part) - 1
        return length, found


def _item_blocks(items: DataFrame, most_bytes: int) -> Iterator[list[tuple[object, Counter]]]:
    """Items with their term counts, in blocks of at most so many bytes of text, but
    at least one item. Rows that share an id are one item."""
    block, held = [], 0
    rows = items.select("item_id", "text").orderBy("item_id").toLocalIterator()
    for item, own in groupby(rows, itemgetter("item_id")):
        terms: Counter = Counter()
        for row in own:
            terms.update((row["text"] or "").encode().translate(_TERMS).split())
        size = sum(map(len, terms))
        if block and held + size > most_bytes:
            yield block
            block, held = [], 0
        block.append((item, terms))
        held += size
    if block:
        yield block


def _statistics(docs: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with any terms, the terms they have, and the documents that hold each
    of the given terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(shared.value)
        holding, filled, total = np.zeros(len(counter.terms), np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                length, found = counter.count(text.as_py() or b"")
                holding += found > 0
                filled += length > 0
                total += length
        numbers = np.array([filled, total, *holding])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-2, len(holding))), pa.array(numbers)], ["term", "n"])

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = np.zeros(len(terms) + 2, np.int64)
    for row in sums.toLocalIterator():
        found[row["term"]] = row["n"]
    return int(found[-2]), int(found[-1]), found[:-2]


def _best_of_block(docs: DataFrame, block: list[tuple[object, Counter]], k: int, item_type: str) -> DataFrame:
    """For each item of a block the best documents of every partition."""
    terms = sorted(set().union(*[counts for _, counts in block]))
    filled, total, holding = _statistics(docs, terms)
    weights = [math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for n in holding.tolist()]
    place = {term: i for i, term in enumerate(terms)}
    wanted = np.zeros((len(terms), len(block)), np.int64)
    for i, (_, counts) in enumerate(block):
        for term, n in counts.items():
            wanted[place[term], i] = n * weights[place[term]]
    # Sums of whole numbers below 2**53 are exact in doubles, whose products are fast.
    exact = wanted.sum(axis=0).max(initial=0) * 1_000_000 < 1 << 53
    shared = docs.sparkSession.sparkContext.broadcast((terms, wanted.astype(float) if exact else wanted))
    ids = [item for item, _ in block]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def order(found: tuple) -> tuple:
        return -found[0], found[1] is not None, found[1]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, wanted = shared.value
        counter = TermCounter(terms)
        kept: list[list[tuple]] = [[] for _ in ids]
        least = np.ones(len(ids))
        names, rows, id_type = [], [], None

        def merge() -> None:
            scores = np.array(rows, wanted.dtype) @ wanted
            better = scores >= least
            for i in np.flatnonzero(better.any(axis=0)):
                new = [(int(scores[j, i]), names[j]) for j in np.flatnonzero(better[:, i])]
                kept[i] = sorted(kept[i] + new, key=order)[:k]
                if len(kept[i]) == k:
                    least[i] = max(1, kept[i][-1][0])
            names.clear()
            rows.clear()

        for batch in batches:
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                length, found = counter.count(text.as_py() or b"")
                if length:
                    middle = 75 + 25 * length * filled // total
                    names.append(doc.as_py())
                    rows.append(1_000_000_000 * found // (1000 * found + 12 * middle))
                    if len(rows) * len(terms) >= 1 << 20:
                        merge()
        if rows:
            merge()
        found = [(i, doc, score) for i, own in enumerate(kept) for score, doc in own]
        if found:
            numbers, found_in, scores = zip(*found)
            columns = [pa.array(numbers, pa.int32()), pa.array(found_in, id_type), pa.array(scores, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["number", "doc_id", "score"])

    found = docs.select("doc_id", "text").mapInArrow(best, f"number int, doc_id {kind}, score long")
    items = docs.sparkSession.createDataFrame(list(enumerate(ids)), f"number int, item_id {item_type}")
    return found.join(F.broadcast(items), "number").select("item_id", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 1 << 16) -> DataFrame:
    """The ``k`` best documents for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Terms
    are runs of letters, digits and non-ASCII characters, A-Z in lower case. An item's
    rare terms weigh more than common ones, repeats in a document count less and less,
    and long documents need more of them; all in whole numbers, so scores don't depend
    on how the data lie.

    The documents are read as they are, without an index: once to count in how many each
    term occurs, and once to score them against all items. Tasks keep the best ``k`` per
    item, and of these the best are taken, so no more is shuffled. Items are taken in
    blocks of at most ``block_bytes`` of text (or one item), which bounds what tasks
    share; each block reads the documents twice.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, highest first and
    equal scores by ``doc_id``, null first; documents without any of the terms have no
    rank. Null texts have no terms. Items that share an id count as one text; a repeated
    document takes a rank for each row. Other columns are not carried over.
    """
    kinds = [f.dataType.simpleString() for f in (items.schema["item_id"], docs.schema["doc_id"])]
    found = docs.sparkSession.createDataFrame([], f"item_id {kinds[0]}, doc_id {kinds[1]}, score long")
    for block in _item_blocks(items, block_bytes):
        found = found.unionByName(keep(_best_of_block(docs, block, k, kinds[0])))
    ranks = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", ranks.alias("rank"), "doc_id", "score").where(F.col("rank") <= k)
