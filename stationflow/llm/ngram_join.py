"""Near-duplicate documents by Jaccard similarity of their word n-grams."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import connected_components, keep

_TOP = 1 << 63
#: Texts of one group up to this number are compared in one task.
SMALL_GROUP = 128
#: About so many texts that share n-grams are compared in one task.
LISTED = 2048
#: Lists of ids up to this length (8 to 32 bytes each) are sent to all tasks;
#: longer ones are joined by shuffle.
SENT_IDS = 1_000_000


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_BASE = 0x9E3779B97F4A7C15  # any odd number with an even spread of bits
_CHUNK = 1 << 16
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
#: A number for each byte, the same for A-Z and a-z.
_VALUES = _powers(0xD6E8FEB86659FD93, 257)[1:][list(bytes(range(256)).lower())]


@lru_cache(1)
def _scales() -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, _CHUNK), _powers(pow(_BASE, -1, 1 << 64), _CHUNK)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hashes of all words, A-Z in lower case: each the sum of its bytes'
    values times powers of a base, taken from running sums over the text. A word
    that a chunk ends in is carried on into the next, however long it is."""
    up, down = _scales()
    found = []
    carried, length = np.zeros(0, dtype=np.uint64), 0  # the unfinished word's hash and length so far
    for start in range(0, len(text), _CHUNK):
        part = np.frombuffer(text[start : start + _CHUNK], dtype=np.uint8)
        edges = np.flatnonzero(np.diff(_BLANK[part], prepend=True, append=True))
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_VALUES[part] * up[: len(part)])])
        hashes = (sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]]
        if length and _BLANK[part[0]]:
            found.append(carried)
            length = 0
        elif length:
            hashes[:1] = carried + hashes[:1] * np.uint64(pow(_BASE, length, 1 << 64))
        if _BLANK[part[-1]]:
            length = 0
        else:
            length = int(edges[-1] - edges[-2]) + (length if len(hashes) == 1 and edges[0] == 0 else 0)
            carried, hashes = hashes[-1:], hashes[:-1]
        found.append(hashes)
    return np.concatenate([*found, carried[: min(1, length)]]) if found else np.zeros(0, dtype=np.uint64)


def gram_set(text: bytes | None, n: int) -> np.ndarray:
    """The sorted 63-bit hashes of a text's different n-grams of words, A-Z in
    lower case; of its whole sequence of words if it has fewer than ``n``."""
    words = word_hashes(text or b"")
    if not len(words):
        return np.zeros(0, dtype=np.int64)
    n = min(n, len(words))
    mixed = np.full(len(words) - n + 1, n, dtype=np.uint64)
    for i in range(n):
        mixed = (mixed ^ words[i : len(words) - n + 1 + i]) * np.uint64(_BASE)
        mixed ^= mixed >> np.uint64(29)
    mixed = np.sort((mixed * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(1)).astype(np.int64)
    return mixed[np.concatenate([[True], mixed[1:] != mixed[:-1]])]


_RANGES = np.linspace(0, _TOP, 33)[1:-1]


def spread_of(grams: np.ndarray) -> np.ndarray:
    """How many n-grams of a set fall into each of 32 equal ranges of hashes. Two sets
    differ in at least as many n-grams as these numbers differ in sum."""
    return np.diff(np.searchsorted(grams, _RANGES), prepend=0, append=len(grams)).astype(np.int32)


def prefix_length(size: int, percent: int) -> int:
    """Two sets of at least ``percent`` similarity share one of their first so many
    n-grams in any common order."""
    return size - -(-size * percent // 100) + 1 if size else 0


def _counted_below(percent: int) -> int:
    """N-grams with a smaller hash are counted over all texts to find rare ones.

    Similar texts share one of the first n-grams of a prefix in any common order,
    so it is enough to know the rare ones among somewhat more n-grams than a
    prefix takes; these come first in the order.
    """
    return int((1.4 * (1 - percent / 100) + 0.02) * _TOP)


def _set_table(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Per document: size of its set, how many of its n-grams are counted, a hash of
    the set, and how the set spreads."""
    below = _counted_below(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(text, n) for text in batch.column(1).cast(pa.binary()).to_pylist()]
            columns = (
                [len(s) for s in sets],
                [int(np.searchsorted(s, below)) for s in sets],
                [xxhash.xxh64_intdigest(s.tobytes()) - _TOP for s in sets],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    *(pa.array(c, pa.int64()) for c in columns),
                    pa.array([spread_of(s).tobytes() for s in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "n_counted", "set", "spread"],
            )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, n_counted long, set long, spread binary")


def _gram_table(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """A row for each document and n-gram that counts or, where these are fewer than
    a prefix takes, that comes next by hash."""
    below = _counted_below(percent)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                own = gram_set(text, n)
                found.append(own[: max(int(np.searchsorted(own, below)), prefix_length(len(own), percent))])
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "grams"])

    return docs.mapInArrow(grams, "doc_id long, grams array<long>").select("doc_id", F.explode("grams").alias("gram"))


def _prefixes(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Rare-first prefixes (``doc_id``, its array ``prefix``, size and spread) without
    the n-grams that only one text has.

    Counted n-grams come first, the rarest foremost, then all others by hash. A
    text whose prefix is full of n-grams of its own has no partner and drops out
    here, as nearly all texts without a near copy do.
    """
    shared = keep(entries.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1"))
    counted = F.col("gram") < _counted_below(percent)
    lists = (
        entries.join(shared, "gram")
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(counted, F.struct("texts", "gram")))).alias("rare"),
            F.collect_list(F.when(~counted, F.col("gram"))).alias("others"),
        )
    )
    size = F.col("n_shingles")
    length = size - F.ceil(size * percent / 100) + 1
    alone = F.col("n_counted") - F.size("rare")
    return (
        lists.join(sets.drop("set"), "doc_id")
        .withColumn("take", F.greatest(F.lit(0), F.least(length - alone, F.size("rare"))).cast("int"))
        .withColumn("first", F.transform(F.slice("rare", F.lit(1), F.col("take")), lambda x: x["gram"]))
        .select("doc_id", F.concat("first", "others").alias("prefix"), "n_shingles", "spread")
        .where(F.size("prefix") > 0)
    )


def _sent(ids: DataFrame) -> DataFrame:
    """``ids``, to be broadcast if they are few."""
    return F.broadcast(ids) if ids.count() <= SENT_IDS else ids


class _Groups:
    """Disjoint sets of the numbers below ``n``."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def of(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i

    def join(self, i: int, j: int) -> None:
        self.up[self.of(i)] = self.of(j)


def link_sets(sets: list[np.ndarray], percent: int, side: list[int] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets which pairs of at least ``percent`` similarity
    connect. With ``side``, only sets on different sides are compared.

    Sets are joined on their rarest n-grams. A pair that shares one is dropped if
    the sizes, the places of the n-gram in both, or the numbers of n-grams in
    ranges of hashes rule out the similarity; else it is verified, once, and only
    while nothing else connects it.
    """
    kinds, at, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(kinds), dtype=np.int64)
    rank[np.lexsort((kinds, counts))] = np.arange(len(kinds))
    ranks = np.split(rank[at], np.cumsum([len(s) for s in sets])[:-1])
    spread = np.array([spread_of(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    groups, links = _Groups(len(sets)), []
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for i in np.argsort(sizes, kind="stable").tolist():
        size, seen = len(sets[i]), {i}
        prefix = np.sort(ranks[i])[: prefix_length(size, percent)].tolist()
        for place, gram in enumerate(prefix):
            for j, other in index[gram]:
                if j in seen or side and side[i] == side[j]:
                    continue
                seen.add(j)
                if groups.of(i) == groups.of(j) or 100 * sizes[j] < percent * size:
                    continue
                total = size + int(sizes[j])
                least = -(-percent * total // (100 + percent))
                if min(size - place, int(sizes[j]) - other) < least:
                    continue
                if total - 2 * least < np.abs(spread[i] - spread[j]).sum():
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (total - common):
                    groups.join(i, j)
                    links.append((i, j))
            index[gram].append((i, place))
    return links


def possible_links(sizes: np.ndarray, spreads: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Few links that connect all sets whose sizes and spreads allow ``percent``
    similarity: from each set reached, only to those not reached before."""
    links, rest = [], np.arange(len(sizes))
    reached: list[int] = []
    while len(rest):
        if not reached:
            reached, rest = [int(rest[0])], rest[1:]
        i = reached.pop()
        total = sizes[i] + sizes[rest]
        most_apart = total + 2 * (-percent * total // (100 + percent))
        near = np.abs(spreads[rest] - spreads[i]).sum(axis=1) <= most_apart
        found = rest[near].tolist()
        links += [(i, j) for j in found]
        reached += found
        rest = rest[~near]
    return links


def _dealt(candidates: DataFrame) -> DataFrame:
    """Deal large groups of ``candidates`` (``doc_id``, ``group``) into ``parts``, about as
    many as the root of their size, and drop groups of one."""
    groups = candidates.groupBy("group").agg(F.count("*").alias("texts")).where("texts > 1")
    parts = F.when(F.col("texts") <= SMALL_GROUP, 1).otherwise(F.ceil(F.sqrt(F.col("texts") / 8))).cast("int")
    return keep(
        candidates.join(keep(groups.select("group", parts.alias("parts"))), "group").withColumn(
            "part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
        )
    )


def _meet(dealt: DataFrame, link: Callable[[pa.Table, list[int] | None], list[tuple[int, int]]]) -> DataFrame:
    """Bring every two parts of a group together in a task of their own, so a task's
    rows grow only with the root of the group, and collect the links found there."""

    def compare(table: pa.Table) -> pa.Table:
        ids, part = table["doc_id"].to_pylist(), table["part"].to_pylist()
        links = link(table, part if len(set(part)) > 1 else None)
        columns = [ids[i] for i, _ in links], [ids[j] for _, j in links]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip("ab", columns)})

    return (
        dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .groupBy("group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .applyInArrow(compare, "a long, b long")
    )


def _groups_of(links: DataFrame) -> DataFrame:
    return connected_components(links).select(F.col("id").alias("doc_id"), F.col("component").alias("group"))


def _candidates(prefixes: DataFrame, percent: int) -> DataFrame:
    """Groups of texts that may be similar (``doc_id``, ``group``).

    Texts meet at each n-gram that their prefixes share, so rows grow with the
    lists of n-grams, not with all that hangs together through them. An n-gram of
    very many texts is dealt into parts that meet two by two. Many short lists
    share a task.
    """
    entries = prefixes.select("doc_id", "n_shingles", "spread", F.explode("prefix").alias("gram"))
    lists = keep(entries.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1"))
    tasks = 1 + (lists.agg(F.sum("texts")).first()[0] or 0) // LISTED
    parts = F.ceil(F.least(F.col("texts") / LISTED, F.sqrt(F.col("texts") / 8))).cast("int")
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    dealt = (
        entries.join(lists.select("gram", parts.alias("parts")), "gram")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("list", F.xxhash64("gram", F.least("part", "other"), F.greatest("part", "other")))
        .select("doc_id", "n_shingles", "spread", "list", F.pmod("list", F.lit(tasks)).alias("task"))
    )

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("list").combine_chunks()
        ids, lists, sizes = (table[c].to_numpy() for c in ("doc_id", "list", "n_shingles"))
        spreads = np.frombuffer(b"".join(table["spread"].to_pylist()), dtype=np.int32).reshape(len(ids), -1)
        links, edges = [], [0, *(np.flatnonzero(np.diff(lists)) + 1).tolist(), len(ids)]
        for i, j in zip(edges, edges[1:]):
            links += [(i + a, i + b) for a, b in possible_links(sizes[i:j], spreads[i:j], percent)]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    return _groups_of(dealt.groupBy("task").applyInArrow(compare, "a long, b long"))


def _links(docs: DataFrame, candidates: DataFrame, n: int, percent: int) -> DataFrame:
    """Verified links between the texts of ``candidates`` (``doc_id``, ``group``)."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            grams = pa.array([gram_set(text, n).tobytes() for text in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), grams, *batch.columns[2:]], ["doc_id", "grams", *batch.schema.names[2:]]
            )

    def link(table: pa.Table, side: list[int] | None) -> list[tuple[int, int]]:
        return link_sets([np.frombuffer(g, dtype=np.int64) for g in table["grams"].to_pylist()], percent, side)

    texts = docs.join(_sent(_dealt(candidates)), "doc_id").select("doc_id", "text", "group", "parts", "part")
    return _meet(texts.mapInArrow(sets, "doc_id long, grams binary, group long, parts int, part int"), link)


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of word n-grams are similar.

    Words are runs of anything but white space, A-Z in lower case. A document's
    set holds its different n-grams, or its whole sequence of words if there are
    fewer than ``n``. Two documents link if their sets have at least ``percent``
    per cent Jaccard similarity; documents without words, and rows without a
    ``doc_id``, link with nothing.

    Documents with equal sets are one text from the start. Texts that share an
    n-gram in their rare-first prefixes, and are close enough in size and in the
    spread of their n-grams, form candidate groups, within which
    :func:`link_sets` finds the links.

    ``docs`` has an integer ``doc_id`` and ``text``. Returns ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to,
    for every row; other columns are not carried over.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = keep(_set_table(docs, n, percent))
    worded = sets.where("n_shingles > 0 and doc_id is not null")
    texts = keep(worded.groupBy("set").agg(F.min("doc_id").alias("text_id")))
    copies = worded.join(texts.select(F.col("text_id").alias("doc_id")), "doc_id", "left_anti").select("doc_id")
    first = docs.where("doc_id is not null").join(_sent(keep(copies)), "doc_id", "left_anti")
    prefixes = keep(_prefixes(_gram_table(first, n, percent), sets, percent))
    found = connected_components(_links(docs, _candidates(prefixes, percent), n, percent))
    classes = keep(
        texts.join(found.withColumnRenamed("id", "text_id"), "text_id", "left").select(
            "set", F.coalesce("component", "text_id").alias("component_id")
        )
    )
    return (
        sets.select("doc_id", "n_shingles", "set")
        .join(classes, "set", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the document with
    the smallest id stays. Rows without an id all stay."""
    found = near_duplicates(docs, n, percent)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(keep(kept), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id is null"))
