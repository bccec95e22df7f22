"""How the vocabularies of a language's sources differ."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.common import keep

_OTHERS = bytes(b for b in range(128) if not chr(b).isalpha())
#: Bytes of UTF-8 with A-Z in lower case and all that ends a term as a blank.
_TERMS = bytes.maketrans(_OTHERS + b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b" " * len(_OTHERS) + b"abcdefghijklmnopqrstuvwxyz")
#: A source's number within its language, and how often it uses a term.
_USE = np.dtype([("source", "<i4"), ("n", "<i8")])
SHARE = 1_000_000_000


def shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """``1 + floor(SHARE * (count + 5) / (total + 5 * terms))``, by long division, so
    no step leaves 64 bits."""
    left, whole, base = counts + 5, np.zeros_like(counts), total + 5 * terms
    for _ in range(3):
        digits, left = np.divmod(left * 1000, base)
        whole = whole * 1000 + digits
    return 1 + whole


def skyband(names: list[bytes], own: np.ndarray, all_: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms that fewer than ``k`` others dominate.

    A term dominates another if its source uses it at least as often, its language at
    most as often, and its name comes earlier. All that dominates it then ranks before
    it, whatever the totals are.
    """
    order = np.array(sorted(range(len(names)), key=names.__getitem__), np.int64)
    own, all_ = own[order], all_[order]

    def count(candidates: np.ndarray, others: np.ndarray) -> np.ndarray:
        found = np.zeros(len(candidates), np.int64)
        for i in range(0, len(candidates), 1024):
            c = candidates[i : i + 1024, None]
            found[i : i + 1024] = ((own[others] >= own[c]) & (all_[others] <= all_[c]) & (others < c)).sum(axis=1)
        return found

    # The terms that stand out most already rule out nearly all others.
    some = np.sort(np.argsort(all_ - 2 * own, kind="stable")[: 8 * k])
    left = np.arange(len(order))
    left = left[count(left, some) < k]
    return order[left[count(left, left) < k]]


def _uses(docs: DataFrame, numbers: dict[tuple[str, str], int], most: int) -> DataFrame:
    """For each language and term of a partition: the documents that hold it, and its
    uses by source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding: dict[str, Counter] = defaultdict(Counter)
        used: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, documents in holding.items():
                uses = defaultdict(list)
                for (own, source), terms in used.items():
                    if own == lang:
                        number = numbers[lang, source].to_bytes(4, "little")
                        for term, n in terms.items():
                            uses[term].append(number + n.to_bytes(8, "little"))
                names = list(documents)
                for i in range(0, len(names), 50_000):
                    part = names[i : i + 50_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(part)), pa.array(part, pa.binary()).cast(pa.string()),
                         pa.array([documents[t] for t in part], pa.int64()),
                         pa.array([b"".join(uses[t]) for t in part], pa.binary())],
                        ["lang", "term", "documents", "uses"],
                    )
            holding.clear()
            used.clear()

        held = 0
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for lang, source, text in zip(langs, sources, batch.column(2).cast(pa.binary())):
                words = text.as_py().translate(_TERMS).split()
                used[lang, source].update(words)
                different = set(words)
                holding[lang].update(different)
                held += len(different)
                if held > most:
                    yield from rows()
                    held = 0
        yield from rows()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, term string, documents long, uses binary"
    )


def _kept_terms(uses: DataFrame, least: int) -> DataFrame:
    """Terms that at least ``least`` documents of a language hold, each with its uses
    summed by source. The rows of one term are as many as partitions, at most."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[b.column(i).to_pylist() for i in range(4)]))
        out: list[tuple] = []

        def batch() -> pa.RecordBatch:
            types = [pa.string(), pa.string(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["lang", "term", "uses"])

        for (lang, term), own in groupby(rows, itemgetter(0, 1)):
            documents, parts = 0, []
            for row in own:
                documents += row[2]
                parts.append(row[3])
                if len(parts) == 1000:
                    parts = [_summed(parts)]
            if documents >= least:
                out.append((lang, term, _summed(parts)))
                if len(out) == 10_000:
                    yield batch()
                    out = []
        if out:
            yield batch()

    placed = uses.repartition("lang", "term").sortWithinPartitions("lang", "term")
    return placed.mapInArrow(combine, "lang string, term string, uses binary")


def _summed(parts: list[bytes]) -> bytes:
    uses = np.frombuffer(b"".join(parts), _USE)
    sources, places = np.unique(uses["source"], return_inverse=True)
    total = np.zeros(len(sources), _USE)
    total["source"] = sources
    np.add.at(total["n"], places, uses["n"])
    return total.tobytes()


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """Of each language in each batch of kept terms: the terms, and their uses with the
    position of each use's term."""
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        terms, uses = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()
        for lang in dict.fromkeys(langs):
            places = np.flatnonzero(langs == lang)
            own = [uses[i] for i in places]
            rows = np.repeat(np.arange(len(places)), [len(u) // _USE.itemsize for u in own])
            yield lang, [terms[i] for i in places], np.frombuffer(b"".join(own), _USE), rows


def _totals(kept: DataFrame) -> dict[str, tuple[int, dict[int, int]]]:
    """Of each language: its number of kept terms, and their uses by source."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for lang, terms, uses, _ in _by_language(batches):
            found[lang, -1] += len(terms)
            sums = np.zeros(uses["source"].max(initial=0) + 1, np.int64)
            np.add.at(sums, uses["source"], uses["n"])
            found.update({(lang, i): int(n) for i, n in enumerate(sums) if n})
        if found:
            langs, sources = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs), pa.array(sources, pa.int32()), pa.array(found.values(), pa.int64())], ["lang", "source", "n"]
            )

    totals: dict = defaultdict(lambda: (0, {}))
    parts = kept.mapInArrow(count, "lang string, source int, n long")
    for row in parts.groupBy("lang", "source").agg(F.sum("n").alias("n")).toLocalIterator():
        terms, own = totals[row["lang"]]
        if row["source"] < 0:
            terms = row["n"]
        else:
            own[row["source"]] = row["n"]
        totals[row["lang"]] = terms, own
    return dict(totals)


def _distances(kept: DataFrame, sources: dict[str, list[str]], totals: dict) -> DataFrame:
    """Of every two sources of a language, the summed difference of their shares. Tasks
    add up blocks of up to 128 x 128 sources."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int, int], np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, i, j), block in sums.items():
                a, b = np.indices(block.shape).reshape(2, -1)
                columns = [pa.array([lang] * a.size), pa.array(a + i, pa.int32()), pa.array(b + j, pa.int32()), pa.array(block.ravel())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "a", "b", "value"])
            sums.clear()

        for lang, terms, uses, places in _by_language(batches):
            own, (n, counted) = sources[lang], totals[lang]
            for i in range(0, len(own), 128):
                left = _share_table(uses, places, len(terms), range(i, min(i + 128, len(own))), n, counted)
                for j in range(i, len(own), 128):
                    right = left if i == j else _share_table(uses, places, len(terms), range(j, min(j + 128, len(own))), n, counted)
                    if (lang, i, j) not in sums:
                        if len(sums) >= 256:
                            yield from rows()
                        sums[lang, i, j] = np.zeros((len(left), len(right)), np.int64)
                    for row, share in zip(sums[lang, i, j], left):
                        row += np.abs(right - share).sum(axis=1)
        yield from rows()

    one_way = kept.mapInArrow(add, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    # Blocks on the diagonal have both directions, the others one.
    other_way = one_way.where("a div 128 <> b div 128").select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    return one_way.unionByName(other_way).where("a <> b")


def _share_table(uses: np.ndarray, places: np.ndarray, terms: int, sources: range, n: int, counted: dict[int, int]) -> np.ndarray:
    """Shares of all terms (columns) in some sources (rows)."""
    counts = np.zeros((len(sources), terms), np.int64)
    own = (uses["source"] >= sources.start) & (uses["source"] < sources.stop)
    counts[uses["source"][own] - sources.start, places[own]] = uses["n"][own]
    return np.array([shares(row, counted.get(s, 0), n) for s, row in zip(sources, counts)])


def _standing_out(kept: DataFrame, k: int) -> DataFrame:
    """Every source's terms that can be among its ``k`` most typical ones, with their
    uses in the source and the language."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], tuple[list[bytes], np.ndarray, np.ndarray]] = {}
        for lang, terms, uses, places in _by_language(batches):
            all_ = np.zeros(len(terms), np.int64)
            np.add.at(all_, places, uses["n"])
            by_source = np.argsort(uses["source"], kind="stable")
            cuts = np.flatnonzero(np.diff(uses["source"][by_source])) + 1
            for own in np.split(by_source, cuts):
                key = lang, int(uses["source"][own[0]])
                before = found.get(key, ([], np.zeros(0, np.int64), np.zeros(0, np.int64)))
                names = before[0] + [terms[i] for i in places[own]]
                numbers = np.append(before[1], uses["n"][own]), np.append(before[2], all_[places[own]])
                stays = skyband(names, *numbers, k)
                found[key] = [names[i] for i in stays], numbers[0][stays], numbers[1][stays]
        for (lang, source), (names, own, all_) in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(names)), pa.array([source] * len(names), pa.int32()),
                 pa.array(names, pa.binary()).cast(pa.string()), pa.array(own), pa.array(all_)],
                ["lang", "a", "item", "own", "overall"],
            )

    return kept.mapInArrow(find, "lang string, a int, item string, own long, overall long")


def audit_sources(docs: DataFrame, least_documents: int = 30, k: int = 50, most: int = 1_000_000) -> DataFrame:
    """Compare the words of every source with the other sources of its language.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty texts. Terms are
    runs of letters and non-ASCII characters, A-Z in lower case; each language keeps
    those that at least ``least_documents`` of its documents hold. In a source, and in
    the language, every kept term has a share in billionths (``shares``), those that
    don't occur too.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part
    ``pair`` has every other source of the language and by how much all shares differ,
    0 if no term is kept. Part ``term`` has the up to ``k`` terms whose share in the
    source exceeds that in the language most, and by how much. Ranks start at 1 for the
    greatest value; equal ones go by UTF-8. Repeated rows count again; other columns
    don't matter.

    Tasks count terms for themselves, passing counts on after ``most`` distinct words of
    documents, so only sums are shuffled. The typical terms are found without sorting
    all: each task keeps the terms that fewer than ``k`` others dominate (``skyband``).
    The sources' names and totals pass through the driver. Every two sources of a
    language have a row in the result, so these are no more than its square root.
    """
    spark = docs.sparkSession
    filled = docs.select(*[F.make_valid_utf8(F.coalesce(c, F.lit(""))).alias(c) for c in ("lang", "source", "text")])
    sources: dict[str, list[str]] = defaultdict(list)
    for row in filled.select("lang", "source").distinct().orderBy("lang", "source").toLocalIterator():
        sources[row["lang"]].append(row["source"])
    sources = dict(sources)
    numbers = {(lang, source): i for lang, own in sources.items() for i, source in enumerate(own)}
    kept = keep(_kept_terms(_uses(filled, numbers, most), least_documents))
    totals = _totals(kept)

    sizes = []
    for lang, own in sources.items():
        terms, counted = totals.get(lang, (0, {}))
        sizes += [(lang, i, source, counted.get(i, 0), terms, sum(counted.values())) for i, source in enumerate(own)]
    groups = spark.createDataFrame(sizes, "lang string, a int, source string, n long, terms long, n_all long")
    other = groups.select("lang", F.col("a").alias("b"), F.col("source").alias("item"))
    pairs = (
        groups.join(other, "lang").where("a <> b")
        .join(_distances(kept, sources, totals), ["lang", "a", "b"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )

    def share(count: str, total: str) -> str:
        return f"(cast({SHARE} as decimal(38,0)) * ({count} + 5)) div ({total} + 5 * terms)"

    terms = (
        _standing_out(kept, k).join(groups, ["lang", "a"])
        .select("lang", "source", F.lit("term").alias("part"), "item",
                F.expr(f"{share('own', 'n')} - {share('overall', 'n_all')}").alias("value"))
        .where("value > 0")
    )
    ranks = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", ranks).unionByName(terms.select("*", ranks).where(F.col("rank") <= k))
