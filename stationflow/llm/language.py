"""Language identification by known words, backing off to character n-grams."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.common import keep

LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies per language (in the order of ``languages``) of known words
    and of n-grams of ``longest`` letters and fewer; ``^`` and ``$`` mark a
    word's ends."""

    languages: tuple[str, ...]
    words: dict[str, tuple[float, ...]]
    grams: dict[str, tuple[float, ...]]
    longest: int

    def word(self, word: str) -> tuple[float, ...]:
        """Log frequencies of a word; of an unseen one, the mean over its longest
        known n-grams."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked = f"^{word}$"
        for n in range(min(self.longest, len(marked)), 0, -1):
            found = [self.grams[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in self.grams]
            if found:
                return tuple([sum(logs) / len(found) for logs in zip(*found)])
        return (0.0,) * len(self.languages)


def _log_frequencies(counts: dict[str, np.ndarray]) -> dict[str, tuple[float, ...]]:
    if not counts:
        return {}
    table = np.array(list(counts.values())) + 0.5
    return dict(zip(counts, map(tuple, np.log(table / table.sum(axis=0)).tolist())))


def learn_languages(
    docs: DataFrame, sample_docs: int = 5_000, vocabulary: int = 12_500, longest: int = 4
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents.

    Of each language about ``sample_docs`` documents are taken, by hash of their
    text, or all if there are fewer, and the ``vocabulary`` most frequent words of
    each language in these become the known words; so a rare language is learned
    as well as its documents allow, however many others there are. Rows without
    text or label teach nothing.
    """
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel((), {}, {}, longest)
    limits = {name: min(1.0, sample_docs / size) * (1 << 40) for name, size in sizes.items()}
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("lang")]
    counts = keep(
        labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 40)) < limit)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
        .groupBy("word")
        .pivot("lang", languages)
        .count()
        .na.fill(0)
        .select("word", F.array(*[F.col(f"`{name}`") for name in languages]).alias("counts"))
    )
    words: dict[str, np.ndarray] = {}
    for i in range(len(languages)):
        own = F.col("counts")[i]
        for row in counts.where(own > 0).orderBy(-own, "word").limit(vocabulary).collect():
            words[row["word"]] = np.array(row["counts"], dtype=float)
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for word, count in words.items():
        marked = f"^{word}$"
        for n in range(1, longest + 1):
            for i in range(len(marked) - n + 1):
                grams[marked[i : i + n]] += count
    by_length = [_log_frequencies({g: c for g, c in grams.items() if len(g) == n}) for n in range(1, longest + 1)]
    return LanguageModel(
        tuple(languages), _log_frequencies(words), {g: v for part in by_length for g, v in part.items()}, longest
    )


class _Evidence(dict):
    """For each white-space-separated word the row of a table that holds, summed
    over its runs of letters: log frequencies, probabilities, number of runs.
    Starts anew once it holds ``most`` words."""

    def __init__(self, model: LanguageModel, most: int = 400_000):
        self.model, self.most = model, most
        self.table = np.zeros((most, 2 * len(model.languages) + 1))

    def __missing__(self, word: str) -> int:
        row, sums = len(self), [0.0] * self.table.shape[1]
        n = len(self.model.languages)
        for run in LETTERS.findall(word) if n else ():
            if run.isalpha() or any(map(str.isalpha, run)):
                logs = self.model.word(run)
                top = max(logs)
                odds = [math.exp(x - top) for x in logs]
                total = sum(odds)
                sums = [a + b for a, b in zip(sums, [*logs, *(x / total for x in odds), 1])]
        self.table[row] = sums
        self[word] = row
        return row

    def of(self, text: str) -> np.ndarray:
        total, words = 0, text.lower().split()
        for i in range(0, len(words), 50_000):
            if len(self) > self.most - 50_001:
                self.clear()
            total = total + self.table[[self[w] for w in words[i : i + 50_000]]].sum(axis=0)
        return total if words else np.zeros(self.table.shape[1])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every document from its whole text.

    Returns the rows of ``docs`` with ``lang_pred``, one of the learned
    languages, and ``score``, the mean probability (0 to 1) of that language over
    the words; these replace columns of the same names. A text that is null or
    has no letters, and every text if the model knows no language, gets ``und``
    and 0. Ties go to the first language by name.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        evidence = _Evidence(shared.value)
        languages = shared.value.languages
        n = len(languages)
        for texts in batches:
            rows = []
            for text in texts:
                found = evidence.of(text or "")
                if not n or not found[2 * n]:
                    rows.append((UNKNOWN, 0.0))
                else:
                    best = int(found[:n].argmax())
                    rows.append((languages[best], float(min(1.0, found[n + best] / found[2 * n]))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    # Said to vary, it is evaluated once per text, whatever uses its columns or filters by them.
    found = predict.asNondeterministic()("text").alias("_language")
    return docs.select(*names, found).select(*names, "_language.*")
