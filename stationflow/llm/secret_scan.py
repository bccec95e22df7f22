"""Credentials in texts: fixed patterns, and formats learned from what these find."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Whole runs of 16 characters or more that a credential can be made of.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "format")
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def base_spans(text: str, candidates: list[re.Match]) -> list[tuple[int, int, int, str]]:
    """Spans found by the fixed patterns: (start, kind's number, end, value)."""
    spans = []
    low = text.lower()
    if any(word in low for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if candidates:
        if "AKIA" in text:
            spans += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
        if any(m.end() - m.start() >= 32 for m in candidates):
            spans += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return spans


@dataclass
class State:
    """A state of a probabilistic automaton: how many strings came here, how many
    ended, and by which character the others went on."""

    seen: int = 0
    ended: int = 0
    next: dict[str, "State"] = field(default_factory=dict)
    sent: dict[str, int] = field(default_factory=dict)


def _prefix_tree(strings: Iterable[str]) -> State:
    root = State()
    for string in strings:
        state = root
        state.seen += 1
        for c in string:
            state.sent[c] = state.sent.get(c, 0) + 1
            state = state.next.setdefault(c, State())
            state.seen += 1
        state.ended += 1
    return root


def _alike(a: State, b: State, bound: float) -> bool:
    """Whether two states, and all that follows them, could have the same
    frequencies by Hoeffding's bound."""
    pairs = [(a, b)]
    while pairs:
        a, b = pairs.pop()
        most = bound * (a.seen**-0.5 + b.seen**-0.5)
        if abs(a.ended / a.seen - b.ended / b.seen) > most:
            return False
        for c in a.sent.keys() | b.sent.keys():
            if abs(a.sent.get(c, 0) / a.seen - b.sent.get(c, 0) / b.seen) > most:
                return False
            if c in a.next and c in b.next:
                pairs.append((a.next[c], b.next[c]))
    return True


def _fold(into: State, tree: State) -> None:
    """Add the counts of a tree to an automaton, from one of its states on."""
    pairs = [(into, tree)]
    while pairs:
        into, tree = pairs.pop()
        into.seen += tree.seen
        into.ended += tree.ended
        for c, n in tree.sent.items():
            into.sent[c] = into.sent.get(c, 0) + n
            if c in into.next:
                pairs.append((into.next[c], tree.next[c]))
            else:
                into.next[c] = tree.next[c]


def infer_automaton(strings: Iterable[str], alpha: float = 0.01) -> State:
    """Learn a probabilistic automaton: starting with the tree of all prefixes,
    merge every state with the first settled one that it doesn't differ from at
    level ``alpha``; states that differ from all are settled themselves."""
    bound = math.sqrt(0.5 * math.log(2 / alpha))
    root = _prefix_tree(strings)
    settled, known = [root], {id(root)}
    while True:
        open_ = [(s, c) for s in settled for c, n in s.next.items() if id(n) not in known]
        if not open_:
            return root
        state, c = max(open_, key=lambda x: x[0].next[x[1]].seen)
        new = state.next[c]
        for other in settled:
            if _alike(other, new, bound):
                state.next[c] = other
                _fold(other, new)
                break
        else:
            settled.append(new)
            known.add(id(new))


@dataclass(frozen=True)
class Format:
    """An automaton as a table: per state, what each character costs and where it
    leads, what ending costs, and what a character that never came costs."""

    states: list[dict[str, tuple[float, int]]]
    ends: list[float]
    other: list[float]

    @staticmethod
    def of(root: State, symbols: int = 66) -> "Format":
        order, number = [root], {id(root): 0}
        for state in order:
            for n in state.next.values():
                if id(n) not in number:
                    number[id(n)] = len(order)
                    order.append(n)
        total = [s.seen + 0.01 * (symbols + 1) for s in order]
        return Format(
            [
                {c: (math.log((s.sent[c] + 0.01) / t), number[id(n)]) for c, n in s.next.items()}
                for s, t in zip(order, total)
            ],
            [math.log((s.ended + 0.01) / t) for s, t in zip(order, total)],
            [math.log(0.01 / t) for t in total],
        )

    def log_likelihood(self, string: str) -> float:
        """Ending is left out, as a format may allow any length."""
        at, total = 0, 0.0
        for c in string:
            step = self.states[at].get(c)
            total += step[0] if step else self.other[at]
            at = step[1] if step else at
        return total


def _even(symbols: str, share: float) -> dict[str, float]:
    return {c: share / len(symbols) for c in symbols}


def _ordinary() -> list[dict[str, float]]:
    """Log frequencies of characters in plain numbers, in words (in lower and in upper
    case, also joined by signs and numbers), and in rulers made of signs."""
    # Per mille of a to z, about the mean of English, French, German and Spanish.
    letters = dict(zip(
        "abcdefghijklmnopqrstuvwxyz",
        (85, 14, 31, 44, 150, 12, 18, 34, 71, 3, 5, 45, 27, 79, 58, 23, 5, 68, 71, 70, 37, 10, 11, 3, 10, 6),
    ))
    lower = {c: n / sum(letters.values()) for c, n in letters.items()}
    upper = {c.upper(): p for c, p in lower.items()}
    digits, signs = "0123456789", "+/_=-"
    kinds = [{**_even(digits, 0.9), **_even(signs, 0.0998), **{c: p * 0.0001 for c, p in (lower | upper).items()}}]
    for most, least in ((lower, upper), (upper, lower)):
        words = {c: p * 0.87 for c, p in most.items()} | {c: p * 0.04 for c, p in least.items()}
        kinds.append({**words, **_even(digits, 0.05), **_even(signs, 0.04)})
    kinds.append({**_even(signs, 0.98), **_even(digits + "".join(lower | upper), 0.02)})
    return [{c: math.log(p) for c, p in kind.items()} for kind in kinds]


#: What a credential is told from. It is the same for all tables, as one that is learned
#: from a table's long words would take frequent credentials among these for ordinary.
ORDINARY = _ordinary()


@dataclass(frozen=True)
class SecretFormats:
    credentials: list[Format]
    margin: float = 6.0

    def is_credential(self, string: str) -> bool:
        """Whether some credential format explains the string better than ordinary
        words and numbers do, by a factor of e**``margin``."""
        if not self.credentials:
            return False
        usual = max(sum(map(kind.__getitem__, string)) for kind in ORDINARY)
        return max(f.log_likelihood(string) for f in self.credentials) - usual > self.margin


def _outside(candidates: list[re.Match], spans: list[tuple]) -> list[re.Match]:
    """The candidates, in order of the text, that no span touches. One walk over both."""
    spans, reach, i, free = sorted(spans), 0, 0, []
    for m in candidates:
        while i < len(spans) and spans[i][0] < m.end():
            reach = max(reach, spans[i][2])
            i += 1
        if reach <= m.start():
            free.append(m)
    return free


def learn_secret_formats(docs: DataFrame, sample: int = 400) -> SecretFormats:
    """Learn the formats of credentials in ``docs``.

    All texts are searched by the fixed patterns; of what these find, up to
    ``sample`` different values of each kind, chosen by hash, teach one automaton
    per kind.
    """

    @F.pandas_udf("array<struct<kind: int, value: string>>")
    def labelled(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            text = text or ""
            candidates = list(CANDIDATE.finditer(text))
            spans = base_spans(text, candidates)
            found.append(list({(kind, value) for _, kind, _, value in spans}))
        return pd.Series(found)

    values = docs.select(F.explode(labelled("text")).alias("found")).select("found.*").distinct()
    strings: list[list[str]] = [[] for _ in range(3)]
    place = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value"))
    for row in values.withColumn("place", place).where(F.col("place") <= sample).collect():
        strings[row["kind"]].append(row["value"])
    return SecretFormats([Format.of(infer_automaton(sorted(found))) for found in strings if found])


def scan_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Find credentials in every whole text.

    Fixed patterns find values assigned to a telling name (``assign``), access
    keys (``access``) and long hexadecimal numbers (``hex``). Besides, every other
    run of 16 or more characters is scored by the learned formats and becomes a
    ``format`` span if one of them fits. Returns the rows of ``docs`` with
    ``secrets``, an array of (kind, start, end) by start, then kind in the order
    above; positions are code points, the end exclusive. A null text has none.
    A column named ``secrets`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(formats)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            text = text or ""
            candidates = list(CANDIDATE.finditer(text))
            spans = base_spans(text, candidates)
            spans += [
                (m.start(), 3, m.end(), m[0])
                for m in _outside(candidates, spans)
                if shared.value.is_credential(m[0])
            ]
            found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end, _ in sorted(spans)])
        return pd.Series(found)

    return docs.withColumn("secrets", scan("text"))
