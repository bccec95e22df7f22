"""Lexical search, source comparison and piece encoding against plain versions of
themselves. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from stationflow.llm.divergence import audit_sources, shares, skyband
from stationflow.llm.lexical_search import TermCounter, search_documents
from stationflow.llm.pieces import PieceEncoder, encode_pieces

DOCS = "doc_id long, text string, lang string, source string, rank int, item string, score string, n int"
TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = ["a", "b1", "Één", "naïve", "日本", "the", "THE", "of", "x", "rare", "3", "Kelvin", "İ"]
    texts = [rng.choice(" .,\n_'").join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(120)]
    texts += [None, "", " ..\n", "the", "the", "the " * 20_000, "x" * 300_000, "\x00the\x7f the"]
    return [(i, t, ["en", "de", None][i % 3], [None, "s1", "s2", "S", "é"][i * i % 5], 1, "own", "own", 2)
            for i, t in enumerate(texts)] + [(None, "the x", "en", "s1", 1, "own", "own", 2), (5, texts[5], "fr", "alone", 1, "own", "own", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def test_term_counter_finds_whole_terms_in_parts():
    counter = TermCounter([b"the", b"he", b"a", "é".encode()], part=7)
    length, found = counter.count("The he,the-a a a  then É é the".encode())
    assert (length, found.tolist()) == (10, [3, 1, 3, 1])
    assert TermCounter([]).count(b"one two") [0] == 2


@pytest.mark.parametrize("block_bytes", [1 << 16, 5])
def test_search_ranks_as_one_by_one(spark, docs, rows, block_bytes):
    items = [(1, "The of rare, the"), (2, None), (3, "unseen"), (None, "日本 x"), (4, "Één"), (4, "b1"), (5, "a b1 Één naïve 3")]
    table = spark.createDataFrame([(*i, 7) for i in items], "item_id int, text string, doc_id int")
    found = [(r.item_id, r.rank, r.doc_id, r.score) for r in search_documents(docs, table, k=7, block_bytes=block_bytes).collect()]

    counts = [(r[0], Counter(re.findall(TERM, lower(r[1])))) for r in rows]
    filled, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    want = []
    for item in {i for i, _ in items}:
        terms = Counter(t for i, text in items if i == item for t in re.findall(TERM, lower(text)))
        scores = []
        for doc, c in counts:
            m = 75 + 25 * sum(c.values()) * filled // total
            score = sum(n * math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, n in terms.items())
            if score:
                scores.append((-score, doc is not None, doc))
        want += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:7], 1)]
    assert Counter(found) == Counter(want)


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id int, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.limit(0), items).columns == ["item_id", "rank", "doc_id", "score"]


def test_skyband_keeps_all_that_can_rank():
    rng = random.Random(2)
    for _ in range(50):
        n, k = rng.randint(1, 300), rng.randint(1, 6)
        names = [b"%d" % i for i in rng.sample(range(1000), n)]
        own = np.array([rng.randint(1, 9) for _ in names])
        all_ = own + np.array([rng.randint(0, 9) for _ in names])
        dominated = [sum(own[j] >= own[i] and all_[j] <= all_[i] and names[j] < names[i] for j in range(n)) for i in range(n)]
        assert sorted(skyband(names, own, all_, k)) == [i for i in range(n) if dominated[i] < k]


def test_shares_are_exact():
    counts = [0, 1, 7, 10**12, 3 * 10**12]
    want = [1 + 10**9 * (c + 5) // (4 * 10**12 + 5 * 10**6) for c in counts]
    assert shares(np.array(counts), 4 * 10**12, 10**6).tolist() == want


@pytest.mark.parametrize("least,most", [(3, 10**6), (3, 10), (10**6, 10**6)])
def test_audit_compares_as_one_by_one(docs, rows, least, most):
    holding, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(WORD, lower(text))
        holding[lang or ""].update(set(words))
        used[lang or "", source or ""].update(words)
    want = []
    for (lang, source) in used:
        kept = [t for t, n in holding[lang].items() if n >= least]
        groups = {s: c for (l, s), c in used.items() if l == lang}
        whole = Counter()
        for c in groups.values():
            whole.update(c)

        def share(c, t):
            return 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept))

        own = groups[source]
        pairs = [(-sum(abs(share(own, t) - share(c, t)) for t in kept), s.encode(), s) for s, c in groups.items() if s != source]
        terms = [(share(whole, t) - share(own, t), t.encode(), t) for t in kept if own[t] and share(own, t) > share(whole, t)]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:4])):
            want += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    found = audit_sources(docs, least_documents=least, k=4, most=most)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert audit_sources(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def model():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return path, file.read()


def test_pieces_equal_the_library(docs, rows, model):
    path, content = model
    library = SentencePieceProcessor(model_proto=content)
    found = Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_pieces(docs, path).collect())
    assert found == Counter((r[0], tuple(library.encode(r[1] or "")), library.decode(library.encode(r[1] or ""))) for r in rows)
    assert encode_pieces(docs.limit(0), path).count() == 0


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("front,squeezed", [(True, True), (True, False), (False, True), (False, False)])
def test_pieces_know_their_origin(model, rule, front, squeezed):
    changed = ModelProto.FromString(model[1])
    if rule:
        rules = SentencePieceNormalizer(rule_name=rule)
        changed.normalizer_spec.CopyFrom(ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec)
    changed.normalizer_spec.add_dummy_prefix, changed.normalizer_spec.remove_extra_whitespaces = front, squeezed
    changed.normalizer_spec.escape_whitespaces = True
    content = changed.SerializeToString()
    library, encoder = SentencePieceProcessor(model_proto=content), PieceEncoder(content, most=50, part=9)
    rng = random.Random(4)
    letters = "aéÅfi①㌀ﾊﾞ가각ﬁ½BC日\t\n　▁" + "  é"
    for text in ["", " ", "   ", "▁"] + ["".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(300)]:
        ids, starts, ends = encoder.encode(text.encode())
        want = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in want]
        # The library gives all bytes of a character to the last of its pieces.
        whole = [i for i, p in enumerate(want) if not library.is_byte(p.id)]
        assert [(starts[i], ends[i]) for i in whole] == [(want[i].begin, want[i].end) for i in whole]
        assert encoder.decode(ids) == library.decode(ids.tolist())
