"""Each operator against a plain version of itself, on small tables with odd rows:
nulls, empty and long texts, ties, repeated rows, no rows, and columns that are
named like the operator's own. All texts and credentials are made up."""

from __future__ import annotations

import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from stationflow.llm.common import connected_components
from stationflow.llm.html_text import extract_text, main_text, minimum_cut
from stationflow.llm.language import identify_languages, learn_languages
from stationflow.llm.line_dedup import LineRuns, drop_common_lines
from stationflow.llm.mixing import mix_sources, source_targets, take_mix
from stationflow.llm.ngram_join import keep_one_of_each, near_duplicates, possible_links, word_hashes
from stationflow.llm.packing import best_fit, pack_documents
from stationflow.llm.secret_scan import learn_secret_formats, scan_secrets
from stationflow.llm.url_rules import judge_urls, rules_table
from stationflow.llm.vector_links import BLOCK_BYTES, block_size, similar_vectors
from stationflow.llm.vector_search import Best, CoverTree, cover_tree, search, top_matches

DOCS = "doc_id long, text string, lang string, source string, size string, n_lines int, score string"


def words(rng: random.Random, n: int, letters: str = "abcdefg") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randint(1, 90))) for _ in range(60)]
    texts += [None, "", "   \n\t", "Één  İstanbul's naïve—test. 3.14 ... <|endoftext|>\u00a0x", "x " * 30_000, "lone"]
    base = words(rng, 200)
    for _ in range(140):  # near copies, enough for a group that is dealt into parts
        copy = list(base)
        copy[rng.randrange(200)] = "new" + str(rng.random())
        texts.append(" ".join(copy))
    for i in range(0, 40, 2):
        texts[i] = f"{texts[i]}\n Shared LINE\n\nshared line"
    found = [(i, t, "ab"[i % 2], [None, "s1", "s2", "s3"][i * i % 4], "own", 7, None) for i, t in enumerate(texts)]
    return found + found[:3] + [(None, "no id", None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_round_trip(docs, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = pack_documents(docs, path, window=64, group_tokens=5000).collect()
    found = Counter()
    for i, own in itertools.groupby(sorted(pieces, key=lambda p: (-1 if p.doc_id is None else p.doc_id, p.start)), key=lambda p: p.doc_id):
        own = list(own)
        copies = sum(p.start == 0 for p in own)
        ids = b"".join(p.ids for p in own[::copies])
        found[i, ids] += copies
    want = Counter(
        (r[0], np.array(tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [1], dtype="<u4").tobytes()) for r in rows
    )
    assert found == want
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for p in own:
            assert p.offset == end and p.length == len(p.ids) // 4
            end += p.length
        assert end <= 64
    assert pack_documents(none, path).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fit = min((r, i) for i, r in enumerate([*room, 50]) if r >= length)[1]
        room[fit:fit + 1] = [(room[fit] if fit < len(room) else 50) - length]
    assert 1 + max(s for s, _ in best_fit(lengths, 50)) == len(room)


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/y", "allow"), ("b.com", "/x/", "block"), ("net", "", "block")]
    hosts = ["b.com", "a.b.com", "A.B.com", "bb.com", "com", "b.net", "netx", "", "a..com"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/x/", "/x/y?q=/z", "/x#y")] + [None, "", "b.com/x/", "a://b://c"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls + urls[:2])] + [(0, urls[0], "own")], "page_id int, url string, rule string")

    def judge(url):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[2:] if fits else (None, "keep"))

    got = judge_urls(pages, rules_table(spark, rules), default="keep", slices=5)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert Counter(map(tuple, got.collect())) == Counter((r.page_id, r.url, *judge(r.url)) for r in pages.collect())
    assert judge_urls(pages, rules_table(spark, [])).where("verdict = 'allow'").count() == pages.count()


def test_top_matches_and_similar_vectors(spark):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.integers(-9, 9, (150, 6)), 2, axis=0).astype(float)
    points[::3] += rng.integers(-1, 2, points[::3].shape)
    vectors = [(i, p.tolist()) for i, p in enumerate(points)] + [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, [0.0] * 6), (304, [float("inf")] + [1.0] * 5)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(4)
    sound = {i: np.array(v) for i, v in vectors if v and None not in v and np.isfinite(v).all()}
    found = top_matches(table, table.where("vec_id % 7 = 0"), k=4).collect()
    want = {
        (q, n + 1, i, -s)
        for q in sound if q % 7 == 0
        for n, (s, i) in enumerate(sorted((-int(sound[q] @ v), i) for i, v in sound.items() if i != q)[:4])
    }
    assert set(map(tuple, found)) == want and len(found) == len(want)

    unit = {i: v / np.linalg.norm(v) for i, v in sound.items() if v.any()}
    links = {i: [j for j in unit if j != i and unit[i] @ unit[j] >= 0.949999] for i in unit}
    label = {i: i for i, _ in vectors}
    while any(label[j] < label[i] for i in links for j in links[i]):
        for i in links:
            label[i] = min([label[i], *(label[j] for j in links[i])])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar_vectors(table, 0.949999).collect()}
    assert got == {i: (len(links.get(i, ())), label[i], label[i] == i) for i in label}
    assert top_matches(table.limit(0), table).count() == similar_vectors(table.limit(0)).count() == 0


def test_repeated_vectors(spark):
    rows = [(1, [4.0, 0.0]), (2, [3.0, 0.0]), (2, [3.0, 0.0]), (3, [2.0, 1.0]), (4, [0.0, 5.0]), (3, [0.0, 9.0])]
    table = spark.createDataFrame(rows, "id long, embedding array<double>")
    found = top_matches(table, table.where("id = 1"), k=3, id_column="id").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 12), (1, 2, 3, 8), (1, 3, 3, 0)]
    got = sorted(map(tuple, similar_vectors(table, 0.95, id_column="id").collect()))
    assert got == [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False)]


def test_blocks_keep_tasks_busy_and_bounded():
    assert block_size(50_000, 64, 8) == 12_500
    assert block_size(10**9, 64, 8) * 64 * 8 == BLOCK_BYTES
    assert block_size(3, 10**8, 8) == 1


@pytest.mark.parametrize("spread", [0.0, 30.0, 1000.0])
def test_cover_tree_search(spread):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(40, 16)) * 1000
    points = np.floor(middles[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) * spread)
    order, nodes, radii = cover_tree(points)
    assert sorted(order) == list(range(4000)) and len(nodes) > 16
    tree = CoverTree(points[order], nodes, radii)
    for i in range(len(nodes)):
        inside = tree.points[tree.start[i] : tree.end[i]]
        assert np.linalg.norm(inside - tree.centers[i], axis=1).max() <= radii[i] + 1e-6
    chosen = np.arange(0, 4000, 9)
    asked_order, *rest = cover_tree(points[chosen])
    asked, ids = CoverTree(points[chosen][asked_order], *rest), chosen[asked_order]
    best = Best(np.full(len(ids), -np.inf), 5)
    formed = search(asked, ids, tree, order, best)
    scores = asked.points @ points.T
    scores[np.arange(len(ids)), ids] = -np.inf
    want = np.lexsort((np.broadcast_to(np.arange(4000), scores.shape), -scores), axis=1)[:, :5]
    assert (best.ids == want).all()
    if spread < 100:  # groups that lie apart are mostly skipped
        assert formed < len(ids) * 4000 / 2


def test_secrets(spark, docs, none):
    rng = random.Random(2)
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(60)]  # made-up credentials
    texts = [f'one token = "{h}" two' for h in hexes] + [f"{' '.join(words(rng, 5))} {w * 4}" for w in words(rng, 60, "hijklmno")]
    texts += ["bare " + hexes[0][:28], "PassWord: short", "AKIA" + "Q7" * 8, None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(table, learn_secret_formats(table)).collect()}
    assert all([s[0] for s in got[i]] == ["assign", "hex"] for i in range(60))
    assert not any(got[i] for i in range(60, 120))
    assert got[120] == [("format", 5, 33)] and got[121] == [] and got[122] == [("access", 0, 20)] and got[123] == []
    assert scan_secrets(none, learn_secret_formats(none)).count() == 0


def test_many_bare_secrets(spark):
    rng = random.Random(7)
    made = lambda n: "".join(rng.choices("0123456789abcdef", k=n))  # made-up credentials
    bare = [made(rng.randint(20, 30)) for _ in range(400)]
    plain = ["".join(rng.choices("0123456789", k=16)) for _ in range(100)]
    plain += ["internationalization", "wiki/Climate_change_in_2020", "2020-12-31/2021-01-31", "=" * 60, "CONSTANTINOPLE-ISTANBUL"]
    texts = [f"token = {made(40)}" for _ in range(40)] + [f"see {x} here" for x in bare + plain]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in scan_secrets(table, learn_secret_formats(table)).collect()}
    assert [got[40 + i] for i in range(400)] == [[("format", 4, 4 + len(x))] for x in bare]
    assert not any(got[i] for i in range(440, len(texts)))


def test_mixing(spark, docs, none, rows):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 50), (None, 40), ("d", 0)], "source string, source_size long")
    # b and the empty source reach three times their size; 170 are left for the weights 1, 3 and 2.
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 170 / 6, "b": 30, "c": 170 * 3 / 6, "d": 0, None: 170 * 2 / 6})
    mixed = mix_sources(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r.copies <= 3 for r in mixed)
    assert sorted(r.size for r in mixed) == sorted(len((r[1] or "").split()) if "\u00a0" not in (r[1] or "") else 6 for r in rows)
    again = Counter((r.doc_id, r.copies) for r in mix_sources(docs.repartition(5)).collect())
    assert again == Counter((r.doc_id, r.copies) for r in mixed)
    assert take_mix(docs).count() == sum(r.copies for r in mixed)
    assert mix_sources(none).count() == 0


def test_languages(spark, docs, none):
    rng = random.Random(4)
    made = lambda letters: " ".join(words(rng, 30, letters)).capitalize() + "."
    table = spark.createDataFrame([(f, made(t)) for f, t in (("aa", "abcdx"), ("bb", "efghx")) for _ in range(40)], "lang string, text string")
    model = learn_languages(table, vocabulary=50)
    new = spark.createDataFrame([("aa", made("abcdx")), ("bb", made("efghx")), ("und", None), ("und", "12 ²! _")], "want string, text string")
    got = identify_languages(new, model).collect()
    assert [r.lang_pred for r in got] == [r.want for r in got] and [r.score > 0 for r in got] == [True, True, False, False]
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(none)).collect()} == {"und"}


def test_rare_languages(spark):
    rng = random.Random(9)
    made = lambda letters: " ".join(words(rng, 30, letters))
    known = [("big", made("abcdefgh")) for _ in range(3000)] + [("rare", made("stuvwxyz")) for _ in range(6)]
    table = spark.createDataFrame(known, "lang string, text string")
    model = learn_languages(table, sample_docs=100, vocabulary=100)
    assert sum(any(c in "stuvwxyz" for c in word) for word in model.words) >= 100
    new = spark.createDataFrame([(x, made(t)) for x, t in (("big", "abcdefgh"), ("rare", "stuvwxyz")) for _ in range(20)], "want string, text string")
    assert all(r.lang_pred == r.want for r in identify_languages(new, model).collect())


def grams(text: str | None, n: int) -> frozenset:
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return frozenset(tuple(found[i : i + n]) for i in range(max(1, len(found) - n + 1))) if found else frozenset()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, none, rows, n, percent):
    sets = {r[0]: grams(r[1], n) for r in rows if r[0] is not None}
    label = {i: i for i in sets}
    links = [(i, j) for i, j in itertools.combinations(sets, 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    for _ in range(9):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    got = near_duplicates(docs, n, percent).where("doc_id is not null").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert len(got) == len(rows) - 1
    kept = keep_one_of_each(docs, n, percent)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([None, *(i for i in label if label[i] == i)])
    assert near_duplicates(none).count() == 0


@pytest.mark.parametrize("length", [65_535, 65_536, 65_537, 131_072, 400_000])
def test_very_long_words_stay_whole(length):
    word = bytes(random.Random(length).choices(b"abcdefghABC+/=", k=length))
    assert len(word_hashes(word)) == 1
    for blanks in (1, 2, 65_535, 65_536):
        assert word_hashes(b" " * blanks + word).tolist() == word_hashes(word).tolist()
        assert word_hashes(b"ab " + word + b" " * blanks + b"cd").tolist() == [int(word_hashes(w)[0]) for w in (b"ab", word, b"cd")]
    assert word_hashes(word)[0] != word_hashes(word[:-1])[0]


@pytest.mark.parametrize("percent", [80, 90])
def test_possible_links_connect_what_all_pairs_connect(percent):
    random = np.random.default_rng(1)

    def classes(pairs, number):
        of = list(range(number))
        for a, b in pairs:
            low, high = sorted((of[a], of[b]))
            of = [low if x == high else x for x in of]
        return of

    for number in range(1, 60):
        spreads = random.integers(0, 4, (number, 32)).astype(np.int32)
        half = number // 2
        spreads[half:] = spreads[0] + (random.random((number - half, 32)) < 0.06)
        sizes = spreads.sum(axis=1).astype(np.int64)
        every = []
        for i in range(number):
            for j in range(i):
                apart = int(np.abs(spreads[i] - spreads[j]).sum())
                common = (int(sizes[i] + sizes[j]) - apart) // 2  # at most so many n-grams are in both
                if 100 * common >= percent * (int(sizes[i] + sizes[j]) - common):
                    every.append((i, j))
        found = possible_links(sizes, spreads, percent)
        assert classes(found, number) == classes(every, number)
        assert len(found) < number


def test_main_text():
    page = """<html><head><title>T</title></head><body><div class=cookie-notice>We use cookies.</div><nav><a href=/>Home</a></nav>
    <article><header><h1>Snow &amp; ice</h1></header><p>It snowed<b>!</b> All  night long, and the roads were closed until the next day.<br>Then it thawed.
    <script>var a = "<p>no</p>"</script><!-- <p>no</p> --></article><div id="comments"><p>First! I like this text about the snow very much, thank you.</p></div><footer>&copy; x</footer>"""
    assert main_text(page) == "Snow & ice It snowed! All night long, and the roads were closed until the next day. Then it thawed."
    assert [main_text(x) for x in (None, "", "<p>", "<nav>a</nav>", "</div></p>")] == [""] * 5


@pytest.mark.parametrize(
    "before",
    [
        '<div class="overflow-hidden">', '<div style="overflow:hidden">', '<div aria-hidden="false">', '<body class="has-sidebar">',
        '<body class="sidebar">', '<div data-id="menu">', '<div class="social"><main><div id="widget">',
    ],
)
def test_wrappers_keep_their_article(before):
    text = "It snowed all night long, and the roads in the north were closed until the next day, when it thawed."
    assert main_text(f"{before}<article><p>{text}</p></article>") == text


@pytest.mark.parametrize("kind", ["hidden", "aria-hidden=true", 'style="color:red; display: none"', 'class="site-footer"', "id=comments"])
def test_hidden_and_named_parts_go(kind):
    text = "It snowed all night long, and the roads in the north were closed until the next day, when it thawed."
    assert main_text(f"<article><p>{text}</p></article><div {kind}><p>{text}</p></div>") == text


def test_minimum_cut_is_least():
    rng = random.Random(8)
    for _ in range(60):
        costs = [rng.uniform(-3, 3) for _ in range(6)]
        edges = {(i, j): rng.uniform(0, 2) for i, j in itertools.combinations(range(6), 2) if rng.random() < 0.5}
        total = lambda kept: sum(max(0, c) if not k else max(0, -c) for c, k in zip(costs, kept)) + sum(w for (i, j), w in edges.items() if kept[i] != kept[j])
        assert total(minimum_cut(costs, edges)) == pytest.approx(min(map(total, itertools.product([False, True], repeat=6))))


def test_common_lines(docs, none, rows):
    key = lambda line: line.strip(" \t\n\r\x0b\x0c").lower()
    found = Counter(k for r in rows for k in {key(line) for line in (r[1] or "").split("\n")})
    got = drop_common_lines(docs, common_from=10)
    want = Counter()
    for r in rows:
        lines = (r[1] or "").split("\n")
        left = [line for line in lines if not key(line) or found[key(line)] < 10]
        want[r[0], len(lines), len(lines) - len(left), "\n".join(left)] += 1
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()) == want
    assert sum(k[2] * n for k, n in want.items()) > 20
    assert drop_common_lines(none).count() == 0


def test_dropped_lines_come_from_the_runs(spark, docs, monkeypatch):
    monkeypatch.setattr(LineRuns, "common", lambda self: self.levels[-1][0].limit(0))
    assert drop_common_lines(docs).where("n_dropped > 0").isEmpty()


def test_first_document_keeps_common_lines(spark):
    copied, shared = "One text\nof two lines", "of two lines\nand one more"
    texts = [(9 - i, copied) for i in range(9)] + [(20, shared), (0, "own\n OF two lines"), (None, copied), (None, "no id")]
    texts += [(None, "only without ids")] * 12
    got = drop_common_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(3), keep_first=True)
    left = Counter((r.doc_id, r.text, r.n_dropped) for r in got.collect())
    want = Counter([(0, "own\n OF two lines", 0), (1, copied.split("\n")[0], 1), (20, "and one more", 1), (None, "no id", 0)])
    want += Counter([(i, "", 2) for i in [*range(2, 10), None]]) + Counter([(None, "only without ids", 0)] * 12)
    assert left == want


def test_pipeline_keeps_one_of_many_copies(spark):
    rng = random.Random(6)
    text = "\n".join(" ".join(words(rng, 9)) for _ in range(5))
    docs = spark.createDataFrame([(i, text, len(text)) for i in range(12)], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.without_near_duplicates(spark, corpus_pipeline.without_common_lines(spark, docs, ""), "")
    assert [r.text for r in left.where("n_chars > 0").collect()] == [text]


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(chain).collect()} == {0}
