"""Texts that are hard for their length. Pages and credentials are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from stationflow.llm.html_text import main_text
from stationflow.llm.secret_scan import _outside


def test_candidates_outside_spans_as_one_by_one():
    rng = random.Random(6)
    for _ in range(200):
        text = "".join(rng.choices("ab ", k=80))
        candidates = list(re.finditer(r"\w+", text))
        spans = [(start, rng.randrange(3), start + rng.randint(1, 15), "") for start in rng.choices(range(80), k=rng.randrange(8))]
        want = [m for m in candidates if not any(s[0] < m.end() and m.start() < s[2] for s in spans)]
        assert _outside(candidates, spans) == want


@pytest.mark.parametrize("attribute", ["title=Don't", "title=\"a > b\"", "title='a > b'", "data-x='it' \"", "alt = 'x>' b", "'"])
def test_attributes_leave_no_trace(attribute):
    words = "These are enough words for an article, and all of them should be found in its text."
    page = f"<article><p {attribute}>{words}</p><p>It's the second one, isn't it? {words}</p></article>"
    assert main_text(page) == f"{words} It's the second one, isn't it? {words}"


@pytest.mark.parametrize("part,end", [("<b ", '"'), ("<!", ""), ("<a href='", ""), ("<script ", "'")])
def test_unclosed_markup_takes_no_time(part, end):
    start = time.perf_counter()
    main_text("<p>Some words.</p>" + part * 50_000 + end)
    assert time.perf_counter() - start < 5
