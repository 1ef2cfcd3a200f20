"""Spelling variants and ranked search against brute force, and main text of labelled pages, on made-up rows."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import pytest

from trialscope.llm import lexical_search, page_text
from trialscope.llm.page_samples import labelled_pages

LETTERS = "abcéß"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- spelling --------------------------------------------------------------------------


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


# --- search ----------------------------------------------------------------------------


def ranked(texts, query, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))
    counts = [Counter(terms(t)) for t in texts]
    total, documents = sum(c.total() for c in counts), sum(bool(c) for c in counts)
    scores = defaultdict(int)
    for term in set(terms(query)):
        weight = floor(1000 * log((2 * documents + 2) / (2 * sum(term in c for c in counts) + 1)))
        for i, c in enumerate(counts):
            if c[term]:
                m = 50 + 50 * c.total() * documents // total
                scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 20 * m))
    best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
    return [(place, i, -s) for place, (s, i) in enumerate(best, 1)]


@pytest.mark.parametrize("k, block", [(5, 2000), (50, 7)])
def test_search_matches_brute_force(spark, monkeypatch, k, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(300)] + ["Über", "x.y", "naïve"]
    draw = lambda n: " ".join(rng.choice(words[: rng.choice([5, 40, 303])]) for _ in range(n))
    texts = [draw(rng.choice([1, 9, 80])) for _ in range(300)]
    texts += [texts[0]] * 90 + [None, "", "..,", draw(30_000)]
    queries = [draw(rng.choice([1, 4, 30])) for _ in range(12)] + [texts[3], texts[3].upper(), None, "", "unseen", "w1 w1 unseen"]
    docs = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], "doc_id long, text string, item_id string, score int").repartition(3)
    items = spark.createDataFrame(list(enumerate(queries)), "item_id int, text string").repartition(2)
    found = defaultdict(list)
    for r in lexical_search.best_documents(docs, items, k).orderBy("item_id", "rank").collect():
        found[r["item_id"]].append(tuple(r)[1:])
    assert found == {i: rows for i, q in enumerate(queries) if (rows := ranked(texts, q, k))}
    assert lexical_search.best_documents(docs.limit(0), items).collect() == lexical_search.best_documents(docs, items.limit(0)).collect() == []


# --- pages -----------------------------------------------------------------------------


def test_blocks_survive_broken_markup():
    page = "<body><ul><li>one<li>two &amp;\n three</ul><p>a<b>b<p>c</div><br>d<script>var t='</p>';</script> e<!-- x --><td>f<a href=x>gh</a></table><p>"
    assert [(b[1], b[2]) for b in page_text.Blocks(page).found] == [("one", 0), ("two & three", 0), ("ab", 0), ("c d e", 0), ("fgh", 2)]
    assert page_text.Blocks("<title>x</title><style>p{}</style>").found == [] and page_text.Blocks("a &lt; b").found == [((), "a < b", 0, False)]


@pytest.fixture(scope="module")
def field():
    return page_text.train(labelled_pages())


def test_unseen_layouts_are_read(field):
    wrong = total = 0
    for page in labelled_pages(300, seed=5):
        blocks = page_text.Blocks(page).found
        labels = field.labels([field.score(*b[:3]) for b in blocks])
        wrong, total = wrong + sum(bool(x) != b[3] for x, b in zip(labels, blocks)), total + len(blocks)
    assert wrong / total < 0.01


def test_labels_are_the_most_probable(field):
    rng, steps = random.Random(1), field.steps
    for n in (1, 2, 6):
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        value = lambda ls: sum(s for s, l in zip(scores, ls) if l) + sum(steps[a, b] for a, b in zip(ls, ls[1:]))
        options = [[i >> b & 1 for b in range(n)] for i in range(2**n)]
        assert value(field.labels(scores)) == pytest.approx(max(map(value, options)))


def test_pages_keep_their_article_only(spark, field):
    # a made-up page
    page = """<html><head><title>No</title></head><body><header><p>Site</p></header><nav><ul><li><a href=/>Home</a></li></ul></nav>
      <div class="cookie-notice"><p>We use cookies.</p><button>OK</button></div>
      <article><h1>A  title</h1><p>First&nbsp;line,\n second.</p><div class="ad">Buy now.</div><p>Caf&eacute; &lt;3.</p></article>
      <div id="comments"><p>Nice, thanks!</p></div><footer>&copy; Site</footer>"""
    rows = [(1, page, "old"), (2, None, "old"), (3, "", "old"), (1, page, "old"), (4, "<article>" + "<p>Some words here.</p>" * 5000, "old")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id int, html string, text string"), field=field).collect()
    text = "A title\nFirst line, second.\nCafé <3."
    assert [tuple(r) for r in found[:4]] == [(1, text, len(text)), (2, "", 0), (3, "", 0), (1, text, len(text))]
    assert found[4]["text"] == "\n".join(["Some words here."] * 5000)
    assert page_text.extract_text(spark.createDataFrame([], "html string"), field=field).collect() == []
