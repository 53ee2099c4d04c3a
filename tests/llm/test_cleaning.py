"""Line dedup, benchmark decontamination and page texts."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from ohlcflow.llm import decontamination, html_text, line_dedup
from tests.llm.helpers import ODD, WHITE, documents, lower_ascii, prose


def test_common_lines_go_from_every_document(spark):
    texts = [*ODD, *(f"{prose(5, i)}\n Shared LINE\t\n\n{prose(4, i)}" for i in range(9)), "shared line", "shared line\nshared line", *["nine times"] * 9]
    key = lambda line: lower_ascii(line).strip(WHITE)
    split = [(text or "").split("\n") for text in texts]
    seen = Counter(k for lines in split for k in set(map(key, lines)) if k)
    kept = [[line for line in lines if seen[key(line)] < 10] for lines in split]
    found = line_dedup.drop_common_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == ["\n".join(lines) for lines in kept]
    assert [(r["n_lines"], r["n_dropped"]) for r in found] == [(len(a), len(a) - len(b)) for a, b in zip(split, kept)]
    assert found[0]["bits"] == "b"
    assert line_dedup.drop_common_lines(documents(spark, [])).collect() == []


def test_helper_columns_do_not_clash(spark):
    docs = documents(spark, [f"shared\n{i}" for i in range(12)]).withColumnsRenamed({"bits": "_shared", "score": "_Left", "size": "_found_in"})
    found = line_dedup.drop_common_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["_shared"], r["_Left"], r["_found_in"]) for r in found] == [(str(i), "b", "s", "z") for i in range(12)]


@pytest.mark.parametrize("batches", [1, 7])
def test_the_number_of_batches_does_not_matter(spark, batches):
    docs = documents(spark, [f"a\n{i % 3}\n{i % 2}" for i in range(30)])
    assert line_dedup.common_lines(docs, min_docs=11, batches=batches).count() == 3


def hits(text, items, window=13):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(t or ""))
    words, hit, found = find(text), set(), set()
    for name, item in items:
        item = find(item)
        grams = {tuple(item[i:i + window]) for i in range(max(1, len(item) - window + 1))} if item else set()
        for gram in grams:
            for i in range(len(words) - len(gram) + 1):
                if tuple(words[i:i + len(gram)]) == gram:
                    hit.update(range(i, i + len(gram)))
                    found.add(str(name))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("short", [[], ["Two words"], ["one", "a b c d e f g h"]])
def test_benchmark_hits_equal_brute_force(spark, short):
    items = list(enumerate([prose(40, 100), prose(13, 101), prose(20, 102), None, "", "?!", *short]))
    quoted = items[0][1].split()
    texts = [*(t for t in ODD if t != ODD[7]), items[0][1].upper().replace(" ", ", "), f"{prose(9, 1)} {' '.join(quoted[3:15])}",
             f"{prose(9, 1)} {' '.join(quoted[3:16])} {prose(300, 2)}", f"{items[1][1]} {items[2][1]} two words one", " ".join(quoted[:30] + quoted[5:25]), "a b c d e f g h i"]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = decontamination.benchmark_hits(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_hit"], r["items"], r["contaminated"]) for r in found] == [hits(text, items) for text in texts]
    kept = decontamination.remove_contaminated(documents(spark, texts), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in found if not r["contaminated"]}


def test_nothing_to_compare(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert {r["n_hit"] for r in decontamination.benchmark_hits(documents(spark, ODD), benchmark).collect()} == {0}
    assert decontamination.benchmark_hits(documents(spark, []), benchmark).collect() == []


def test_large_benchmarks_are_joined_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", 0)
    benchmark = spark.createDataFrame([(1, prose(20, 3))], "item_id long, text string")
    assert decontamination.benchmark_hits(documents(spark, [prose(20, 3)]), benchmark).first()["n_hit"] == 20


ARTICLE = "<h1>Title &amp; more</h1><p>First long sentence, with commas, and\n more of it.<p><b>Bold</b>er text<br>goes on.</p><ul><li>One<li>Two</ul>"
TEXT = "Title & more First long sentence, with commas, and more of it. Bolder text goes on. One Two"


@pytest.mark.parametrize("page, text", [
    (f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a>Menu</a></nav><article>{ARTICLE}</article><footer>Foot, long, foot.</footer>", TEXT),
    (f"<body><header>Site</header><div id=content>{ARTICLE}</div><div class='sidebar'><p>Side, text, here.</p></div><form>Search<input></form>", TEXT),
    (f"<main><article>{ARTICLE}<script>if (a<b) '</p>'</script></article><section class=comments><p>I, too, think so.</p></section></main>", TEXT),
    (f"<body><div class='cookie-notice'>We use cookies, sorry.</div><article>{ARTICLE}<!-- hidden --><aside>Related, and more.</aside></article>", TEXT),
    (f"<div class='content-sidebar-wrap'><article>{ARTICLE}</article><div class=sidebar><p>Side, text, here.</p></div></div>", TEXT),
    (f"<main><h2>News</h2><div class='wide has-sidebar'><article>{ARTICLE}</article></div></main>", f"News {TEXT}"),
    (f"<article><div class='elementor-widget-container'>{ARTICLE}</div><div class=share>Share, now.</div></article>", TEXT),
    (f"<body><div class='elementor-widget-container'>{ARTICLE}</div><div class=menu>Menu</div>", TEXT),
    (f"<main><article>{ARTICLE}</article><div class=related><article><p>Another, long text, with commas.</p></article></div></main>", TEXT),
    (f"<div id=content>{ARTICLE}</div><div class=comments><article><p>I, too, think so, and more.</p></article></div>", TEXT),
    ("", ""), ("plain text &lt;only&gt;", "plain text <only>"), ("<nav>Menu</nav>", ""), ("<p>a<p>b</div></span>", "a b"), ("<" * 50, "<" * 50),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


LONG = "A longer sentence, with commas, that says a little more than the menu does. " * 3


@pytest.mark.parametrize("page, text", [
    (f"<ul><li><a href=/>Home</a><li><a href=/s>Shop</a><li><a href=/c>Contact</a></ul><h1>Title</h1><p>{LONG}<ul><li>One<li>Two</ul>", f"Title {LONG}One Two"),
    (f"<h1><a href=/t>Title</a></h1><p>{LONG}<p><a href=/m>The study</a></p><div><a>Next</a> | <a>Previous</a></div>", f"Title {LONG}The study"),
    (f"<p>{LONG}<p>See <a>this</a> and <a>that</a>.", f"{LONG}See this and that."),
    ("<ul><li><a>Home</a><li><a>Shop</a></ul>", "Home Shop"),
])
@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_link_lists_leave_the_main_content(page, text, around):
    assert html_text.main_text(f"<body><{around}>{page}</{around}>") == text


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>x</p>", "old"), (2, "<p>x</p>", "old")], "page_id long, html string, text string")
    assert [r["text"] for r in html_text.extract_main_text(pages).orderBy("page_id").collect()] == ["", "x", "x"]
    assert html_text.extract_main_text(pages.where("false")).collect() == []
    assert html_text.main_text("<div>" * 20_000 + "deep") == "deep"
