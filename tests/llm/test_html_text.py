import itertools

import numpy as np
import pytest

from domusight.llm import html_text
from tests.llm.rows import prose


def page(seed, shape):
    lines = prose(seed, 9).split("\n")
    body = "".join(f"<p>{line}</p>" for line in lines)
    menu = "<nav><ul><li><a href='/'>Home</a><li><a href='/n'>News</a></ul></nav>"
    tail = f"<div class='comments'><p>{prose(seed + 500, 2)}</p></div><footer>&copy; Site</footer>"
    return f"<html><title>t</title><body>{menu}<{shape}>{body}</{shape}>{tail}</body></html>", "\n".join(lines)


@pytest.fixture(scope="module")
def extractor():
    return html_text.fit_extractor([page(k, shape) for k in range(40) for shape in ("article", "div", "main")])


def test_held_out_pages(extractor):
    pages = [page(k, shape) for k in range(100, 160) for shape in ("article", "div", "main", "section")]
    assert sum(extractor.main_text(h) == text for h, text in pages) >= 0.95 * len(pages)


def test_blocks():
    found = html_text.leaf_blocks(
        "<!-- <p>no --><script>var t='</p><p>no'</script><p>one &amp;\n two<br>three<p><b>four <a href='>'>link</a></p> five < 6<style>x")
    assert [b.text for b in found] == ["one & two three", "four link", "five < 6"]
    assert found[1].around == ("<p>",) and found[1].linked > 0.3
    assert html_text.leaf_blocks("") == [] and html_text.leaf_blocks("</div></p>") == []


def test_viterbi_finds_the_best_labelling(extractor):
    html, _ = page(7, "div")
    blocks = html_text.leaf_blocks(html)
    gains = [sum(extractor.weights.get(f, 0.0) for f in fs) for fs in html_text._features(blocks)]

    def total(labels):
        return sum(g for g, y in zip(gains, labels) if y) + sum(extractor.moves[a, b] for a, b in zip(labels, labels[1:]))

    best = max(itertools.product((0, 1), repeat=len(blocks)), key=total)
    assert extractor.main_text(html) == "\n".join(b.text for b, y in zip(blocks, best) if y)


def test_odd_pages(spark, extractor):
    rows = [(1, None), (2, ""), (None, page(1, "article")[0]), (3, "<p" * 50), (4, "<div>" * 3000 + "deep"), (4, "<a <b> \" ' >")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, html string, main_text string")
    found = html_text.extract_text(pages.drop("main_text"), extractor).collect()
    assert len(found) == 6 and {r.main_text for r in found if r.page_id in (1, 2)} == {""}
    assert html_text.extract_text(pages.drop("main_text").limit(0), extractor).count() == 0
    labelled = spark.createDataFrame([page(k, "div") for k in range(9)], "html string, main_text string")
    assert isinstance(html_text.train_extractor(labelled, 5).moves, np.ndarray)
    assert html_text.fit_extractor([]).main_text("<p>x") in ("", "x")
