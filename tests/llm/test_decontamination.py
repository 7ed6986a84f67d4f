import re

import pytest
from pyspark.sql import functions as F

from domusight.llm import decontamination
from tests.llm.rows import documents, odd_documents, prose


def slow_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def slow_hits(text, items):
    words, hit, found = slow_words(text), set(), set()
    for item, passage in items:
        wanted = slow_words(passage)
        size = min(13, len(wanted))
        for a in range(len(wanted) - size + 1 if size else 0):
            for b in range(len(words) - size + 1):
                if words[b:b + size] == wanted[a:a + size]:
                    hit.update(range(b, b + size))
                    found.update([] if item is None else [str(item)])
    return len(words), len(hit), sorted(found)


ITEMS = [(1, prose(50, 3)), (2, "Copper valley"), (3, "é"), (4, None), (5, " ,; "), (10, prose(50, 3)), (11, prose(51, 1, 14)), (None, prose(52, 2)), (None, prose(50, 1))]
TEXTS = {
    1: prose(1) + " so " + prose(50, 3) + " and on " + prose(2), 2: prose(50, 3)[7:110], 3: "the COPPER-valley, é", 4: prose(51, 1, 14) * 3,
    10: prose(4) + " " + prose(52, 2), 5: prose(3), 6: None, 7: "", 8: "É é copper copper valley valley", 9: prose(50, 2).upper() + " é" + prose(51, 1, 13),
}


@pytest.mark.parametrize("block_words", [1, 40, 2_000_000])
def test_hits_match_slow_search(spark, block_words):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.search_benchmark(documents(spark, TEXTS), benchmark, block_words=block_words).collect()
    assert {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in found} == {
        k: slow_hits(t, ITEMS) for k, t in TEXTS.items()}


def test_contaminated_documents_go(spark):
    benchmark = spark.createDataFrame([(1, prose(50, 3)), (None, prose(1))], "item_id long, text string")
    texts = {1: prose(1, 60), 2: prose(2, 30) + prose(50, 3), 3: prose(3, 900) + prose(50, 3), 4: None}
    kept = decontamination.decontaminate(documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]


def test_share_border(spark):
    rows = spark.createDataFrame([((100, 5),), ((101, 5),), ((0, 0),), ((19, 1),)], "found struct<n_words: long, n_hit: long>")
    verdict = rows.select(decontamination.is_contaminated(F.col("found")).alias("v"))
    assert [r.v for r in verdict.collect()] == [True, False, False, True]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    benchmark = spark.createDataFrame([(1, "漢字 \U0001f600")], "item_id long, text string")
    kept = decontamination.decontaminate(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 1
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert decontamination.decontaminate(docs.limit(0), benchmark).count() == 0
