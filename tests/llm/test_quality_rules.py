import re
from collections import Counter

from domusight.llm import quality_rules
from tests.llm.rows import documents, odd_documents, prose


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = list(zip(words, words[1:], words[2:]))
    often = Counter(runs)
    again = {k + d for k, run in enumerate(runs) if often[run] > 1 for d in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again), failed)


def test_counts_match_slow_model(spark):
    texts = {
        1: prose(1), 2: prose(1) + "\n" + prose(1), 3: "a b a b a b a", 4: "x y z x y", 5: " lead\x0b\x0ctrail \r\n", 6: "", 7: None,
        8: "go " * 200, 9: prose(2, 40) + " a b c d. a b c. b c d", 10: "<a> | #   é漢 \U0001f600", 11: "one\n\n\none\n \none",
    }
    found = quality_rules.measure(documents(spark, texts)).collect()
    assert {r.doc_id: tuple(r.quality)[:5] + (r.quality.base_failed,) for r in found} == {k: slow_counts(t) for k, t in texts.items()}


def test_lines_and_verdicts(spark):
    menu = " | ".join(f"Item{k}" for k in range(80))
    texts = {
        1: prose(1) + "\nHome | News | Contact | Login\nRead more\nWe value your privacy, see our Privacy Policy for all the details.",
        2: menu, 3: prose(2).upper(), 4: prose(3, 6) + "\n" + menu,
    }
    found = {r.doc_id: r for r in quality_rules.clean_documents(documents(spark, texts)).collect()}
    assert set(found) == {1}
    assert found[1].text == prose(1) and found[1].n_chars == len(prose(1))


def test_long_lines_may_mention_stock_phrases(spark):
    article = prose(5, 30).replace("\n", " ") + " They read the privacy policy first. " + prose(6, 30).replace("\n", " ")
    (left,) = quality_rules.clean_documents(documents(spark, {1: article})).collect()
    assert left.text == article


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert quality_rules.measure(docs).count() == docs.count()
    kept = quality_rules.clean_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 4, 4, 4, 5]
    assert quality_rules.clean_documents(docs.limit(0)).count() == 0
