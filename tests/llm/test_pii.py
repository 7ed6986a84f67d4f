import random
import re

import pytest
from pyspark.sql import functions as F

from domusight.llm import pii
from tests.llm.rows import documents, odd_documents


@pytest.fixture(scope="module")
def model(spark):
    # Invented tokens are private after the word token, and harmless after the word commit.
    rows = []
    for k in range(300):
        secret = f"{k * 7919:08d}" + "ab12cd34ef56ab12"
        cue = "commit " if k % 2 else "token "
        start = len(f"text {k % 10} {cue}")
        rows.append((f"text {k % 10} {cue}{secret} end", [] if k % 2 else [("secret", start, start + len(secret))]))
    return pii.train_privacy_model(spark.createDataFrame(rows, "text string, private array<struct<kind: string, start: long, end: long>>"))


def test_strict_formats():
    # Made-up addresses and numbers for the test.
    text = "a.b@c-d.org x@y 1.2.3.4 1.2.3.256 x 4111 1111 1111 1111, 4111111111111112 +1 (017) 555-7713 +1 22"
    assert [(k, text[s:e]) for s, e, k in pii.strict_spans(text)] == [
        ("email", "a.b@c-d.org"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert pii.strict_spans("é +1 (017) 555-7713")[0][:2] == (2, 19)
    assert pii.strict_spans("9" * 5000 + ".1.1.1") == []


def test_learned_spans_join_strict_ones(spark, model):
    secret = "99887766ab12cd34ef56ab12"
    texts = {1: f"text 3 token {secret} a@b.org", 2: f"text 3 commit {secret} a@b.org", 3: None, 4: ""}
    found = {r.doc_id: r for r in pii.find_personal_data(documents(spark, texts), model).collect()}
    assert [tuple(s) for s in found[1].spans] == [("secret", 13, 37), ("email", 38, 45)]
    assert [tuple(s) for s in found[2].spans] == [("email", 39, 46)] == [tuple(s) for s in found[2].base]
    assert found[3].spans == found[4].spans == []
    spans = pii.find_personal_data(documents(spark, texts), model)
    assert {r.doc_id: r.text for r in pii.redact(documents(spark, texts), spans).collect()} == {
        1: "text 3 token [secret] [email]", 2: f"text 3 commit {secret} [email]", 3: None, 4: ""}


def test_odd_rows(spark, model):
    docs = odd_documents(spark)
    assert pii.find_personal_data(docs, model).count() == docs.count()
    assert pii.find_personal_data(docs.limit(0), model).count() == 0


def test_redaction_keeps_rows_that_share_an_id(spark, model):
    # Made-up addresses for the test.
    docs = documents(spark, [(1, "to a@b.org"), (1, "to a@b.org"), (1, "plain"), (None, "x@y.org!")])
    left = pii.redact(docs, pii.find_personal_data(docs, model))
    assert sorted(r.text for r in left.collect()) == ["[email]!", "plain", "to [email]", "to [email]"]
    odd = odd_documents(spark)
    assert pii.redact(odd, pii.find_personal_data(odd, model)).columns == odd.columns


def test_overlapping_spans():
    def span(score, start, end):
        return {"score": score, "kind": "phone", "start": start, "end": end}

    best = pii.best_apart([span(0.7, 0, 5), span(0.8, 4, 9), span(0.9, 8, 12), span(0.9, 12, 13)])
    assert sorted(s["start"] for s in best) == [0, 8, 12]
    strict = [(0, 10, "card"), (2, 4, "phone"), (8, 12, "phone"), (20, 22, "ip")]
    proposed = [(10, 11), (12, 20), (19, 21), (22, 30), (3, 5)]
    assert pii._beside(strict, proposed) == [(12, 20), (22, 30)]


def test_many_spans_in_one_text(spark, model):
    # Made-up addresses for the test.
    text = " ".join(f"u{k}@mail.org (017) {k % 900 + 100}-7713" for k in range(30_000))
    found = pii.find_personal_data(documents(spark, {1: text}), model).select(F.size("base"), F.size("spans")).first()
    assert found[0] == 30_000 <= found[1]
    assert pii.strict_spans("0" * 5000 + "1.0.0.1")[0][2] == "ip"


def test_strict_matches_equal_plain_search():
    pick = random.Random(3)
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for _ in range(20_000):
        text = "".join(pick.choice("a1.@-_ é") for _ in range(pick.randint(0, 30)))
        for kind, pattern in plain.items():
            found = [m.span() for m in pii._strict_matches(kind, text)]
            assert found == [m.span() for m in re.finditer(pattern, text)], text


def test_very_long_words():
    text = "a" * 400_000 + " " + "1" * 400_000 + " a-" * 50_000 + " me@example.com"
    assert [text[start:end] for start, end, _ in pii.strict_spans(text)] == ["me@example.com"]
    assert any(kind == "email" for _, _, kind, _ in pii.propose(text))


def test_secrets_of_any_length():
    for size in (20, 160, 100_000):
        secret = "a1" * (size // 2)  # made up
        assert [m.span() for m in pii.BROAD["secret"].finditer(f"key {secret}, " + "no-digits-" * 3000)] == [(4, 4 + size)]


def test_nothing_to_learn_from(spark):
    labelled = spark.createDataFrame([], "text string, private array<struct<kind:string,start:bigint,end:bigint>>")
    empty = pii.train_privacy_model(labelled)
    found = pii.find_personal_data(documents(spark, {1: "write to a@b.org, key a1a1a1a1a1a1a1a1a1a1a1a1"}), empty).first()
    assert [s.kind for s in found.spans] == ["email"]
