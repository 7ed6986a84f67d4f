import hashlib
import random

import pytest
from pyspark.sql import functions as F

from domusight.llm import repeated_bytes
from tests.llm.rows import documents, odd_documents, prose


def slow_cut(texts, size):
    """Remove each byte of a string of ``size`` that a document with a smaller id holds."""
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        strings = [data[a:a + size] for a in range(len(data) - size + 1)]
        gone = bytearray(len(data))
        for a, string in enumerate(strings):
            if string in seen:
                gone[a:a + size] = b"\x01" * size
        seen.update(strings)
        edges = [a for a in range(len(data)) if gone[a] and (a == 0 or not gone[a - 1])]
        out[doc_id] = (bytes(b for b, g in zip(data, gone) if not g), len(edges))
    return out


def cut(spark, texts, **options):
    rows = repeated_bytes.cut_repeats(documents(spark, texts).repartition(3), **options).collect()
    return {r.doc_id: (bytes(r.kept), len(r.spans)) for r in rows}


def mixed_texts():
    pick = random.Random(5)
    common, passage = "A line that most pages carry at their end.\n", prose(70, 4)
    texts = {1: None, 2: "", 3: "short", 4: "-" * 3000, 5: "x" + "-" * 700, 6: "ab" * 400, 7: "b" + "ab" * 60 + "\0" * 90, 8: "\0" * 200}
    for k in range(10, 60):
        parts = [prose(pick.randrange(30), 2), common, passage[pick.randrange(40):pick.randrange(60, len(passage))], prose(k + 100, 1), "é漢🙂" * pick.randrange(12)]
        pick.shuffle(parts)
        texts[k] = "".join(parts)
    texts |= {60 + k: texts[10] for k in range(20)}
    texts |= {90 + k: f"{prose(900 + k, 1)} {common * 2}{k}" for k in range(30)}
    return texts


@pytest.mark.parametrize("options", [{}, {"bucket_bytes": 3000, "common_docs": 5}, {"min_bytes": 33}])
def test_matches_slow_model(spark, options):
    texts = mixed_texts()
    assert cut(spark, texts, **options) == slow_cut(texts, options.get("min_bytes", repeated_bytes.MIN_BYTES))


def test_groups_hold_all_occurrences():
    shared = b"the same forty bytes stand in all of these"
    texts = [b"1" + shared + b"a", b"2" + shared + b"b", b"3" + shared + b"b"]
    found = {(length, tuple(sorted(zip(text.tolist(), start.tolist())))) for length, text, start in repeated_bytes.maximal_repeats(texts, 32)}
    assert found == {(len(shared), ((0, 1), (1, 1), (2, 1))), (len(shared) + 1, ((1, 1), (2, 1)))}


def test_digests(spark, tmp_path):
    documents(spark, {1: prose(1), 2: prose(1) + "new", 3: None}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in repeated_bytes.repeated_bytes_job(spark, str(tmp_path)).collect()}
    n = len(prose(1))
    assert rows == {1: (n, 0, 0, hashlib.sha256(prose(1).encode()).hexdigest()), 2: (n + 3, n, 1, hashlib.sha256(b"new").hexdigest()),
                    3: (0, 0, 0, hashlib.sha256(b"").hexdigest())}


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = repeated_bytes.cut_repeats(docs)
    assert found.count() == docs.count()
    # A row without an id loses what documents with an id hold; repeated ids keep their text.
    rows = [(1, prose(1)), (None, prose(1)), (None, prose(2)), (4, prose(3)), (4, prose(3))]
    left = repeated_bytes.cut_repeats(documents(spark, rows)).select("doc_id", F.octet_length("kept").alias("n")).collect()
    assert sorted((r.doc_id or 0, r.n) for r in left) == sorted([(1, len(prose(1))), (0, 0), (0, len(prose(2))), (4, len(prose(3))), (4, len(prose(3)))])
    assert repeated_bytes.cut_repeats(docs.limit(0)).count() == 0
