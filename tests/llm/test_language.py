import numpy as np
import pytest

from domusight.llm import language
from tests.llm.rows import documents, odd_documents

# Made-up sentences for the test.
ENGLISH = ["the house near the river was sold to the young teacher", "they were walking through the quiet street and talking", "nothing is better than this weather"]
GERMAN = ["das haus am fluss wurde an die junge lehrerin verkauft", "sie gingen durch die ruhige straße und sprachen", "nichts ist schöner als dieses wetter"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN] + [("ignored", None), (None, "fr")]
    return language.train_languages(spark.createDataFrame(rows, "text string, lang string"))


def test_known_and_unseen_words(spark, model):
    assert model.languages == ["de", "en"]
    assert {len(g) for g in model.grams} == {1, 2, 3, 4, 5}
    texts = {1: "the teacher was talking", 2: "Die Lehrerin sprach", 3: "walked weathering", 4: "Verkäufe schönste sprachlich", 5: None, 6: "", 7: "12 ½ !"}
    found = {r.doc_id: r.guess for r in language.identify_languages(documents(spark, texts), model).collect()}
    assert [found[k].lang for k in range(1, 8)] == ["en", "de", "en", "de", "und", "und", "und"]
    assert all(0.5 < found[k].score <= 1 for k in range(1, 5)) and found[5].score == 0


def test_longest_known_gram_decides(model):
    scores = language._Scores(model._replace(words={}, grams={"<qx": np.array([-1.0, -9.0]), "q": np.array([-9.0, -1.0])}))
    assert scores.rows[scores["qxz"]].tolist() == [-1.0, -9.0]
    assert scores.rows[scores["aq"]].tolist() == [-9.0, -1.0]
    assert scores.rows[scores["zzz"]].tolist() == [0.0, 0.0]


def test_odd_rows(spark, model):
    docs = odd_documents(spark)
    assert language.identify_languages(docs, model).count() == docs.count()
    empty = language.train_languages(docs.limit(0))
    assert {r.guess.lang for r in language.identify_languages(docs, empty).collect()} == {"und"}
