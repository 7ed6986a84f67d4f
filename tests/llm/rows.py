"""Small document tables with odd rows, built for the tests."""

import random

WORDS = "river stone market winter engine garden letter bridge copper valley window harbour silver meadow candle forest".split()


def prose(seed: int, sentences: int = 12, words: int = 11) -> str:
    """Invented sentences, three to a line."""
    pick = random.Random(seed)
    made = [" ".join(pick.choice(WORDS) + str(pick.randrange(90)) for _ in range(words)).capitalize() + "." for _ in range(sentences)]
    return "\n".join(" ".join(made[k:k + 3]) for k in range(0, sentences, 3))


def documents(spark, texts):
    """Documents from ``{doc_id: text}`` or pairs, with the other columns of the table."""
    rows = [(i, t, "en", "made", None if t is None else len(t)) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def odd_documents(spark):
    """Nulls, empty texts, repeated rows, a long text and columns whose names operators also use."""
    from pyspark.sql import functions as F

    rows = [(1, None), (2, ""), (3, " \n\t "), (None, prose(1)), (None, None), (4, prose(2)), (4, prose(2)), (4, prose(3)),
            (5, prose(4, 3000)), (6, "one"), (7, "é ü ß 漢字 \U0001f600")]
    docs = documents(spark, rows)
    for name in ("key", "found", "quality", "n_tokens", "fingerprint", "n_removed", "words", "tile"):
        docs = docs.withColumn(name, F.lit(7))
    return docs
