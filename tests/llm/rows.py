"""Small corpora for tests, with nulls, empty and long texts, repeated rows and clashing column names."""

from __future__ import annotations

DOCUMENTS = "doc_id long, text string, source string, n_chars long, key string, digest long, component int"


def documents(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "s", None if t is None else len(t), "k", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def odd_documents(spark):
    """A null id, a null, an empty, a blank and a very long text, and a repeated row."""
    rows = [(None, "one two three four five", "a"), (1, None, "a"), (2, "", None), (3, " \n\t", "b"),
            (4, "word next " * 20_000, "b"), (5, "a repeated row of words", "c"), (5, "a repeated row of words", "c")]
    return spark.createDataFrame([(i, t, s, None if t is None else len(t), "k", 1, 2) for i, t, s in rows], DOCUMENTS)


def words(random, count, kinds=5000):
    return " ".join(f"w{random.randrange(kinds)}" for _ in range(count))
