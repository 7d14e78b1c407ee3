"""Grouping spelling variants of words by asymmetric chunks.

Two words one edit apart share a chunk: the edit falls into the first or the second half of the shorter
word and leaves the other half as it is, moved by one place at most. So each word gives its two
halves as chunks, and every word the grams of that length at places where it could hold such a chunk
as the equally long or longer partner. Common beginnings and endings are shared by very many words, so a
chunk is joined together with the piece of the other half that the edit leaves alone as well; that
keeps the candidates few. Every candidate is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import stored

RUNS = re.compile("[A-Za-zÀ-ÿ]+")


def count_words(docs: DataFrame, slip: int | None = 97, shortest: int = 5, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(word, n): runs of Latin letters in all texts, A to Z in lower case, of at least `shortest` characters.

    With `slip`, one in so many pairs of document and word loses a letter, chosen by checksum of both. This gives a corpus
    known misspellings, by which the grouping can be judged; None leaves all words as they are. Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for own, value in zip(batch.column("key"), batch.column("text")):
                if not (value := value.as_py()):
                    continue
                start = crc32(f"{own.as_py() or ''}:".encode())
                for word, n in Counter(RUNS.findall(value.encode().lower().decode())).items():
                    if len(word) < shortest:
                        continue
                    if slip and not (mark := crc32(word.encode(), start)) % slip:
                        at = mark % len(word)
                        word = word[:at] + word[at + 1:]
                        if len(word) < shortest:
                            continue
                    found[word] += n
            words = list(found.items())
            for i in range(0, len(words), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*words[i:i + 100_000]), (pa.string(), pa.int64()))], names=["word", "n"])

    rows = docs.select(docs[key].cast("string").alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _keys(size: Column, longer: int) -> Column:
    """The chunks of a word of `size` characters, each with a piece of the other half: one for every quarter the edit may lie in.

    Asked of a word with `longer` characters more, the grams that it holds at the places of these chunks.
    """
    half = F.floor(size / 2).cast("int")
    first, last = F.floor(half / 2).cast("int"), F.ceil((size - half) / 2).cast("int")
    head = lambda n: F.substring("word", F.lit(1), n)
    tail = lambda n: F.substring("word", size + longer + 1 - n, n)
    key = lambda quarter, *parts: F.xxhash64(F.lit(quarter), size, *parts)
    return F.array(key(4, head(size - last)), key(3, head(half), tail(last)), key(2, head(first), tail(size - half)), key(1, tail(size - first)))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all ordered pairs of different `words` (word, n; each once) that one inserted, deleted or replaced character turns into another."""
    size = F.char_length("word")
    chunks = words.select("word", "n", F.explode(_keys(size, 0)).alias("key"))
    grams = words.select("word", "n", F.lit(1).alias("longer"), F.explode(_keys(size - 1, 1)).alias("key")).unionByName(
        chunks.withColumn("longer", F.lit(0))).withColumnsRenamed({"word": "other", "n": "other_n"})
    near = (chunks.join(grams, "key").where((F.col("longer") == 1) | (F.col("word") < F.col("other")))
            .where(F.levenshtein("word", "other", 1) == 1).select("word", "n", "other", "other_n").distinct())
    near = stored(near, "near-words")
    return near.union(near.select("other", "other_n", "word", "n"))


def group_variants(words: DataFrame) -> DataFrame:
    """Per row of `words` (word, n; each once): word, form, root, n, n_near and form_n.

    form is the most frequent word one edit away (ties: the first in code-point order) if it occurs at least twice as
    often, else null; root is where following forms ends, the word itself without one. n_near counts all words one edit away.
    """
    words = stored(words, "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("other_n"), "other")).alias("most"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("most.other").alias("near"), (-F.col("most.col1")).alias("near_n"))
    often = F.col("near_n") >= 2 * F.col("n")
    found = stored(found.select("word", F.when(often, F.col("near")).alias("form"), "n", "n_near", F.when(often, F.col("near_n")).alias("form_n")), "forms")
    # Every step at least doubles the count, so no path comes back; each round halves what is left of it.
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return found.join(roots.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
