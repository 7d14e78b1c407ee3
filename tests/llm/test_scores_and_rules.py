from __future__ import annotations

import random
from zlib import crc32

import numpy as np
import pyarrow as pa

from shelfwise.llm import quality_rules
from tests.llm.rows import documents, odd_documents, words


def test_counts_by_hand(spark):
    texts = ["a b c d e f g h\nx\na b c d e f g h\nx\n \n", "a#b $c | d", None, "x " * 12]
    rows = quality_rules.with_counts(documents(spark, texts)).orderBy("doc_id").select(*quality_rules.COUNTS).collect()
    assert [tuple(r) for r in rows] == [(18, 18, 0, 2, 18), (4, 7, 3, 0, 0), (0, 0, 0, 0, 0), (12, 12, 0, 0, 12)]


def test_learned_rules_reject_what_was_labelled_bad(spark):
    chance = random.Random(3)
    good = [words(chance, 60) + (" $5" if i % 9 == 0 else "") for i in range(150)]
    bad = [" ".join(w + "***" for w in words(chance, 60).split()) for _ in range(60)]
    docs = documents(spark, good + bad + [None, "too short"])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 210, 2)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert [i for i in range(210) if rows[i].kept] == list(range(150))
    assert rows[210].base_failed and rows[211].base_failed and not rows[210].kept
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 150


def test_rare_kinds_of_junk_get_rules_too(spark):
    chance = random.Random(7)
    good = [words(chance, 60) for _ in range(300)]
    marked = [" ".join(w + "***" for w in words(chance, 60).split()) for _ in range(270)]
    stuttering = [f"{words(chance, 30)}{' again' * 6} {words(chance, 24)}" for _ in range(30)]
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)], "doc_id long, quality int")
    rows = quality_rules.judge_quality(documents(spark, good + marked + stuttering), labels).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [r.doc_id for r in rows if r.kept] == list(range(300))


def test_without_labels_only_fixed_rules_apply(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = quality_rules.judge_quality(odd_documents(spark), labels).collect()
    assert len(rows) == 7 and all(r.kept != r.base_failed for r in rows)
