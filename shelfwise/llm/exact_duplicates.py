"""Exact duplicates by Grace hashing.

Records are dealt to buckets by the hash of their text. A bucket whose different texts fit into
memory is settled in an open-addressing table that compares whole texts; the records of any other
are written out and dealt again by another hash, until every bucket fits. Equal texts are put
together before they are first dealt, so a text with very many copies is not gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.components import stored

WHITE = b" \t\n\v\f\r"
OUT = 16 << 20  # bytes of text handed back to Spark at a time


class Table:
    """Whole texts in an open-addressing table: each lies in the first free slot after the one its hash names."""

    def __init__(self):
        self.slots, self.hashes, self.texts, self.bytes = [-1] * 1024, [], [], 0

    def place(self, key: int, text: bytes) -> int:
        """The number of `text` in the table, in order of arrival; a new one is added."""
        slots, last = self.slots, len(self.slots) - 1
        at = key & last
        while (held := slots[at]) >= 0:
            if self.hashes[held] == key and self.texts[held] == text:
                return held
            at = (at + 1) & last
        slots[at] = len(self.texts)
        self.hashes.append(key)
        self.texts.append(text)
        self.bytes += len(text)
        if 2 * len(self.texts) > len(slots):
            self._grow()
        return len(self.texts) - 1

    def _grow(self) -> None:
        self.slots = slots = [-1] * (4 * len(self.slots))
        last = len(slots) - 1
        for number, key in enumerate(self.hashes):
            at = key & last
            while slots[at] >= 0:
                at = (at + 1) & last
            slots[at] = number


def _rank(chars: int, key, row: int) -> tuple:
    """The smallest stays: the longest original, then the smallest key (null last), then the first row."""
    return -chars, key is None, key, row


def _hash(text: bytes, level: int) -> int:
    return xxh64_intdigest(text, level)


def _signed(keys: list[int | None]) -> list[int | None]:
    return [k - (1 << 64) if k and k >> 63 else k for k in keys]


def exact_duplicates(docs: DataFrame, bucket_bytes: int = 64 << 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `key`, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are so without their white space (ASCII). Of equal ones the longest original
    stays, then the smallest key; of wholly repeated rows one. keep_id is the key of the row that
    stays, text_sha256 that of the text without white space. Null texts count as empty, and all empty
    ones are equal. Other columns are not read. A bucket holds at most `bucket_bytes` of different texts, or one text.
    """
    kind = docs.schema[key].dataType.simpleString()

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Numbers the rows, and puts equal texts of a batch together: only the row that stays keeps the text."""
        row = TaskContext.get().partitionId() << 33
        for batch in filter(len, batches):
            bucket, parts = Bucket(), []
            keys = batch.column("key").to_pylist()
            chars = pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_pylist()
            for i, value in enumerate(batch.column("text").cast(pa.binary())):
                body = (value.as_py() or b"").translate(None, WHITE)
                parts.append(bucket.add(_hash(body, 0), body, chars[i], keys[i], row + i, 1, []))
            stays = [rank[-1] - row for rank in bucket.best]
            first = {i: at for at, i in enumerate(stays)}
            own = [first.get(i) for i in range(len(keys))]
            pick = lambda values: [None if at is None else values[at] for at in own]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(keys)), pa.int64()), pa.array([row + stays[at] for at in parts], pa.int64()), batch.column("key"),
                 pa.array(chars, pa.int64()), pa.array(pick(bucket.sizes), pa.int64()), pa.array(pick(_signed(bucket.table.hashes)), pa.int64()), pa.array(pick(bucket.table.texts), pa.binary())],
                names=["row", "part", "key", "chars", "size", "hash", "body"])
            row += len(keys)

    records = stored(docs.select(docs[key].alias("key"), docs[text].alias("text")).mapInArrow(
        combine, f"row long, part long, key {kind}, chars long, size long, hash long, body binary"), "records")
    open_, settled, level = records.where("hash IS NOT NULL").withColumn("parts", F.array("row")), [], 0
    while held := open_.agg(F.sum(F.octet_length("body") + 1)).first()[0]:
        spilled = open_.select("hash", "body", "chars", "key", "row", "size", "parts").repartition(2 * held // bucket_bytes + 1, "hash").mapInArrow(
            _settle(level, bucket_bytes), f"hash long, body binary, chars long, key {kind}, row long, size long, parts array<long>, digest string")
        spilled = stored(spilled, f"buckets-{level}")
        settled.append(spilled.where("hash IS NULL").select(
            F.explode("parts").alias("part"), F.col("row").alias("keep_row"), F.col("key").alias("keep_id"), F.col("size").alias("group_size"), "digest"))
        open_, level = spilled.where("hash IS NOT NULL"), level + 1
    if not settled:
        return records.select(F.col("key").alias(key), F.col("key").alias("keep_id"), F.col("size").alias("group_size"),
                              F.lit(True).alias("kept"), F.lit("").alias("text_sha256"))
    groups = reduce(DataFrame.unionByName, settled)
    return records.select("row", "part", "key").join(groups, "part").select(
        F.col("key").alias(key), "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("digest").alias("text_sha256"))


def _settle(level: int, limit: int):
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per different text of a bucket: with its digest if the bucket fits, else with the text and a new hash."""
        bucket, fits = Bucket(), True
        for batch in batches:
            for own_hash, *record in zip(*(batch.column(c).to_pylist() for c in ("hash", "body", "chars", "key", "row", "size", "parts"))):
                bucket.add(own_hash & (1 << 64) - 1, *record)
                if bucket.table.bytes > limit and len(bucket.best) > 1:
                    yield from bucket.spill(level + 1)
                    bucket, fits = Bucket(), False
        yield from bucket.digests() if fits else bucket.spill(level + 1)
    return settle


class Bucket:
    """The different texts of a bucket, with the row of each that stays, the number of rows and where they were first put together."""

    def __init__(self):
        self.table, self.best, self.sizes, self.parts = Table(), [], [], []

    def add(self, own_hash: int, text: bytes, chars: int, key, row: int, size: int, parts: list[int]) -> int:
        at, rank = self.table.place(own_hash, text), _rank(chars, key, row)
        if at == len(self.best):
            self.best.append(rank)
            self.sizes.append(0)
            self.parts.append([])
        self.best[at] = min(self.best[at], rank)
        self.sizes[at] += size
        self.parts[at] += parts
        return at

    def _rows(self, a: int, b: int, hashes: list, texts: list, digests: list) -> pa.RecordBatch:
        chars, _, keys, rows = zip(*self.best[a:b])
        columns = (_signed(hashes), texts, [-c for c in chars], keys, rows, self.sizes[a:b], self.parts[a:b], digests)
        kinds = (pa.int64(), pa.binary(), pa.int64(), None, pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["hash", "body", "chars", "key", "row", "size", "parts", "digest"])

    def digests(self) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(self.best), 10_000):
            texts = self.table.texts[a:a + 10_000]
            none = [None] * len(texts)
            yield self._rows(a, a + len(texts), none, none, [sha256(t).hexdigest() for t in texts])

    def spill(self, level: int) -> Iterator[pa.RecordBatch]:
        texts, a, held = self.table.texts, 0, 0
        for b, text in enumerate(texts, 1):
            held += len(text)
            if held > OUT or b == len(texts):
                yield self._rows(a, b, [_hash(t, level) for t in texts[a:b]], texts[a:b], [None] * (b - a))
                a, held = b, 0
