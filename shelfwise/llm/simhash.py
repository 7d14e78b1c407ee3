"""Near duplicates by SimHash fingerprints and vantage-point trees.

Texts whose 64-bit fingerprints differ in few bits are linked. A pair that differs in
at most r bits has, of any k blocks of bits, at least k - r without a difference, so
fingerprints are dealt into shards around the values of those blocks, and every pair
meets in a shard that both lie in. Inside a shard a vantage-point tree finds the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shelfwise.llm.components import connected_components, stored
from shelfwise.llm.groups import runs

BITS = 64
LEAF = 512


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the word shingles of a text, repeats included, as an unsigned number.

    ASCII letters count as lower case. A text with fewer words than a shingle is one
    shingle; a text without words has the fingerprint zero.
    """
    # On bytes, lower() and split() know ASCII letters and ASCII white space only.
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: key, digest (a hash of the whole text) and fingerprint (a signed long)."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = np.array([fingerprint(t.as_py(), shingle) for t in rows.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("digest"), pa.array(prints.view(np.int64))],
                                             names=["key", "digest", "fingerprint"])

    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("digest"), docs[text].alias("text"))
    return rows.mapInArrow(of, f"key {docs.schema[key].dataType.simpleString()}, digest long, fingerprint long")


class Groups:
    """Groups of points that are linked directly or by way of others."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def of(self, points: np.ndarray) -> np.ndarray:
        while True:
            up = self.parent[points]
            if np.array_equal(up, points):
                return points
            points = up

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            a, b = self.of(a), self.of(b)
            apart = a != b
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            np.minimum.at(self.parent, np.maximum(a, b), np.minimum(a, b))


class VantageTree:
    """Links all points that differ in at most `radius` bits.

    A node measures its points' distances to a vantage point and halves them there.
    By the triangle inequality, a pair across the border has distances to the vantage
    point that differ by at most `radius`; only such points are compared again.
    """

    def __init__(self, points: np.ndarray, radius: int):
        self.points, self.radius, self.groups = points, radius, Groups(len(points))
        self.within(np.arange(len(points)))

    def within(self, a: np.ndarray) -> None:
        if len(a) <= LEAF:
            self.compare(a, a)
            return
        far = np.bitwise_count(self.points[a] ^ self.points[a[0]]).astype(np.int64)
        order = np.argsort(far, kind="stable")
        a, far, half = a[order], far[order], len(a) // 2
        self.within(a[:half])
        self.within(a[half:])
        for start in range(np.searchsorted(far[:half], far[half] - self.radius), half, LEAF):
            stop = min(half, start + LEAF)
            reach = half + np.searchsorted(far[half:], far[stop - 1] + self.radius, "right")
            for other in range(half, reach, LEAF):
                self.compare(a[start:stop], a[other:min(reach, other + LEAF)])

    def compare(self, a: np.ndarray, b: np.ndarray) -> None:
        groups = self.groups.of(np.concatenate([a, b]))
        if (groups == groups[0]).all():  # in a dense group nearly all comparisons end here
            return
        i, j = np.nonzero(np.bitwise_count(self.points[a][:, None] ^ self.points[b][None, :]) <= self.radius)
        self.groups.link(a[i], b[j])


def shard_masks(count: int, radius: int) -> list[int]:
    """Bit masks of which at least one covers no difference of any pair within `radius` bits.

    With more blocks, masks cover more bits and shards are smaller, but each fingerprint
    lies in more of them; the number of blocks follows from the number of fingerprints.
    """
    def cost(blocks: int) -> float:
        shared = BITS * (blocks - radius) / blocks
        return comb(blocks, radius) * (LEAF / 4 + count / 2.0 ** shared)

    blocks = min(range(radius + 1, radius + 6), key=cost)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def linked_fingerprints(prints: DataFrame, radius: int = 4) -> DataFrame:
    """Edges (a, b) that connect all fingerprints within `radius` bits of each other.

    `prints` has one column of distinct fingerprints. Each shard returns at most as many
    edges as it has fingerprints, not all pairs of a group.
    """
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "shard", "value"):
            if len(rows) > 1:
                points = rows["fingerprint"].to_numpy()
                roots = VantageTree(points.view(np.uint64), radius).groups.of(np.arange(len(points)))
                linked = roots != np.arange(len(points))
                yield pa.RecordBatch.from_arrays([pa.array(points[linked]), pa.array(points[roots[linked]])], names=["a", "b"])

    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in shard_masks(prints.count(), radius)]
    shards = F.explode(F.array(*[F.struct(F.lit(i).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("value"))
                                 for i, m in enumerate(masks)]))
    return (prints.select("fingerprint", shards.alias("at")).select("at.shard", "at.value", "fingerprint")
            .repartition("shard", "value").sortWithinPartitions("shard", "value")
            .mapInArrow(link, "a long, b long"))


def components(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: key, digest, fingerprint, and component, the same number for all
    rows that can be reached over fingerprints that differ in at most `radius` bits.

    Equal fingerprints are handled once, so thousands of copies of a text cost no more than one.
    """
    prints = stored(fingerprints(docs, shingle, text, key), "fingerprints")
    distinct = stored(prints.select("fingerprint").distinct(), "distinct-fingerprints")
    groups = connected_components(linked_fingerprints(distinct, radius)).withColumnRenamed("node", "fingerprint")
    return prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, text: str = "text",
                          key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `key`, fingerprint (16 hex digits) and component_id, the smallest
    key of its group of near duplicates.

    Texts that are null, empty or without words all have the fingerprint zero and are
    linked like any other. A row with a null key belongs to its group but never names
    it, unless no row of the group has a key. An empty table gives no rows.
    """
    rows = stored(components(docs, shingle, radius, text, key), "simhash-components")
    names = rows.groupBy("component").agg(F.min("key").alias("component_id"))
    return rows.join(names, "component").select(
        F.col("key").alias(key), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """`docs` with one document of each group of near duplicates, that with the smallest doc_id.

    Of rows that repeat the doc_id and the text, one stays. A row without a doc_id
    stays only where no row of its group has one.
    """
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), "key", "digest")).alias("first")
    kept = components(docs, shingle, radius).groupBy("component").agg(first).select("first.key", "first.digest")
    own = docs.withColumn("_digest", F.xxhash64("text"))
    return (own.join(kept, own.doc_id.eqNullSafe(kept.key) & (own._digest == kept.digest), "left_semi")
            .dropDuplicates(["doc_id", "_digest"]).drop("_digest"))
