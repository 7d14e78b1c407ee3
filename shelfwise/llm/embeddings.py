"""Near-duplicate vectors by cross-polytope hashing.

A vector is turned by random signs and fast Hadamard transforms; the axis that it then lies
closest to is its hash. Similar vectors mostly share it. Each vector is put into the bucket
of its hash and looks into those of its next best hashes, in several tables, and every
candidate pair is verified by its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, stored
from shelfwise.llm.groups import runs
from shelfwise.llm.simhash import Groups

TABLES, PROBES = 4, 2
BLOCK = 2048


def rotate(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, on vectors filled up to a power of two."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (3, size))
    for row in signs:
        out *= row
        step = 1
        while step < size:
            halves = out.reshape(len(out), -1, 2, step)
            out = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], 2).reshape(len(out), size)
            step *= 2
    return out


def polytope_codes(vectors: np.ndarray, tables: int, hashes: int, probes: int) -> np.ndarray:
    """Per vector and table, the code of its bucket and then those of `probes` next best buckets.

    A code joins `hashes` closest axes; the next best codes exchange the axis for which
    another is nearly as close.
    """
    codes = np.zeros((len(vectors), tables, probes + 1), np.int64)
    for table in range(tables):
        axes, losses, scale = [], [], 1
        for i in range(hashes):
            turned = rotate(vectors, 1000 * table + i)
            best = np.argsort(-np.abs(turned), axis=1)[:, :probes + 1]
            value = np.take_along_axis(turned, best, 1)
            axes.append((2 * best + (value > 0)) * scale)
            losses.append(np.abs(value[:, :1]) - np.abs(value[:, 1:]))
            scale *= 2 * turned.shape[1]
        first = sum(a[:, 0] for a in axes)
        others = np.concatenate([first[:, None] - a[:, :1] + a[:, 1:] for a in axes], axis=1)
        order = np.argsort(np.concatenate(losses, axis=1), axis=1, kind="stable")[:, :probes]
        codes[:, table, 0], codes[:, table, 1:] = first, np.take_along_axis(others, order, 1)
    return codes


def _first_meeting(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first table, and there the smallest bucket, in which the pairs of codes a and b meet.
    A pair that shares several buckets is counted in this one only."""
    never = np.iinfo(np.int64).max
    met = np.minimum(np.where((a[:, :, :1] == b).any(axis=2), a[:, :, 0], never),
                     np.where((b[:, :, :1] == a).any(axis=2), b[:, :, 0], never))
    table = (met < never).argmax(axis=1)
    return table, met[np.arange(len(met)), table]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, embedding: str = "embedding", label: str = "label",
                           key: str = "vec_id") -> DataFrame:
    """Per row of `vectors`: `key`, n_links, component_id and kept.

    Two vectors are linked when their labels are equal and their cosine, in double precision,
    is at least `least`. n_links counts the other rows linked directly; component_id is the smallest key
    that can be reached by links, and kept marks the row that has it. Every found pair is
    verified, so no link is wrong; a few may be missed (tests hold the share found against
    brute force). Vectors that are null, zero or hold null or non-finite numbers, and rows without
    a label, link with nothing, as do vectors of different lengths. Equal vectors are searched
    once and counted as often as they occur. Rows without a key link but never name a group.
    """
    x = F.col("embedding")
    sound = (F.col("label").isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
             & F.exists(x, lambda v: v != 0))
    rows = vectors.select(vectors[key].alias("key"), vectors[label].alias("label"), vectors[embedding].alias("embedding"))
    rows = rows.withColumn("node", F.when(sound, F.xxhash64("label", "embedding")))
    distinct = stored(rows.where("node IS NOT NULL").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies"),
        F.xxhash64(F.first("label"), F.first(F.size("embedding"))).alias("kind")), "vectors")
    found = stored(_links(distinct, least), "vector-links")
    groups = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = (distinct.select("node", "copies").join(links, "node", "left").join(groups, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    named = rows.select("key", "node").join(nodes, "node", "left")
    names = named.where("component IS NOT NULL").groupBy("component").agg(F.min("key").alias("component_id"))
    return named.join(names, "component", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id"),
        F.coalesce(F.col("key") == F.coalesce("component_id", "key"), F.lit(False)).alias("kept"))


def _links(distinct: DataFrame, least: float) -> DataFrame:
    """Rows (a, b, links): links that node a has in a bucket, and a node b of the same group."""
    most = distinct.groupBy("kind").count().agg(F.max("count")).first()[0] or 0
    # Each further hash divides buckets by about a hundred; more tables make up for the pairs it parts.
    hashes = max(1, ceil(log(max(most, 1) / BLOCK, 100))) if most > BLOCK else 1
    tables = TABLES * 2 ** (hashes - 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, codes = batch.column("embedding").to_pylist(), [None] * batch.num_rows
            for size in {len(v) for v in data}:
                of = [i for i, v in enumerate(data) if len(v) == size]
                part = np.array([data[i] for i in of], float)
                part /= np.abs(part).max(axis=1, keepdims=True)
                part /= np.linalg.norm(part, axis=1, keepdims=True)
                for i, code in zip(of, polytope_codes(part, tables, hashes, PROBES).reshape(len(of), -1)):
                    codes[i] = code
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.list_(pa.int64()))],
                                             names=[*batch.schema.names, "codes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in runs(batches, "kind", "table", "bucket", "block", "other"):
            unit = np.stack(rows["embedding"]).astype(float)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            codes = np.stack(rows["codes"]).reshape(len(rows), tables, PROBES + 1)
            node, copies, own = (rows[c].to_numpy() for c in ("node", "copies", "own_block"))
            first = rows.iloc[0]
            lefts = np.flatnonzero(own == first["block"])
            rights = np.flatnonzero(own == first["other"])
            links, groups = np.zeros(len(rows), np.int64), Groups(len(rows))
            for start in range(0, len(lefts), 512):
                left = lefts[start:start + 512]
                for begin in range(0, len(rights), 512):
                    right = rights[begin:begin + 512]
                    i, j = np.nonzero(unit[left] @ unit[right].T >= least)
                    i, j = left[i], right[j]
                    if first["block"] == first["other"]:
                        i, j = i[i < j], j[i < j]
                    table, bucket = _first_meeting(codes[i], codes[j])
                    here = (table == first["table"]) & (bucket == first["bucket"])
                    i, j = i[here], j[here]
                    np.add.at(links, i, copies[j])
                    np.add.at(links, j, copies[i])
                    groups.link(i, j)
            linked = np.flatnonzero(links)
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[groups.of(linked)]),
                                                  pa.array(links[linked])], names=["a", "b", "links"])

    placed = distinct.mapInArrow(place, "node long, embedding array<float>, copies long, kind long, codes array<long>")
    placed = stored(placed, "vector-codes")
    keys = ["kind", "table", "bucket"]
    where = F.explode(F.transform(F.sequence(F.lit(0), F.lit(tables * (PROBES + 1) - 1)), lambda i: F.struct(
        F.floor(i / (PROBES + 1)).cast("int").alias("table"), F.element_at("codes", i + 1).alias("bucket"))))
    # Buckets beyond a block are compared block by block, in as many tasks as there are pairs of blocks.
    sizes = (placed.select("kind", where.alias("at")).groupBy("kind", "at.table", "at.bucket").count()
             .where("count > 1").select(*keys, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    pairs = F.expr("explode(transform(sequence(0, blocks - 1), o -> struct(least(o, own_block) AS block, greatest(o, own_block) AS other)))")
    return (placed.select("*", where.alias("at")).select("*", "at.*").drop("at").join(sizes, keys)
            .withColumn("own_block", F.pmod("node", "blocks").cast("int")).withColumn("pair", pairs)
            .select(*keys, "pair.block", "pair.other", "own_block", "node", "copies", "embedding", "codes")
            .repartition(*keys, "block", "other").sortWithinPartitions(*keys, "block", "other")
            .mapInArrow(compare, "a long, b long, links long"))
