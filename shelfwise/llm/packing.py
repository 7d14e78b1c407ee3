"""Packing documents into training sequences along a space-filling curve.

Each document becomes a vector of hashed words, which a fixed random projection takes to
a point in few dimensions. Ordered by the points' places on a Hilbert curve, similar
documents become neighbours and share sequences.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import chain, islice
from unicodedata import is_normalized
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from shelfwise.llm.bpe import ROWS, WORD_END, Encoder, Memory, _byte_letters, chunks, read_vocabulary

FEATURES, DIMENSIONS, BITS = 1 << 14, 4, 8
# Share of the documents whose places set the borders between tasks.
SAMPLE = 0.05


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points given as rows of whole numbers below 2 ** bits.

    From the highest bit down, the part of the cube that a point lies in says how the
    curve inside it is turned; undoing the turns leaves bits in Gray code.
    """
    x = points.T.astype(np.int64).copy()
    for bit in range(bits - 1, 0, -1):
        lower = (1 << bit) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> bit) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & lower)
            x[0] ^= np.where(upper, lower, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> bit) & 1
    return keys


def document_points(texts: list[str | None]) -> np.ndarray:
    """A point per text on a grid of 2 ** BITS steps a side; texts with many equal words lie close."""
    projection = np.random.default_rng(7).standard_normal((FEATURES, DIMENSIONS), np.float32)
    points = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, text in enumerate(texts):
        if words := set((text or "").encode().split()):
            features = np.fromiter(map(crc32, words), np.int64, len(words)) % FEATURES
            points[i] = projection.take(features, axis=0).sum(axis=0) / len(words) ** 0.5
    return np.clip((points + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1).astype(np.int64)


class ChunkIds:
    """Token ids of texts as little-endian 32-bit numbers.

    Parts between white space are remembered. New ones are taken apart into words, which are encoded in
    one call. That merges any neighbours that spell a token; unless the vocabulary is `plain` (see
    `bpe.Encoder.plain`), its own library encodes the parts.
    """

    def __init__(self, definition: str, plain: bool):
        # Spark runs a task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = json.loads(definition)
        self.plain, self.library = plain, Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in model["added_tokens"]]
        self.known = Memory(lambda part: self.encode_by_library([part])[0], 300_000)
        if plain:
            self.split = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n").findall
            # Words hold no line break, so one can stand for the end of a word.
            letters = {c: i for i, c in enumerate(_byte_letters())}
            ranks = {bytes(map(letters.__getitem__, t.removesuffix(WORD_END))) + b"\n" * t.endswith(WORD_END): i
                     for t, i in model["model"]["vocab"].items()}
            self.words, self.line = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ranks, special_tokens={}), ranks[b"\n"]

    def encode_by_library(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<i4").tobytes() for e in self.library.encode_batch_fast(parts, add_special_tokens=False)]

    def encode(self, parts: list[str]) -> list[bytes]:
        if not parts:
            return []
        text = "\n".join(parts)
        if any(token in text for token in self.special):
            return self.encode_by_library(parts)
        # The library composes characters and then writes each small by itself; lower() looks at a sigma's neighbours.
        if is_normalized("NFC", text) and "\u03a3" not in text:
            text = text.lower()
        else:
            text = "\n".join(map(self.library.normalizer.normalize_str, parts))
        ids = self.words.encode_to_numpy("\n".join(self.split(text)) + "\n", disallowed_special=()).astype("<i4")
        # A break between parts counts as a word and has an end like all others, so it gives two lines.
        breaks, packed = (4 * np.flatnonzero(ids == self.line)).tolist(), ids.tobytes()
        return [packed[i:j] for i, j in zip([0, *(k + 4 for k in breaks[1::2])], [*breaks[::2], len(packed)])]

    def of(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [chunks(text or "") for text in texts]
        parts = list(chain.from_iterable(split))
        found = list(map(self.known.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        names = {parts[i] for i in missing}
        fresh = {name: self.known.older[name] for name in names & self.known.older.keys()}
        new = names - fresh.keys()
        usual = list(filter(str.isprintable, new)) if self.plain else []
        # The library's Unicode tables may differ from those used here in new characters, which are not printable here.
        other = list(new.difference(usual))
        fresh.update(zip(usual + other, chain(self.encode(usual), self.encode_by_library(other))))
        for i in missing:
            found[i] = fresh[parts[i]]
        self.known.age()
        self.known.update(fresh)
        rest = iter(found)
        return (b"".join(islice(rest, len(p))) for p in split)


_CHUNK_IDS: dict[int, ChunkIds] = {}


def shared_chunk_ids(definition: str, plain: bool) -> ChunkIds:
    """The ChunkIds of `definition`, built once in each Python process."""
    key = hash(definition)
    if key not in _CHUNK_IDS:
        _CHUNK_IDS[key] = ChunkIds(definition, plain)
    return _CHUNK_IDS[key]


def pack(docs: DataFrame, size: int = 2048, end: int = 1, vocabulary: str | None = None, text: str = "text",
         key: str = "doc_id") -> DataFrame:
    """Sequences of at most `size` tokens that hold every document, cut where a sequence is full.

    A document's ids are those of its text and then `end`; a null text counts as empty.
    Returns a row per piece: `key`, start (ids of the document before it), ids, doc_tokens (of
    the whole document), sequence_id and offset (in the sequence). Repeated rows are packed as
    often as they occur; an empty table gives no rows.

    A task packs one stretch of the curve. All its sequences are full but for what is left at
    the end, which is cut into sequences whose sizes are powers of two, so that no sequence
    needs padding. Documents at the same place of the curve may go to different tasks.
    """
    definition = read_vocabulary(vocabulary)
    model = docs.sparkSession.sparkContext.broadcast((definition, Encoder(definition).plain()))
    kind = docs.schema[key].dataType.simpleString()

    def places(rows: pa.RecordBatch) -> np.ndarray:
        # The tie spreads copies, which share a place, over tasks; equal rows may change places.
        keys = hilbert_keys(document_points(rows.column("text").to_pylist()))
        return keys << 30 | rows.column("tie").to_numpy()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays([pa.array(places(rows))], names=["place"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = places(rows)
            stretch = np.searchsorted(borders, found, "right").astype(np.int32)
            yield pa.RecordBatch.from_arrays([rows.column("key"), rows.column("text"), pa.array(found), pa.array(stretch)],
                                             names=["key", "text", "place", "stretch"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = shared_chunk_ids(*model.value).of
        last = np.array([end], "<i4").tobytes()
        sequence, used = TaskContext.get().partitionId() << 40, 0
        rest: list[tuple] = []  # pieces of the sequence that is not full yet
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                pieces = []
                for name, ids in zip(part.column("key").to_pylist(), encoded(part.column("text").to_pylist())):
                    ids += last
                    tokens, start = len(ids) // 4, 0
                    while start < tokens:
                        length = min(tokens - start, size - used)
                        rest.append((name, start, ids[4 * start:4 * (start + length)], tokens, sequence, used))
                        start, used = start + length, used + length
                        if used == size:
                            pieces += rest
                            rest, sequence, used = [], sequence + 1, 0
                yield table(pieces, part.column("key").type)
        pieces = []
        for name, start, ids, tokens, _, offset in rest:
            while ids:
                # The largest power of two that the sequence and what is left of it allow.
                full, before = 0, 0
                while before + (full := 1 << (used - before).bit_length() - 1) <= offset:
                    before += full
                length = min(len(ids) // 4, before + full - offset)
                pieces.append((name, start, ids[:4 * length], tokens, sequence + before, offset - before))
                start, ids, offset = start + length, ids[4 * length:], offset + length
        if pieces:
            yield table(pieces, part.column("key").type)

    def table(pieces: list[tuple], names: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*pieces)) or [()] * 6
        kinds = [names, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          names=["key", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    tie = F.xxhash64(docs[key], F.monotonically_increasing_id()).bitwiseAND(F.lit((1 << 30) - 1))
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"), tie.alias("tie"))
    # A sort by range would compute all places twice, once only to find its borders.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / tasks for i in range(1, tasks)]
    borders = np.array(rows.sample(SAMPLE, seed=1).mapInArrow(sample, "place long").agg(
        F.percentile_approx("place", shares, 20 * tasks)).first()[0] or [], np.int64) if shares else np.array([], np.int64)
    return (rows.mapInArrow(place, f"key {kind}, text string, place long, stretch int")
            .repartitionById(tasks, F.col("stretch")).sortWithinPartitions("place")
            .mapInArrow(fill, f"key {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long")
            .withColumnRenamed("key", key))
