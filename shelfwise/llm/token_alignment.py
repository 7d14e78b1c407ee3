"""Aligning the tokens of two tokenizers over the same text.

Both tokenizers read the whole text. At a single space between other characters both begin a token with
that space, so all tokens before it end there in both, and the text can be cut at that place. The words
between such anchors are short and come again and again; each is encoded and aligned once and remembered.
Tokens in a group, the stretch between two places where tokens of both end, are linked.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, compress, filterfalse

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.bpe import _byte_letters
from shelfwise.llm.components import stored

# How byte-level vocabularies of this kind split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACE = "▁"  # stands for a space in the second vocabulary
REMEMBERED = 400_000  # words that are remembered, none longer than LONG characters
LONG = 256
WORDS = re.compile(r"(?<=\S) (?=\S)")
COMMON = 1 << 16  # pairs that make up at least this part of all have their counts sent along
ROWS = 200  # rows that are handed back to Spark at a time
LINKS = "array<struct<a:int,b:int,times:long>>"


class Aligner:
    """Two tokenizers, given by the contents of their files: byte-level pairs (JSON) and sentence pieces."""

    def __init__(self, bytes_model: str, pieces_model: bytes):
        model, letters = json.loads(bytes_model), {c: i for i, c in enumerate(_byte_letters())}
        special = {t["id"] for t in model["added_tokens"]}
        known = {i: bytes(map(letters.__getitem__, t)) for t, i in model["model"]["vocab"].items() if i not in special}
        # Without special tokens, so that their strings are ordinary text. Merges are ranked in the order of ids.
        self.first = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks={t: i for i, t in known.items()}, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        self.spelled = [known.get(i, b"") for i in range(max(known) + 1)], [self._piece(i) for i in range(self.second.get_piece_size())]
        self.sizes = [np.array([len(t) for t in own], np.int64) for own in self.spelled]
        # Ids as they are written inside a group, and at the end of their side of it.
        self.inside, self.last = ([np.array([f"{i}{mark}" for i in range(len(own))], object) for own, mark in zip(self.spelled, marks)]
                                  for marks in (",,", "|;"))
        crossing = any(WORDS.search(t.decode(errors="ignore")) for own in self.spelled for t in own)
        self.split = (lambda text: [text]) if crossing else WORDS.split
        self.words: dict[str, tuple[int, int, str, bytes, bytes] | None] = {}

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()

    def align_words(self, words: list[str]) -> Iterator[tuple[int, int, str, bytes, bytes] | None]:
        """Per word, read after a space: its numbers of tokens of both kinds, and what `align_windows` returns for it.

        None where the two tokenizers do not spell out the same bytes.
        """
        ids = [self.first.encode_ordinary(" " + word) for word in words], self.second.encode(words, num_threads=1)
        same = [all(b"".join(map(own.__getitem__, i)) == text for own, i in zip(self.spelled, pair))
                for *pair, text in zip(*ids, (b" " + word.encode() for word in words))]
        aligned = self.align_windows(*(list(compress(side, same)) for side in ids)) if any(same) else iter(())
        return ((len(a), len(b), *next(aligned)) if fits else None for a, b, fits in zip(*ids, same))

    def align_windows(self, *windows: list[list[int]]) -> Iterator[tuple[str, bytes, bytes]]:
        """Per window, given by its ids of the first and of the second tokenizer: its groups written out, its different links and how often each occurs (64-bit numbers).

        Both sides of a window have the same bytes, so all windows can be laid end to end and aligned together.
        The links of a group are counted by id, so a group of very many equal tokens stays small.
        """
        sides = [np.fromiter(chain.from_iterable(side), np.int64) for side in windows]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, sides)]
        shared = np.intersect1d(*ends, assume_unique=True)
        groups = [np.searchsorted(shared, e) for e in ends]
        tokens = [np.bincount(g, minlength=len(shared)) for g in groups]
        before = np.cumsum(tokens[1]) - tokens[1], np.cumsum(tokens[0])  # tokens of the other side written before those of a group
        text = np.empty(sum(map(len, sides)), object)
        for i, g, e, other, inside, last in zip(sides, groups, ends, before, self.inside, self.last):
            text[np.arange(len(i)) + other[g]] = np.where(e == shared[g], last[i], inside[i])
        (a, often_a), (b, often_b) = (np.unique(g << 32 | i, return_counts=True) for g, i in zip(groups, sides))
        kinds = np.bincount(b >> 32, minlength=len(shared))
        partners = kinds[a >> 32]
        at = np.repeat((np.cumsum(kinds) - kinds)[a >> 32] - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())
        links = (np.repeat(a << 32, partners) | b[at] & 0xFFFFFFFF).tobytes()
        times = (np.repeat(often_a, partners) * often_b[at]).tobytes()
        upto = np.cumsum([len(a) + len(b) for a, b in zip(*windows)])
        group = np.searchsorted(np.cumsum(tokens[0] + tokens[1]), upto)
        found = 8 * np.cumsum(np.bincount(a >> 32, partners, len(shared)).astype(np.int64))[group]
        text, upto, found = text.tolist(), [0, *upto.tolist()], [0, *found.tolist()]
        for i, j, k, l in zip(upto, upto[1:], found, found[1:]):
            yield "".join(text[i:j]), links[k:l], times[k:l]

    def align(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray, np.ndarray]]:
        """Per text: numbers of tokens of both kinds, of groups and of links; the groups; different links and how often each occurs."""
        # Unless a vocabulary has tokens that reach over a single space between other characters, texts are cut there.
        split = [self.split(t) if t else [] for t in texts]
        with remembered(self.words, split, self.align_words, LONG) as known:
            for words in split:
                found = list(map(known.__getitem__, words))
                if found and None not in found:
                    n_a, n_b, groups, links, times = zip(*found)
                    links, at = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
                    times = np.bincount(at, np.frombuffer(b"".join(times), np.int64)).astype(np.int64)
                    groups = "".join(groups)[:-1]
                    yield sum(n_a), sum(n_b), groups.count(";") + 1, int(times.sum()), groups, links, times
                else:
                    yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)


@contextmanager
def remembered(known: dict, lists: list[list], make: Callable[[list], Iterable], longest: int) -> Iterator[dict]:
    """`known` with what `make` returns for every key in `lists`. Afterwards keys above `longest`, which hardly come again, are forgotten."""
    new = list(set(filterfalse(known.__contains__, chain.from_iterable(lists))))
    if len(known) + len(new) > REMEMBERED:
        used = {key: known[key] for keys in lists for key in keys if key in known}  # frequent ones are among them
        known.clear()
        known.update(used)
    if new:
        known.update(zip(new, make(new)))
    yield known
    for key in new:
        if len(key) > longest:
            del known[key]


_ALIGNERS: dict[int, Aligner] = {}


def shared_aligner(models: tuple[str, bytes]) -> Aligner:
    """The aligner of two vocabularies, built once in each Python process."""
    key = hash(models)
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(*models)
    return _ALIGNERS[key]


def forget_aligners() -> None:
    """Free the memory of this process's aligners; later steps run in the same processes."""
    _ALIGNERS.clear()


def read_models(folder: str | None = None) -> tuple[str, bytes]:
    """The two vocabularies in `folder`, by default TOKENIZER_DIR. Read on the driver (2 MB) and sent to the tasks."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def _link_lists(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.ListArray:
    """Lists of (a, b, times) from links packed into 64 bits."""
    ends = np.cumsum([0, *(len(links) for links, _ in found)], dtype=np.int32)
    links, times = (np.concatenate([f[i] for f in found]) for i in (0, 1))
    fields = [pa.array((links >> 32).astype(np.int32)), pa.array((links & 0xFFFFFFFF).astype(np.int32)), pa.array(times)]
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["a", "b", "times"]))


def align_documents(docs: DataFrame, folder: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `key`, n_a, n_b, n_groups, n_links, groups and links.

    groups holds the ids of each group as "a1,a2|b1", joined by semicolons; links the different pairs of
    linked ids and how often each occurs. Null and empty texts, and those that one tokenizer does not
    give back byte by byte, have no tokens: zeros, an empty text and no links. Repeated rows give repeated
    results; other columns are not read. Nothing is shuffled.
    """
    models = docs.sparkSession.sparkContext.broadcast(read_models(folder))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(models.value)
        for part in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            *columns, links, times = zip(*aligner.align(part.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, columns), _link_lists(list(zip(links, times)))],
                                             names=["key", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return rows.mapInArrow(align, f"key {docs.schema[key].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, "
                                  f"groups string, links {LINKS}").withColumnRenamed("key", key)


def weigh_links(aligned: DataFrame) -> DataFrame:
    """The rows of `align_documents` (any of its columns but links may be missing, and others added), with
    n_best and count_sum in place of links.

    The count of a pair of ids is the number of rows that link it. count_sum adds up the counts of all links of a row;
    n_best is how many of them have the highest count that their first id reaches with any partner.
    """
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "alignments")
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count("*").alias("count"))
    counts = stored(counts, "link-counts")
    # One row per id of the first vocabulary.
    highest = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))
    counts = counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("count")).first()[0] or 0
    packed = F.shiftleft(F.col("a").cast("long"), 32).bitwiseOR(F.col("b")).alias("link")
    common = counts.where(F.col("count") * COMMON >= total).select(packed, "count", "best").toPandas().sort_values("link")  # at most COMMON rows
    sent = aligned.sparkSession.sparkContext.broadcast(tuple(common[c].to_numpy() for c in ("link", "count", "best")))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_aligners()
        known, count, best = sent.value
        # A few rows at a time, since the work on each link takes several times its own size.
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            lists = batch.column("links")
            ends = lists.offsets.to_numpy().astype(np.int64)
            a, b, times = (f.to_numpy() for f in lists.values.flatten())
            a, b, times = (x[ends[0]:ends[-1]] for x in (a, b, times))
            ends = ends - ends[0]
            links = a.astype(np.int64) << 32 | b
            at = np.minimum(np.searchsorted(known, links), max(0, len(known) - 1))
            held = known[at] == links if len(known) else np.zeros(len(links), bool)
            sums = [np.append(0, np.cumsum(x))[ends] for x in
                    (np.where(held, times * count[at], 0), np.where(held, times * best[at], 0))] if len(known) else [np.zeros(len(ends), np.int64)] * 2
            rest = np.flatnonzero(~held)
            cuts = np.searchsorted(rest, ends).astype(np.int32)
            fields = [pa.array(x[rest]) for x in (a, b, times)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_row"), *(pa.array(np.diff(s)) for s in sums), pa.ListArray.from_arrays(pa.array(cuts), pa.StructArray.from_arrays(fields, ["a", "b", "times"]))],
                names=["_row", "count_sum", "n_best", "rest"])

    weighed = stored(aligned.select("_row", "links").mapInArrow(weigh, f"_row long, count_sum long, n_best long, rest {LINKS}"), "weighed-links")
    # Rare pairs are too many to send along; they are joined.
    rest = (weighed.select("_row", F.explode("rest").alias("link")).select("_row", "link.*").join(counts, ["a", "b"])
            .groupBy("_row").agg(F.sum(F.col("times") * F.col("count")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    sums = weighed.drop("rest").join(rest, "_row", "left")
    plus = lambda one, other: (F.col(one) + F.coalesce(other, F.lit(0))).alias(one)
    return aligned.drop("links").join(sums.select("_row", plus("n_best", "more_best"), plus("count_sum", "more")), "_row").drop("_row")
