"""Byte-pair encoding by dynamic programming over prefixes.

Merging pairs by rank gives every prefix of a word one definite last token.
So instead of merging, an automaton lists the vocabulary tokens that end at each
position, and the one that is compatible with the last token of the prefix before
it is stored. Following the stored tokens back from the end gives the ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from unicodedata import is_normalized

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

WORD_END = "</w>"
# The end of a word and the gap before the next one, for the automaton; words are written in characters below these.
END, GAP = "\u0100", "\u0101"
# No token: what comes before a word, and between the ids of two chunks.
START = -1
NEVER = 1 << 60
# Rows that are handed back to Spark at a time, so that long texts do not pile up.
ROWS = 500
# Bytes of text, on average, that are encoded together at most, unless one text is longer.
SIZE = 8 << 20
# White space of the vocabulary's splitting rule; str.split() also splits at the four separators U+001C to U+001F.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def chunks(text: str) -> list[str]:
    """The parts of `text` between white space; no token reaches across them."""
    if SEPARATORS.search(text):
        return [c for c in WHITE.split(text) if c]
    return text.split()


def chunk_lists(texts: pa.StringArray) -> pa.ListArray:
    """The `chunks` of every text; white space at its start or end gives an empty one more."""
    if pc.any(pc.match_substring_regex(texts, SEPARATORS.pattern)).as_py():
        return pa.array(map(chunks, texts.to_pylist()), pa.list_(pa.string()))
    return pc.utf8_split_whitespace(texts)


def read_vocabulary(path: str | None = None) -> str:
    """The definition of a tokenizer with word ends, by default the one in TOKENIZER_DIR.

    It is read on the driver and sent to the tasks (a few MB whatever the corpus),
    so that executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


class Encoder:
    """Encodes and decodes like the tokenizer that `definition` (JSON) describes,
    without added special tokens, truncation or padding."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.rules = Tokenizer.from_str(definition)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.packed_special = {t: np.array([i], "<i4").tobytes() for t, i in self.special.items()}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        vocab = model["model"]["vocab"]
        self.token = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.merged: dict[tuple[int, int], int] = {}  # pair -> rank of its merge
        self.rank = dict.fromkeys(self.token, -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            a, b, ab = vocab[a], vocab[b], vocab[a + b]
            self.merged[a, b], self.rank[ab], self.parts[ab] = rank, rank, (a, b)
        self.texts = pa.array([self.token.get(i, "") for i in range(max(self.token) + 1)])
        # Words are read as bytes, each written as the character of that number.
        byte = {ord(c): b for b, c in enumerate(_byte_letters())}
        self.automaton = ahocorasick.Automaton()
        for text, i in vocab.items():
            if i not in self.parts or self.compatible(*self.parts[i], self.rank[i]):
                ends = text.endswith(WORD_END) and text != WORD_END
                inner = text.removesuffix(WORD_END).translate(byte) + END if ends else text.translate(byte)
                self.automaton.add_word(inner, (i, len(inner)))
        self.automaton.make_automaton()
        self.fits = Memory(lambda pair: self.compatible(*pair), 500_000)
        self.split = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n").findall
        self.known_words, self.known_chunks = Memory(self.encode_words, 150_000), Memory(self.encode_chunks)

    def compatible(self, a: int, b: int, before: int = NEVER) -> bool:
        """Whether merging by rank leaves the border between the neighbours a and b
        alone, looking only at merges of a lower rank than `before`.

        Undoes the merges of both tokens from the last to the first. At each moment
        two parts touch at the border; had their own merge come up before either was
        merged away from the border, the tokens would not have ended there.
        """
        left_until = right_until = before
        while True:
            rank = self.merged.get((a, b), NEVER)
            # Equal merges go from left to right, so the left one comes first.
            if rank < left_until and rank <= right_until and rank < before:
                return False
            if self.rank[a] > self.rank[b]:
                left_until, a = self.rank[a], self.parts[a][1]
            elif self.rank[b] >= 0:
                right_until, b = self.rank[b], self.parts[b][0]
            else:
                return True

    def plain(self) -> bool:
        """Whether merging any neighbours that spell a token, lowest id first, gives the same ids as the merges.

        It does if merges come after single letters and in the order of ids, and no two other tokens that
        spell the same ever become neighbours.
        """
        ids, merged = {t: i for i, t in self.token.items()}, list(self.parts)
        letters = self.token.keys() - self.parts.keys() - set(self.special.values())
        if WORD_END in ids or [*sorted(letters), *sorted(merged)] != sorted(letters | self.parts.keys()) or merged != sorted(merged):
            return False
        for whole, pair in self.parts.items():
            text = self.token[whole]
            for cut in range(1, len(text.removesuffix(WORD_END))):
                other = ids.get(text[:cut]), ids.get(text[cut:])
                if None not in other and other != pair and (self.compatible(*other) or self.compatible(*other, self.rank[whole])):
                    return False
        return True

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Packed token ids of every word. The automaton reads them all in one pass."""
        text = "\n".join(words).encode().decode("latin-1").replace("\n", END + GAP) + END
        # By the number of characters before: the last token of that prefix, and its length.
        last, lengths, fits = [None] * (len(text) + 1), [0] * (len(text) + 1), self.fits
        starts, start = [], 0
        for word in text.split(GAP):
            starts.append(start)
            last[start] = START
            start += len(word) + 1
        for end, (i, length) in self.automaton.iter(text):
            end += 1
            if last[end] is None:
                before = last[end - length]
                if before is not None and (before == START or fits[before, i]):
                    last[end], lengths[end] = i, length
        ids, ends, end = [], [0], len(text)
        for start in reversed(starts):
            while end > start:
                ids.append(last[end])
                end -= lengths[end]
            ends.append(4 * len(ids))
            end -= 1
        packed, size = np.array(ids[::-1], "<i4").tobytes(), ends[-1]
        return [packed[size - j:size - i] for i, j in zip(ends, ends[1:])][::-1]

    def small(self, part: str) -> str:
        """`part` composed and in small letters. The library composes characters and then writes each small by itself.

        lower() looks at a sigma's neighbours, and characters that are new to one of the two are not printable here.
        """
        if part.isascii() or part.isprintable() and "\u03a3" not in part and is_normalized("NFC", part):
            return part.lower()
        return self.rules.normalizer.normalize_str(part)

    def encode_chunks(self, new: list[str]) -> list[bytes]:
        """Packed token ids of texts without white space."""
        text = "\n".join(new)
        if any(token in text for token in self.special):
            cut = [[p for p in self.at_special.split(chunk) if p] for chunk in new]
            rest = iter(self.encode_chunks([p for parts in cut for p in parts if p not in self.special]))
            return [b"".join([self.packed_special.get(p) or next(rest) for p in parts]) for parts in cut]
        words = self.split("\n".join(map(self.small, new)))
        kinds = list(set(words) - {"\n"})
        known = dict(zip(kinds, self.known_words.all(kinds))) | {"\n": np.array([START], "<i4").tobytes()}
        packed = b"".join(map(known.__getitem__, words))
        breaks = (4 * np.flatnonzero(np.frombuffer(packed, "<i4") == START)).tolist()
        return [packed[i:j] for i, j in zip([0, *(b + 4 for b in breaks)], [*breaks, len(packed)])]

    def encode(self, text: str) -> list[int]:
        return self.encode_texts(pa.array([text])).values.to_pylist()

    def encode_texts(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of every text. Each distinct chunk of all the texts is looked up once."""
        split = chunk_lists(texts)
        parts = split.flatten().dictionary_encode()
        ids = id_lists(self.known_chunks.all(parts.dictionary.to_pylist())).take(parts.indices)
        first = split.offsets.to_numpy() - split.offsets[0].as_py()
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.values)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' own texts joined by spaces, word ends and special tokens included."""
        return " ".join(map(self.token.__getitem__, ids))

    def decode_lists(self, ids: pa.ListArray) -> pa.StringArray:
        """`decode` of every list."""
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values)), " ")


def _byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    visible Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class Memory(dict):
    """Remembers what `make` returns for a key.

    When `most` keys are held they become the older ones, and replace those before them. An older
    key that is used again is taken back, so frequent keys stay and at most 2 * `most` are held.
    With `all`, `make` takes a list of keys, and those of one call may come on top.
    """

    def __init__(self, make: Callable, most: int = 250_000):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        self.age()
        self[key] = value
        return value

    def all(self, keys: list) -> list:
        """The values of distinct keys; those that are not remembered are made together."""
        found = list(map(self.get, keys))
        missing = [key for key, value in zip(keys, found) if value is None]
        if not missing:
            return found
        fresh = {key: self.older[key] for key in missing if key in self.older}
        new = [key for key in missing if key not in fresh]
        if new:
            fresh.update(zip(new, self.make(new)))
        self.age()
        self.update(fresh)
        return [fresh[key] if value is None else value for key, value in zip(keys, found)]

    def age(self) -> None:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()


_ENCODERS: dict[int, Encoder] = {}


def shared_encoder(definition: str) -> Encoder:
    """The encoder of `definition`, built once in each Python process."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of `docs`: `key`, ids (the text's token ids) and decoded (the text of those ids).

    Null texts count as empty: no ids and an empty text. Repeated rows give repeated
    results; other columns are not read. Work is per row, so nothing is shuffled and a
    lost task is simply run again.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition.value)
        for batch in batches:
            rows = max(1, min(ROWS, SIZE * batch.num_rows // max(1, batch.nbytes)))
            for part in (batch.slice(i, rows) for i in range(0, batch.num_rows, rows)):
                ids = encoder.encode_texts(part.column("text").fill_null(""))
                yield pa.RecordBatch.from_arrays([part.column("key"), ids, encoder.decode_lists(ids)], names=["key", "ids", "decoded"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    return (rows.mapInArrow(encode, f"key {docs.schema[key].dataType.simpleString()}, ids array<int>, decoded string")
            .withColumnRenamed("key", key))


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Lists of ids from their little-endian 32-bit form."""
    ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))
