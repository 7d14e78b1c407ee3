from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from shelfwise.llm import bpe, packing
from tests.llm.rows import documents, odd_documents

# Made up to meet every branch of the splitting rules.
ODD = ["", " ", "a\x1cb !\x1c?", "İstanbul ΣΑΣ ς", "it's we'll I'M", "<|endoftext|>x<|startoftext|> <|ENDOFTEXT|>", "é ́a à́",
       "x y​z\xa0w\x85q", "日本語テスト１２", "a" * 50, "!!!???...", "½²³ 12345", "😀👨‍👩‍👧", "\x00\x01 \x7f", "</w> a</w>b"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_ids_and_text_equal_the_library(library):
    encoder, chance = bpe.Encoder(bpe.read_vocabulary()), random.Random(1)
    made = ["".join(chance.choice("aeinth'<|>/w śéßΣİ12!.\n\x1c") for _ in range(60)) for _ in range(3000)]
    for text in ODD + made:
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids, text
        assert encoder.decode(ids) == library.decode(ids, skip_special_tokens=False), text


def test_new_parts_of_all_texts_are_encoded_together(library):
    encoder, chance = bpe.Encoder(bpe.read_vocabulary()), random.Random(3)
    texts = [t for t in ODD if not bpe.SEPARATORS.search(t)] + [" ".join(chance.choices(["The", "cat,", "Ñandú", "ongoing"], k=50)) for _ in range(9)]
    calls, make = [], encoder.known_chunks.make
    encoder.known_chunks.make = lambda new: calls.append(sorted(new)) or make(new)
    for _ in range(2):  # the second time from memory
        ids = encoder.encode_texts(pa.array(["left out", *texts]).slice(1))
        assert ids.to_pylist() == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert encoder.decode_lists(ids).to_pylist() == [library.decode(i, skip_special_tokens=False) for i in ids.to_pylist()]
    assert calls == [sorted({"", *(c for t in texts for c in bpe.chunks(t))})]
    assert encoder.encode_texts(pa.array([], pa.string())).to_pylist() == []


def test_documents_are_encoded_whole(spark, library):
    docs = odd_documents(spark)
    found = sorted((str(r.doc_id), r.ids) for r in bpe.encode_documents(docs).collect())
    assert found == sorted((str(r.doc_id), library.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect())
    assert bpe.encode_documents(docs.limit(0)).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_chunk_ids_equal_the_library(library):
    definition = bpe.read_vocabulary()
    assert bpe.Encoder(definition).plain()
    # Every tenth character, beside letters; among them are some that are unknown to older Unicode tables.
    texts = ODD + ["\u0558a \u088fb"] + [f"{chr(c)}a b{chr(c)}{chr(c)}c" for c in range(0, 0x20000, 10) if not 0xD800 <= c < 0xE000]
    for plain in (True, False):
        ids = packing.ChunkIds(definition, plain)
        for _ in range(2):  # the second time from memory
            assert [np.frombuffer(i, "<i4").tolist() for i in ids.of(texts)] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("merges, plain", [(["ab", "bc", "abc"], True), (["bc", "ab", "abc"], False)])
def test_pairs_that_their_merges_do_not_name(merges, plain):
    # abc is made of ab and c. If b and c merge first, a and bc stay apart, although they spell it too.
    vocabulary = {t: i for i, t in enumerate([*"abc", "a</w>", "b</w>", "c</w>", *merges])}
    made = Tokenizer(models.BPE(vocabulary, [(t[:-1], t[-1]) for t in merges], end_of_word_suffix="</w>"))
    made.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex(r"\S+"), "removed", invert=True),
                                                  pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    assert bpe.Encoder(made.to_str()).plain() == plain


def test_every_token_is_packed_once_without_padding(spark, library):
    chance = random.Random(2)
    docs = documents(spark, ODD + [" ".join(chance.choices(["the", "cat", "sat", "ongoing"], k=n)) for n in (1, 70, 900, 5000)])
    pieces = packing.pack(docs, size=256).toPandas()
    for row in docs.collect():
        own = pieces[pieces.doc_id == row.doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<i4").tolist()
        assert ids == library.encode(row.text, add_special_tokens=False).ids + [1]
        assert own.start.tolist() == np.cumsum([0, *(len(i) // 4 for i in own.ids)])[:-1].tolist()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        sizes = [len(i) // 4 for i in own.ids]
        assert own.offset.tolist() == np.cumsum([0, *sizes])[:-1].tolist()
        assert sum(sizes) <= 256 and sum(sizes) & (sum(sizes) - 1) == 0
    assert packing.pack(odd_documents(spark)).select("doc_id").distinct().count() == 6
    assert packing.pack(docs.limit(0)).count() == 0
