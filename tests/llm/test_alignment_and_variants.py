"""Token alignment, exact duplicates and spelling variants against plain versions."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import exact_duplicates, queries, spelling, token_alignment
from tests.llm.rows import documents, odd_documents, words

LETTERS = "abcdefgh é"


def made_up(count, seed=1):
    """Texts invented for the test: words, runs of signs, other scripts, white space and special strings."""
    rng = random.Random(seed)
    parts = ["the", "Over-the-top", "naïve", "<|endoftext|>", "</s>", "1234567", "===", "日本語", "🙂🙂", "\t", "\n\n", "   ", "_x_", "don't", "\x00", "Ω"]
    texts = [" ".join(rng.choice(parts) if rng.random() < 0.4 else words(rng, 3, 50) for _ in range(rng.randrange(1, 40))) for _ in range(count)]
    return [*texts, *texts[:5], "▁ is taken for a space", "=" * 5001, "ab" * 3000, " ", None, ""]


def plain_alignment(texts):
    """Groups, links and counts as their definitions say, link by link."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    ranks = {int(i): base64.b64decode(t) for t, i in map(bytes.split, open(f"{folder}/byte_bpe_50k.tiktoken", "rb"))}
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not b"".join(ranks[i] for i in a) == b"".join(map(piece, b)) == (" " + text if text else "").encode():
            a, b = [], []
        ends = []
        for ids, of in ((a, ranks.get), (b, piece)):
            at, own = 0, []
            for i in ids:
                at += len(of(i))
                own.append(at)
            ends.append(own)
        groups = []
        for ids, own, side in ((a, ends[0], 0), (b, ends[1], 1)):
            cuts = sorted(set(ends[0]) & set(ends[1]))
            groups = groups or [([], []) for _ in cuts]
            number = 0
            for i, end in zip(ids, own):
                while end > cuts[number]:
                    number += 1
                groups[number][side].append(i)
        links = Counter()
        for in_a, in_b in groups:
            for i, n in Counter(in_a).items():
                for j, m in Counter(in_b).items():
                    links[i, j] += n * m
        counts.update(links.keys())
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), links, written))
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    return [(n_a, n_b, n, sum(links.values()), sum(m for (i, j), m in links.items() if counts[i, j] == best[i]),
             sum(m * counts[k] for k, m in links.items()), sha256(written.encode()).hexdigest() if written else "")
            for n_a, n_b, n, links, written in rows]


@pytest.mark.parametrize("common", [1 << 16, 1])  # with one, nearly all pairs are joined instead of sent along
def test_alignment_equals_a_plain_version(spark, tmp_path, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON", common)
    texts = made_up(60)
    documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.align_tokens(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == plain_alignment(texts)


def test_a_word_is_encoded_and_aligned_once(monkeypatch):
    aligner, seen = token_alignment.Aligner(*token_alignment.read_models()), []
    make = aligner.align_words
    monkeypatch.setattr(aligner, "align_words", lambda words: seen.extend(words) or make(words))
    first, second = (list(aligner.align([text]))[0] for text in ("one two  three one", "one one new two  three"))
    assert sorted(seen) == ["new", "one", "two  three"]
    assert first[4].split(";")[0] == second[4].split(";")[0] and first[4].split(";")[-1] == second[4].split(";")[1]


def test_alignment_of_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    found = token_alignment.weigh_links(token_alignment.align_documents(docs)).collect()
    assert len(found) == docs.count() and {r.n_a for r in found if r.doc_id in (1, 2)} == {0}
    assert token_alignment.weigh_links(token_alignment.align_documents(docs.limit(0))).count() == 0


def plain_duplicates(rows):
    """(key, kept key, size, kept, digest) per row of (key, text)."""
    groups = defaultdict(list)
    for at, (key, text) in enumerate(rows):
        groups[re.sub("[ \t-\r]", "", text or "")].append((-len(text or ""), key is None, key, at))
    return sorted((str(key), str(min(g)[2]), len(g), min(g)[3] == at, sha256(body.encode()).hexdigest())
                  for body, g in groups.items() for _, _, key, at in g)


@pytest.mark.parametrize("bucket", [64 << 20, 600])  # small buckets overflow and are dealt again
def test_exact_duplicates_equal_a_plain_version(spark, tmp_path, bucket):
    rng = random.Random(4)
    base = [words(rng, 5, 30) for _ in range(40)] + ["é " * 50, "", "\x1c", " "]
    texts = [rng.choice(base[:9] if rng.random() < 0.5 else base).replace(" ", rng.choice([" ", "", "\n", " \v"])) for _ in range(400)] + [None]
    docs = documents(spark, texts).repartition(5)
    found = exact_duplicates.exact_duplicates(docs, bucket)
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept, r.text_sha256) for r in found.collect())
    assert got == plain_duplicates(list(enumerate(texts)))


def test_exact_duplicates_of_odd_rows_and_an_empty_table(spark, tmp_path):
    docs = odd_documents(spark)
    got = exact_duplicates.exact_duplicates(docs).collect()
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in got) == sorted((a, b, c, e) for a, b, c, _, e in plain_duplicates(rows))
    assert sum(r.kept for r in got) == len({r.text_sha256 for r in got})  # one of each, also of repeated rows
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def plain_variants(rows, least=3):
    counts = Counter()
    for key, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{'' if key is None else key}:{run}".encode())
            run = run[:h % len(run)] + run[h % len(run) + 1:] if h % 97 == 0 else run
            counts[run] += len(run) >= 5
    counts = {w: n for w, n in counts.items() if n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    out = {}
    for w, n in counts.items():
        others = [o for o in counts if near(w, o)]
        form = min(others, key=lambda o: (-counts[o], o), default=None)
        out[w] = [form if form and counts[form] >= 2 * n else None, n, len(others)]
    rooted = []
    for w, (form, n, n_near) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rooted.append((w, form, root, n, n_near, counts[form] if form else None))
    return sorted(rooted, key=str)


def test_variants_equal_a_plain_version(spark, tmp_path):
    """Short words over few letters, so that nearly every kind of edit and long chains occur."""
    rng = random.Random(8)
    pool = ["".join(rng.choice("abÀé") for _ in range(rng.randrange(4, 9))) for _ in range(250)] + ["lettersofalongword" * 3, "lettersofalongwrd" + "lettersofalongword" * 2]
    texts = [" ".join(rng.choices(pool, weights=[1 / (i + 1) for i in range(len(pool))], k=80)) for _ in range(60)] + [None, "", "×÷×÷×÷ ABCDE-ABCDE"]
    documents(spark, texts).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((tuple(r) for r in queries.spelling_variants(spark, str(tmp_path)).collect()), key=str)
    assert got == plain_variants(list(enumerate(texts)))


def test_variants_without_slips_odd_rows_and_an_empty_table(spark):
    docs = odd_documents(spark)
    assert {r.word: r.n for r in spelling.count_words(docs, slip=None, shortest=4).collect()}["word"] == 20_000
    assert spelling.group_variants(spelling.count_words(docs)).count() > 0
    assert spelling.group_variants(spelling.count_words(docs.limit(0))).count() == 0
