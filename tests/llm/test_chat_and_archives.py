from __future__ import annotations

import io
import itertools
import random
import zipfile

import pytest

from shelfwise.llm import chat_repair, warc_zip

CODES = {"system": 0, "user": 1, "assistant": 2}


def cheapest(roles):
    """Least cost over all ways to give the turns roles."""
    best = []
    for chosen in itertools.product(range(3), repeat=len(roles)):
        state, cost = chat_repair.START, 0
        for role, to in zip(roles, chosen):
            cost, state = cost + chat_repair.step(role, state, to)[0], to
        best += [cost] if state else []
    return min(best)


def test_repair_is_the_cheapest():
    chance = random.Random(1)
    for _ in range(200):
        roles = tuple(chance.choice((0, 1, 2, -1)) for _ in range(chance.randint(1, 6)))
        assert sum(cost for *_, cost in chat_repair.repair(roles)) == cheapest(roles)


def test_rendered_conversations(spark):
    # Chat turns made up for the test.
    rows = [(1, 0, "User ", "hi"), (1, 1, "assistant", None), (1, 2, "assistant", "more"), (2, 0, "assistant", "first"),
            (3, 0, "system", "rules"), (None, None, None, "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {}
    for r in chat_repair.repair_conversations(turns).orderBy("position").collect():
        found[r.conv_id] = found.get(r.conv_id, "") + r.rendered
    assert found[1] == "<|user|>\nhi<|end|>\n<|assistant|>\n\n\nmore<|end|>\n"
    assert found[2] == "<|user|>\nfirst<|end|>\n" and found[None] == "<|user|>\nalone<|end|>\n"
    assert chat_repair.repair_conversations(turns.limit(0)).count() == 0


def test_long_conversation_is_repaired_as_a_whole(spark):
    chance, count = random.Random(2), 2000
    roles = [chance.choice(["user", "assistant", "system", None]) for _ in range(count)]
    turns = spark.createDataFrame([(7, i, r, f"t{i}") for i, r in enumerate(roles)], "conv_id long, turn long, role string, text string")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        rows = chat_repair.repair_conversations(turns.repartition(5)).toPandas()
    finally:
        spark.conf.unset(key)
    assert len(rows) == count and (rows.position // 2 ** 40).nunique() > 1
    assert rows.cost.sum() == sum(c for *_, c in chat_repair.repair(tuple(CODES.get(r, -1) for r in roles)))


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_found_from_the_directory(monkeypatch, wide):
    if wide:  # makes the writer use ZIP64 records for small files
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("archive/a", b"x" * 100)
        package.writestr("b", b"yz")
        package.comment = b"a comment"
    members = warc_zip.stored_members(file, len(file.getvalue()))
    assert {n: file.getvalue()[a:a + size] for n, (a, size) in members.items()} == {"archive/a": b"x" * 100, "b": b"yz"}


def test_damaged_and_compressed_packages_are_refused():
    with pytest.raises(ValueError, match="no end of directory"):
        warc_zip.stored_members(io.BytesIO(b"text"), 4)
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("a", b"x" * 100)
    with pytest.raises(ValueError, match="compressed"):
        warc_zip.stored_members(file, len(file.getvalue()))


def test_pages_come_back_with_revisits(spark, tmp_path):
    same = "<p>" + "é" * 100
    rows = [(5, "http://a/ b\n", same), (3, None, same), (9, "u", same), (1, "u", "short"), (2, "u", "short"), (4, "u", None), (None, "u", same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc_zip.read_packages(warc_zip.write_packages(pages, str(tmp_path))).collect()
    assert len(found) == len(rows)
    by = {r.record_id: r for r in found}
    assert {k: r.refers_to for k, r in by.items() if r.record_type == "revisit"} == {
        "urn:page:5": "urn:page:3", "urn:page:9": "urn:page:3", "urn:page:": "urn:page:3"}
    assert bytes(by["urn:page:3"].payload).decode() == same and bytes(by["urn:page:4"].payload) == b""
    assert by["urn:page:5"].declared_bytes == len(same.encode()) and by["urn:page:5"].payload is None
    assert warc_zip.read_packages(warc_zip.write_packages(pages.limit(0), str(tmp_path))).count() == 0
