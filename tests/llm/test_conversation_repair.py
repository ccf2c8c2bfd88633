"""Conversation repair against a search of all edits; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from ledgerline.llm import conversation_repair
from ledgerline.llm.conversation_repair import (ASSISTANT, SOUND_ENDS, START, SYSTEM, USER, cheapest_way,
                                                checked_turns, repair_conversations)
from ledgerline.llm.digests import joined_sha256

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def all_ways(codes, reached=START, inserts=2):
    """Cost and audit of every repair with at most two insertions in a row."""
    following = ASSISTANT if reached == USER else USER
    if not codes and reached in SOUND_ENDS:
        yield 0, ""
    if inserts:
        for cost, audit in all_ways(codes, following, inserts - 1):
            yield cost + 5, "I" + audit
    if codes:
        code, left = codes[0], codes[1:]
        steps = [("D", 2, reached)]
        if code != "-":
            extra = 5 if code.isupper() else 0
            steps.append(("R", 1 + extra, following))
            if code.lower() == {USER: "u", ASSISTANT: "a"}[following]:
                steps.append(("K", extra, following))
            if code.lower() == "s" and reached == START:
                steps.append(("K", extra, SYSTEM))
        for letter, price, to in steps:
            for cost, audit in all_ways(left, to):
                yield cost + price, letter + audit


def test_search_from_both_ends_finds_the_least_of_all_ways():
    rng = random.Random(3)
    for _ in range(300):
        codes = "".join(rng.choice("suauaxSUAX-") for _ in range(rng.randrange(6)))
        assert cheapest_way(codes, START, SOUND_ENDS) == min(all_ways(codes)), codes


def conversations(spark, *talks):
    rows = [(number, turn, role, text, "x") for number, talk in enumerate(talks)
            for turn, role, text in talk]
    return spark.createDataFrame(rows, SCHEMA)


def repaired(spark, *talks):
    turns, report = repair_conversations(conversations(spark, *talks))
    texts = {}
    for row in turns.orderBy("conv_id", "piece", "step").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    return texts, {row.conv_id: tuple(row)[1:] for row in report.collect()}


def test_edits_of_small_conversations(spark):
    texts, report = repaired(
        spark,
        [(0, "system", "Be kind."), (1, "user", "Hello?"), (2, "assistant", "Hi.")],
        [(0, "user", "Hello?"), (0, "user", "Hello?"), (4, "assistant", " \n")],
        [(0, "user", "One."), (1, "user", "Two.")],
        [(None, None, None), (None, "assistant", "Hi."), (3, "robot", "Yes!")],
        [(2, "assistant", "not done")])
    assert texts == {0: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")],
                     2: [("user", "One."), ("assistant", "Two.")],
                     3: [("user", "Hi."), ("assistant", "Yes!")]}
    assert report == {0: (0, 0, 0, 0, 0, 0, "KKK"), 1: (3, 1, 1, 0, 1, 6, "DDD"),
                      2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 0, 0, 2, 4, "DRR"),
                      4: (0, 0, 0, 1, 0, 2, "D")}


def test_faults_come_in_order(spark):
    rows = checked_turns(conversations(spark, [
        (1, "user", ""), (2, "user", ""), (3, "user", "no end"), (4, "user", "no end"), (5, "user", "End. \t")]))
    assert [r.fault for r in rows.orderBy("turn").collect()] == [
        "blank", "blank", "truncated", "duplicate", None]


@pytest.mark.parametrize("piece", [1, 2, 7])
def test_pieces_change_nothing(spark, monkeypatch, piece):
    rng = random.Random(piece)
    talks = [[(turn, rng.choice(["user", "assistant", "assistant", "system", "tool"]),
               rng.choice(["Fine.", "cut off", "", f"Text {turn}."]))
              for turn in range(rng.randrange(1, 25))] for _ in range(40)]
    whole = repaired(spark, *talks)
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    assert repaired(spark, *talks) == whole


def test_rows_without_a_conversation_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", "x")], SCHEMA)
    for table in (rows, rows.limit(0)):
        turns, report = repair_conversations(table)
        assert turns.collect() == report.collect() == []


def test_joined_digest_spans_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        rows = spark.createDataFrame([(i % 2, i, None if i == 4 else f"é{i}") for i in range(20)],
                                     "id long, place int, text string").repartition(4)
        found = dict(joined_sha256(rows, "id", ["place"], "text").collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == {odd: hashlib.sha256("\n".join(
        "" if i == 4 else f"é{i}" for i in range(odd, 20, 2)).encode()).hexdigest() for odd in (0, 1)}
