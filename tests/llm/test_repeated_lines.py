"""Dropping shared lines against a plain count of lines; all texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerline.llm.repeated_lines import EDGES, drop_repeated_lines

from .rows import SCHEMA, documents, odd_texts

UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def line_key(line):
    return line.strip(EDGES).translate(UPPER_TO_LOWER)


def expected(rows, min_docs, min_chars):
    owners = defaultdict(set)
    for row in rows:
        for line in (row.text or "").split("\n"):
            owners[line_key(line)].add(row.doc_id)
    out = []
    for row in rows:
        lines = (row.text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < min_chars or len(owners[line_key(x)]) < min_docs]
        out.append((row.doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def result(docs, *limits):
    kept = drop_repeated_lines(docs, *limits)
    return sorted(map(tuple, kept.select("doc_id", "text", "n_lines", "n_dropped").collect()))


@pytest.mark.parametrize("min_docs, min_chars", [(2, 1), (5, 1), (5, 8), (1, 1)])
def test_equals_a_plain_count(spark, min_docs, min_chars):
    rng = random.Random(4)
    shared = ["Menu", " menu\t", "MENU\r", "Ä menu", "ä menu", "", "all rights  reserved"]
    texts = ["\n".join(rng.choice([*shared, f"line {rng.randrange(300)}"]) for _ in range(rng.randrange(1, 12)))
             for _ in range(120)]
    docs = documents(spark, odd_texts() + texts + texts[:9])
    assert result(docs, min_docs, min_chars) == expected(docs.collect(), min_docs, min_chars)


def test_repeated_rows_are_one_document(spark):
    docs = documents(spark, ["same\nown"]).union(documents(spark, ["same\nown", "same"]))
    assert result(docs, 3) == [(0, "same\nown", 2, 0), (0, "same\nown", 2, 0), (3, "same", 1, 0)]
    assert result(docs, 2) == [(0, "own", 2, 1), (0, "own", 2, 1), (3, "", 1, 1)]


def test_rows_without_an_id_count_by_their_text(spark):
    docs = spark.createDataFrame([(None, "a\nb"), (None, "a\nc"), (None, "a\nc")], "doc_id long, text string")
    assert sorted(r.text for r in drop_repeated_lines(docs, 2).collect()) == ["b", "c", "c"]


def test_text_of_many_lines_and_own_columns(spark):
    text = "\n".join(f"x\n{i}" for i in range(40_000))
    docs = documents(spark, [text, "x"]).withColumnsRenamed({"fp": "line_texts", "key": "line_owner"})
    long, short = drop_repeated_lines(docs, 2).orderBy("doc_id").collect()
    assert (long.n_lines, long.n_dropped, short.text) == (80_000, 40_000, "")
    assert long.text == "\n".join(map(str, range(40_000))) and long.line_texts == "x"


def test_empty_table(spark):
    assert result(spark.createDataFrame([], SCHEMA)) == []
