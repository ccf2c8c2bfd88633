"""The rule ledger against plain Python measurements."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm import quality_rules as rules

from .rows import documents, odd_texts, random_text

WORD = r"[^\x20\x09-\x0D]+"


def measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, window in enumerate(windows) if often[window] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


def texts():
    rng = random.Random(1)
    return odd_texts() + [random_text(rng, n, v) for n in (4, 5, 6, 11, 60, 900) for v in (2, 3, 9, 400)]


def test_measurements(spark):
    ledger = rules.rule_ledger(documents(spark, texts())).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in ledger}
    assert got == {3 * i: measured(text) for i, text in enumerate(texts())}
    base = rules.BASE_POLICY.mask
    for r in ledger:
        fails = r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words
        assert bool(r.failures & base) == fails


def test_ablations_count_single_reasons(spark):
    ledger = rules.rule_ledger(documents(spark, texts()))
    failures = [row.failures for row in ledger.collect()]
    policy = rules.Policy("trial", ("symbols", "few_words", "repeated_windows"))
    got = {r.rule: (r.n_failed, r.n_only) for r in rules.ablations(ledger, policy).collect()}
    for name in policy.rejecting:
        bit = rules.rule_mask((name,))
        assert got[name] == (sum(bool(f & bit) for f in failures),
                             sum(f & policy.mask == bit for f in failures))
    assert got["few_words"][1] > 0


def test_kept_rows_are_unchanged(spark):
    docs = documents(spark, texts())
    good = rules.rule_ledger(docs).where("failures = 0")
    kept = rules.keep_passing(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in good.collect())
    assert rules.keep_passing(docs.limit(0)).count() == 0


def test_repeated_lines_count_by_their_words(spark):
    def prose(start: int, n: int) -> str:
        return " ".join(f"word{i}" for i in range(start, start + n))

    short = f"{prose(0, 6)}\n{prose(10, 100)}\n{prose(0, 6)}"
    filled = "\n".join(f"{prose(10 * i, 3)}\nread more here" for i in range(20))
    docs = documents(spark, [short, filled])
    ledger = {r.doc_id: r for r in rules.rule_ledger(docs).collect()}
    assert [ledger[i].n_dup_line_words for i in (0, 3)] == [6, 57]
    assert [r.doc_id for r in rules.keep_passing(docs).collect()] == [0]


def test_texts_are_split_once(spark):
    plan = rules.rule_ledger(documents(spark, ["x"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") <= 2 and "Python" not in plan
