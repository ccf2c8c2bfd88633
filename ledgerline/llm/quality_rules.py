"""Quality rules kept as a ledger of measurements and failure bits.

Every rule is evaluated once per document.  The ledger holds what was measured
and one bit per failed rule, so a policy (the rules that reject a document) can
be changed, compared and taken apart later without reading a text again.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
WINDOW_WORDS = 5


def _ratio(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


# Rule name -> when a document with measurements ``m`` fails it.  A rule's bit is
# its place in this table: add new rules at the end, so that stored ledgers keep
# their meaning.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 10,
    "repeated_windows": lambda m: 100 * m.n_repeat_words > 20 * m.n_words,
    "symbols": lambda m: _ratio(m.n_symbols, m.n_words) > 0.25,
    # By words: one line that comes twice is a third of a short text's lines.
    "repeated_lines": lambda m: _ratio(m.n_dup_line_words, m.n_words) > 0.3,
    "word_length": lambda m: (m.n_words > 0) & ~_ratio(m.word_chars, m.n_words).between(2, 20),
}
BASE_RULES = ("few_words", "repeated_windows")


@dataclass(frozen=True)
class Policy:
    """A named version of the rules that reject a document."""

    version: str
    rejecting: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rejecting)


def rule_mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in names)


BASE_POLICY = Policy("base", BASE_RULES)
CURRENT_POLICY = Policy("3", tuple(RULES))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda a, b: a + b)


def _repeat_words(words: Column) -> Column:
    """Words inside any window that occurs twice or more in the text.

    Windows are compared by 64-bit hashes.  Sorting them with their positions
    brings equal ones together; each repeated window then adds the words up to
    the next repeated window, at most its own length.
    """
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW_WORDS))))

    def covered(starts: Column) -> Column:
        return _total(F.transform(starts, lambda start, i: F.least(
            F.lit(WINDOW_WORDS),
            F.coalesce(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS))).cast("bigint")))

    def repeated(ordered: Column) -> Column:
        found = F.filter(ordered, lambda x, i: F.coalesce(
            x.h == F.get(ordered, i + 1).h, F.lit(False)) | F.coalesce(
                x.h == F.get(ordered, F.when(i > 0, i - 1)).h, F.lit(False)))
        return _let(F.sort_array(F.transform(found, lambda x: x.start)), covered)

    def count(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes),
                      F.lit(0).cast("bigint")).otherwise(_let(ordered, repeated))

    return (F.when(F.size(words) <= WINDOW_WORDS, F.lit(0).cast("bigint"))
            .otherwise(_let(windows, count)))


def _ledger_line(text: Column) -> Column:
    """Struct of everything that the rules look at, and the failure bits."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def measured(words: Column, lines: Column) -> Column:
        distinct = F.array_distinct(lines)
        measurements = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(distinct),
            "n_repeat_words": _repeat_words(words),
            "n_dup_line_words": F.when(F.size(distinct) == F.size(lines), 0).otherwise(
                F.size(words) - F.regexp_count(F.array_join(distinct, "\n"), F.lit(f"{WORD}+"))),
        }
        return F.struct(*(x.cast("bigint").alias(name) for name, x in measurements.items()))

    def judged(m: Column) -> Column:
        bits = [F.when(fails(m), 1 << i).otherwise(0).cast("bigint")
                for i, fails in enumerate(RULES.values())]
        return F.struct(m.alias("measured"), reduce(Column.bitwiseOR, bits).alias("failures"))

    return _let(words, lambda w: _let(lines, lambda x: _let(measured(w, x), judged)))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the measurements, and ``failures``, a
    bigint with the bit of every failed rule set.

    Only ``doc_id`` and ``text`` are read.  Null and empty texts measure 0
    everywhere and fail ``few_words``; repeated rows get a line each.
    """
    return (docs.select("doc_id", _ledger_line(F.col("text")).alias("line"))
            .select("doc_id", "line.measured.*", "line.failures"))


def rejecting_bits(failures: Column, policy: Policy) -> Column:
    """The failure bits that make the policy reject a document (0: it stays)."""
    return failures.bitwiseAND(F.lit(policy.mask))


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: per ``rule``, how many documents fail it
    (``n_failed``) and how many it alone rejects (``n_only``), which are those
    that come back if the policy drops the rule."""
    bits = rejecting_bits(F.col("failures"), policy)
    counts = [F.struct(F.lit(name).alias("rule"),
                       F.count_if(bits.bitwiseAND(F.lit(rule_mask((name,)))) != 0)
                       .alias("n_failed"),
                       F.count_if(bits == rule_mask((name,))).alias("n_only"))
              for name in policy.rejecting]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def keep_passing(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text passes the policy."""
    return docs.where(rejecting_bits(_ledger_line(F.col("text")).failures, policy) == 0)
