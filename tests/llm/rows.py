"""Small document tables for the tests; all texts are made up for them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fp string, key int"


def odd_texts() -> list[str | None]:
    return [None, "", "   \n\t ", "one", "one two", "One TWO three", "Ärger É straße ÄÖ",
            "a\x0bb\x0cc d", "a b c d", "x" * 5000, "same line\nsame line\n\nsame line",
            "1 2 3 4 5 6 1 2 3 4 5 6 1 2 3 4 5", "# * $ % & | < > # *", "<s> <|endoftext|> </s>",
            "tail  ", "▁ ▁▁a", "日本語 テキスト\r\nзабыть"]


def random_text(rng: random.Random, words: int, vocabulary: int = 50) -> str:
    return "".join(f"w{rng.randrange(vocabulary)}{rng.choice([' ', ' ', ' ', chr(10)])}"
                   for _ in range(words))


def documents(spark, texts, sources=("a", "b", None)):
    """A document table with ids in steps of three and columns that operators
    might want to use themselves."""
    rows = [(3 * i, text, "en", sources[i % len(sources)], None, "x", 1)
            for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
