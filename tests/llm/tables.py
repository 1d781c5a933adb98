"""Small document tables for tests, with odd rows. All texts are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, component_id string, content string, shard string, score string"
"""Documents with extra columns whose names operators use themselves."""

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ri", "sta", "tor") for b in ("n", "sel", "tik", "rud", "ma", "")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


def edited(text: str, every: int) -> str:
    """The text with each ``every``-th word replaced."""
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def documents(spark, texts: dict | list):
    """Rows of (doc_id, text); a list may repeat ids and hold null ones."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", "x", "x", "x", "x") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, "one"), (6, "One  one"), (7, "x" * 300_000), (None, "one"),
       (None, None), (8, "tie tie tie"), (8, "tie tie tie"), (9, "\u2581 \U0001F600 \\ <|end|>"), (10, "word " * 30_000)]
