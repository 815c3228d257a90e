"""Texts and rows made up for the tests of the training-text operators."""

from __future__ import annotations

import os
import random

SYLLABLES = ["ta", "re", "lo", "min", "sor", "ve", "quon", "é", "Ba", "du.", "the", "ing"]


def text(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n))


def texts() -> list[str | None]:
    """Plain, copied, null, empty, blank and very long texts."""
    plain = [text(i, 5 + 3 * i) for i in range(40)]
    return [*plain, plain[7], plain[7], None, "", " \n\t ", "x" * 50_000, " " * 50_000, "a b " * 9000, "日本語 テスト ☃", "<|endoftext|> x"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
