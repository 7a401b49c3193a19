"""Small corpora that the tests make up: near copies, repeated passages, odd white space, nulls, ties."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    parts = ["the", "on", "er", "ti", "ble", "wh", "é", "ung", "sch", "re", "and", "ing", "of"]
    words = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + rng.choices([" ", ", ", ".\n", "\n"], [20, 2, 1, 1])[0] for w in words).strip()


def texts(seed: int = 1) -> list[str | None]:
    """Texts of every odd kind; all are made up."""
    rng = random.Random(seed)
    base = [prose(rng, rng.choice([3, 8, 30, 120, 400])) for _ in range(40)]
    passage = prose(rng, 90)
    near = [" ".join(w if rng.random() > 0.01 else "xx" for w in base[i].split(" ")) for i in range(0, 40, 3)]
    shared = [base[i][:200] + " " + passage + " " + base[i][200:] for i in range(0, 40, 5)]
    odd = [None, "", " ", "\n\n", "a", "A b", "  two  spaces \t tab ", "x\x0b\x0cy\r\nz", "# $ % & | < > *", "<|endoftext|> in text <s>",
           "日本語 の 文章。 🙂🙂", "same line\n" * 12, "word " * 40, "é" * 900, "ab" * 600, "the The THE a1 a-1 é,É", "a b 　 c\x1cd"]
    return base + near + shared + odd + base[:6] + base[:3] + [prose(rng, 9000)]


def rows(seed: int = 1) -> list[tuple]:
    """Documents with uneven sources, a null source, a null id and rows that repeat."""
    out = [(i * 3 + 1, t, "en", None if i % 17 == 5 else f"s{min(i % 9, 4)}", len(t or "")) for i, t in enumerate(texts(seed))]
    return [*out, (None, "no id here", None, "s0", None), out[7], out[7]]
