"""Made-up documents for the tests, odd ones included."""

from __future__ import annotations

import random

WORDS = "river stone lamp paper green walk seven cloud bread table window music quiet north garden".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "er", "ing"]) for _ in range(words))


def edited(text: str, seed: int, every: int) -> str:
    """The text with one word in ``every`` replaced."""
    pick = random.Random(seed)
    return " ".join(w if pick.randrange(every) else f"changed{pick.randrange(99)}" for w in text.split(" "))


def documents() -> list[tuple[int, str | None]]:
    """Prose, exact and near copies, shared passages, and null, empty, short, long and non-ASCII texts."""
    long, passage = prose(1, 3000), prose(2, 40)
    texts = [prose(k, 60 + k) for k in range(30)]
    texts += [texts[3], texts[3], texts[4].upper(), None, None, "", "  ", "one", "two words", "one", "a" * 300, "ab" * 200]
    texts += [edited(texts[5], k, 40) for k in range(12)] + [edited(texts[6], k, 12) for k in range(12)]
    texts += [long, edited(long, 9, 200), f"{prose(50, 20)} {passage} {prose(51, 20)}", f"{prose(52, 9)} {passage}"]
    texts += ["Grüße aus Köln – " * 9, "日本語のテキスト、" * 12, "x y　z \U0001f600" * 8]
    return list(enumerate(texts, start=100))
