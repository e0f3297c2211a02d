"""Invented texts with copies, shared passages and odd rows."""

import random


def texts(count: int, seed: int) -> list[tuple[int, str | None]]:
    """Texts of made-up words: copies, near copies, shared passages, NULL, empty, blank and long ones."""
    rng = random.Random(seed)
    word = lambda: rng.choice(("Ka", "lo", "mi", "re", "tö", "und")) + rng.choice("abcdefghijk") + rng.choice(("", ".", "X"))
    passage = [word() for _ in range(30)]
    made: list[str | None] = [None, "", " \t\n ", "one", "one", "a b c d", "A b\tc  d", "x " * 4000]
    while len(made) < count:
        kind = rng.random()
        if kind < 0.5 or len(made) < 12:
            words = [word() for _ in range(rng.randrange(1, 120))]
        else:
            words = (rng.choice(made[8:]) or "").split()
            for _ in range(rng.choice((0, 1, 1, 2, 4))):
                words[rng.randrange(len(words))] = word()
        if kind > 0.85:
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage
        made.append(rng.choice((" ", "\n", "  ")).join(words))
    ids = rng.sample(range(10 * count), count)
    return list(zip(ids, made))
