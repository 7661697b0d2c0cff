"""Documents that are made up for the tests: random words with copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(n: int = 60, seed: int = 1) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = []
    passage = " ".join(rng.choices(vocabulary, k=40))
    for i in range(n):
        kind = rng.randrange(6)
        if kind == 0 and texts:
            texts.append(rng.choice(texts))
        elif kind == 1 and texts:
            words = (rng.choice(texts) or "x").split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        elif kind == 2:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(0, 30))) + " " + passage + "\n" + " ".join(rng.choices(vocabulary, k=5)))
        else:
            texts.append(" ".join(rng.choices(vocabulary, k=rng.randint(1, 80))))
    texts += [None, "", " \n\t ", "one", "One", "two words", "  spaced   out\r\nTEXT  ", "long " * 3000, passage * 3]
    return [(i * 3, t, "en", None if i % 9 == 0 else f"s{i % 4}", None if t is None else len(t)) for i, t in enumerate(texts)]
