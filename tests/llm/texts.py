"""Small texts, made up for the tests, with the odd cases that every operator must take."""

import random

WORDS = "the of and to in a is that Über é naïve 漢字 x1 don't it's END. foo,bar (z) ~ – 42".split()


def odd_texts(seed: int = 0) -> list[str | None]:
    """Nulls, empty texts, white space alone, repeated rows, near copies, shared lines and a long text."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice(WORDS) + str(rng.randint(0, 60)) for _ in range(n))
    shared = [say(12) for _ in range(4)]
    texts: list[str | None] = [None, "", " ", "\n", "\n\n", " \t\r\x0b\x0c", "a", "a b", "A B", "one two three four", "é", "É", "tail \n"]
    for i in range(12):
        base = say(40).split(" ")
        texts.append(" ".join(base))
        for changes in (1, 1, 2, 3):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = say(1)
            texts.append(" ".join(copy))
        texts.append("\n".join([say(5), "  " + shared[i % 4].upper() + "\t", say(3), shared[(i + 1) % 4], shared[i % 4]]))
        texts.append(texts[-1])
    texts.append("\n".join([say(3000), *shared, say(3000)]))
    return texts
