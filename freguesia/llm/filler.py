"""Generate random pseudowords for synthetic training examples, so models learn structure rather than topics."""

import random


def word(rng: random.Random) -> str:
    n_syllables = rng.choice([1, 1, 2, 2, 3, 4])
    return "".join(
        rng.choice("bdfghlmnprstvz") + rng.choice("aeiou") for _ in range(n_syllables)
    )


def words(rng: random.Random, min_words: int, max_words: int) -> str:
    return " ".join(word(rng) for _ in range(rng.randint(min_words, max_words)))
