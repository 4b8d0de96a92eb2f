"""Made-up texts for the corpus operators."""

import random

import pytest

WORDS = ["alpha", "Beta", "gamma", "delta", "the", "of", "Ünder", "x1", "omega,", "rho.", "sigma", "tau", "kappa", "mu"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(30))]) for _ in range(n))


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def corpus(rng):
    """(doc_id, text) with exact and near copies, ties, nulls, blank, one-word and very long texts."""
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    for _ in range(60):  # copies with a few words changed
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [None, "", " \n ", "alpha", "ALPHA ", "alpha beta", sentence(rng, 30_000), "É" * 100_000]
    numbers = rng.sample(range(1000), len(texts))
    return list(zip(numbers, texts, strict=True))
