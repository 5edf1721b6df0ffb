"""Synthetic text for tests: random words built from the syllables of artificial languages."""

import random

SYLLABLES = {
    "aa": "th in er an ing ed ou st wh ly sh ble".split(),
    "bb": "sch ein ung keit ü ä pf tz ge ver lich".split(),
    "cc": "eau é ç ier oi que aux ment è elle tre".split(),
    "dd": "ко ст на ро ли ва ж ы не пр я".split(),
}


def words(rng: random.Random, num_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words, grouped into sentences and lines."""
    sentences = []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 16))
        sentences.append(
            " ".join(words(rng, length, language)).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        num_words -= length
    return "".join(sentences).strip()


def perturb_text(rng: random.Random, text: str, num_replacements: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
