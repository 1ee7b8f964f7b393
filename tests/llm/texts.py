"""Synthetic test text and edge-case rows that every operator must handle."""

import random
import re

_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu".split()
_FUNCTION_WORDS = "the of and to in a is it".split()


def make_prose(seed: int, n_words: int) -> str:
    """Generate `n_words` words of synthetic text in ten-word sentences."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_FUNCTION_WORDS) if rng.random() < 0.35 else synthetic_word
        return {0: word.capitalize(), 9: f"{word}."}.get(position % 10, word)

    return " ".join(map(generate_word, range(n_words)))


def replace_words(text: str, *positions: int) -> str:
    """Return `text` with the words at `positions` replaced by placeholders."""
    return " ".join(
        f"edit{n}" if n in positions else word for n, word in enumerate(text.split())
    )


def lower_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


LONG_TEXT = make_prose(0, 60_000)

EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, LONG_TEXT),
    (905, make_prose(905, 40)),
    (905, make_prose(905, 40)),
    (None, make_prose(906, 40)),
    (907, "Ñandú 漢字 🙂 " + "x" * 20_000),
]
