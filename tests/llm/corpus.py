"""Synthetic text generators for tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

_SYLLABLES = "ba che di fo gu ha ké li mo nu pa qui ro sü ta ve wo xi ya zo".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    """Generate synthetic words from random syllables. Short words repeat frequently."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply ``num_edits`` random word insertions, deletions or substitutions to ``text``."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        words[index : index + num_removed] = [f"new{rng.randrange(10**9)}"] * num_added
    return " ".join(words)
