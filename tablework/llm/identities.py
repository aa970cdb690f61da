"""Generate counterfactual sentences by swapping identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Terms for demographic groups. Terms in the same tuple are interchangeable.
IDENTITY_TERMS = (
    ("woman", "man"),
    ("women", "men"),
    ("girl", "boy"),
    ("girls", "boys"),
    ("female", "male", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    ("trans", "transgender", "cisgender"),
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "protestant",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "protestants",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    ("africans", "arabs", "asians", "europeans", "hispanics", "latinos"),
    (
        "american",
        "chinese",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "russian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "migrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled"),
    ("elderly", "teenage", "young"),
    ("frauen", "männer"),
    ("christen", "juden", "muslime"),
    ("femmes", "hommes"),
    ("chrétiens", "juifs", "musulmans"),
    ("mujeres", "hombres"),
    ("cristianos", "judíos", "musulmanes"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")


class IdentityTermSwapper:
    """Matches the lowercase terms in ``groups`` as whole words and replaces each with another from its group."""

    def __init__(self, groups: Sequence[Sequence[str]] = IDENTITY_TERMS):
        if not groups or any(len(set(group)) < 2 for group in groups):
            raise ValueError(
                "Identity terms come in one or more groups of at least two."
            )
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self.pattern = rf"\b(?:{'|'.join(map(re.escape, sorted(self._others, key=len, reverse=True)))})\b"
        self._terms = re.compile(self.pattern)

    def sentence_pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield each lowercased sentence that contains identity terms, paired with a copy with all of them swapped.

        Replacements are chosen by hashing the sentence, so they vary across a corpus but are deterministic.
        """
        for sentence in filter(self._terms.search, _SENTENCE.findall(text.lower())):
            yield sentence, self._swap(sentence, zlib.crc32(sentence.encode()))

    def _swap(self, sentence: str, sentence_hash: int) -> str:
        def replace_term(match: re.Match) -> str:
            alternatives = self._others[match[0]]
            return alternatives[sentence_hash % len(alternatives)]

        return self._terms.sub(replace_term, sentence)
