"""Array representation of the DOM trees in a batch of pages, and the node features used by the CRF potentials."""

import re
from collections.abc import Iterable
from functools import cache

import numpy as np

from tablework.llm import arrays
from tablework.llm.extraction.dom import BLOCK_TAGS, ROOT_TAG, TEXT_TAG, parse

# Keywords in tags, class names, ids and role attributes that indicate each semantic role. Later roles take precedence.
ROLE_WORDS = {
    "none": "",
    "article": "article articlebody content entry main post prose story",
    "heading": "header masthead",
    "navigation": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination skip toc toolbar topbar",
    "margin": (
        "aside complementary popular rail recommended related share sharing side sidebar social tags trending widget"
    ),
    "footer": "colophon contentinfo copyright foot footer legal",
    "notice": "alert banner consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "advert": "ad ads adsbygoogle adv advert advertisement advertising adverts promo promotion sponsor sponsored",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond",
}

_ROLES = {
    word: index
    for index, words in enumerate(ROLE_WORDS.values())
    for word in words.split()
}
_ARTICLE_ROLE = _ROLES["article"]
_TAGS = {tag: index for index, tag in enumerate([ROOT_TAG, TEXT_TAG, *BLOCK_TAGS])}
# Names such as "has-sidebar" describe the surrounding layout rather than the element itself.
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|no|with|without)[-_][\w-]+")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_ENDS = tuple('.!?…。"”»)')
_LENGTH_BIN_EDGES = (1, 15, 40, 100, 250, 800)
_RATIO_BIN_EDGES = (0.02, 0.1, 0.3, 0.5, 0.75, 0.98)

# Number of possible values for each categorical feature in Forest.features.
_FEATURE_CARDINALITIES = (
    len(_TAGS),
    2 * len(_TAGS),
    4 * len(ROLE_WORDS),
    32,
    14,
    14,
    28,
    16,
    4,
)
FEATURE_COUNT = sum(_FEATURE_CARDINALITIES)


class Forest:
    """DOM nodes of all pages in document order. ``levels`` groups them by depth; a root's ``parent`` is -1."""

    def __init__(self, pages: Iterable[str]):
        trees = [parse(html) for html in pages]
        parents, self._tags, self._names, self.texts, self._link_chars = zip(
            *[node for tree in trees for node in tree]
        )
        sizes = list(map(len, trees))
        self.roots = arrays.counts_to_offsets(sizes)[:-1]
        self.page = arrays.row_indices(sizes)
        self.parent = np.array(parents) + self.roots[self.page]
        self.parent[self.roots] = -1
        self.levels = group_nodes_by_depth(self.parent)
        self.chars = np.array(list(map(len, self.texts)))

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[level], sums[level])
        return sums

    def of_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the value at the root of its page."""
        return values[self.roots[self.page]]

    def _within(self, mask: np.ndarray) -> np.ndarray:
        inherited = mask.copy()
        for level in self.levels[1:]:
            inherited[level] |= inherited[self.parent[level]]
        return inherited

    def features(self) -> np.ndarray:
        """Return each node's one-hot indices, one per categorical feature. All features are language-independent."""
        tag = np.array([_TAGS[name] for name in self._tags])
        role = np.array(list(map(cache(_infer_role), self._tags, self._names)))
        is_text = tag == _TAGS[TEXT_TAG]
        own_link_chars = np.minimum(self._link_chars, self.chars)
        chars = self.subtree_sums(self.chars)
        link_chars = self.subtree_sums(own_link_chars)

        def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
            return np.digitize(numerator / np.maximum(denominator, 1), _RATIO_BIN_EDGES)

        # Distinguish wrappers such as class="nav-open" from real boilerplate: a wrapper contains either the headline
        # and most of the non-link text, or the entire page including other elements with a role.
        prose_chars = chars - link_chars
        has_landmark = self.subtree_sums(np.isin(tag, [_TAGS["h1"], _TAGS["main"]])) > 0
        is_whole_page = (chars == self.of_page(chars)) & (
            self.subtree_sums(role > 0) > 1
        )
        is_wrapper = (
            has_landmark & (2 * prose_chars > self.of_page(prose_chars)) | is_whole_page
        )
        is_article_header = (
            (role == _ROLES["header"])
            & has_landmark
            & self._within(role == _ARTICLE_ROLE)
        )
        in_boilerplate = self._within(
            (role > _ARTICLE_ROLE) & ~is_wrapper & ~is_article_header
        )

        content_chars = self.subtree_sums(
            np.where(in_boilerplate, 0, self.chars - own_link_chars)
        )
        is_dominant = 2 * content_chars > self.of_page(content_chars)
        is_article = (
            (role == _ARTICLE_ROLE) & ~in_boilerplate & (has_landmark | is_dominant)
        )
        has_article = self.subtree_sums(is_article) > 0
        in_article = self._within(is_article)
        article_context = np.select(
            [in_article, has_article, self.of_page(has_article)], [3, 2, 1], 0
        )

        h1_counts = np.cumsum((tag == _TAGS["h1"]) & ~in_boilerplate)
        last_nodes = np.append(self.roots[1:], len(tag)) - 1
        before_headline = (h1_counts == self.of_page(h1_counts)) & (
            h1_counts < h1_counts[last_nodes][self.page]
        )
        ends_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in self.texts])
        has_copyright = np.array(["©" in text for text in self.texts])

        feature_cols = [
            tag,
            2 * np.where(self.parent < 0, 0, tag[self.parent]) + is_text,
            4 * role + 2 * (is_wrapper | is_article_header) + is_text,
            8 * article_context + 4 * in_boilerplate + 2 * has_landmark + is_text,
            2 * np.digitize(chars, _LENGTH_BIN_EDGES) + is_text,
            2 * bin_ratio(link_chars, chars) + is_text,
            4 * bin_ratio(content_chars, self.of_page(content_chars))
            + 2 * in_article
            + is_text,
            4 * article_context + 2 * (before_headline & ~has_landmark) + has_copyright,
            2 * in_article + ends_sentence,
        ]
        return (
            np.column_stack(feature_cols)
            + arrays.counts_to_offsets(_FEATURE_CARDINALITIES)[:-1]
        ).astype(np.int16)


def group_nodes_by_depth(parent: np.ndarray) -> list[np.ndarray]:
    """Return the node indices at each depth, computing depths by pointer doubling."""
    depth = np.append(parent >= 0, False).astype(np.int64)
    ancestor = np.append(parent, -1)
    while (ancestor >= 0).any():
        depth = depth + depth[ancestor]
        ancestor = ancestor[ancestor]
    return np.split(
        np.argsort(depth[:-1], kind="stable"), np.cumsum(np.bincount(depth[:-1]))[:-1]
    )


def _infer_role(tag: str, names: str) -> int:
    """Infer an element's role. ``article`` and ``main`` tags get the article role unless marked as a comment or ad."""
    role = max(
        _ROLES.get(word.lower(), 0)
        for word in (tag, *_NAME_WORDS.findall(_LAYOUT_MODIFIER.sub("", names)))
    )
    return (
        _ARTICLE_ROLE
        if tag in ("article", "main") and role not in (_ROLES["comment"], _ROLES["ad"])
        else role
    )
