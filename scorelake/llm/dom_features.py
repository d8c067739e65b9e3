"""Node features for the extraction model: markup, subtree statistics and position in the page."""

import re
from functools import cached_property

import numpy as np

from scorelake.llm.arrays import sizes_to_offsets
from scorelake.llm.dom import BOILERPLATE_HINTS, HINTS, ROLES, Node
from scorelake.llm.tree_model import Trees

_BOILERPLATE_ROLES = ("navigation", "footer", "aside")
# Phrases that identify a short block as a notice or call to action.
_BOILERPLATE_PHRASE_RE = re.compile(
    "©|copyright|rights reserved|cookie|privacy|subscribe|newsletter|sign up|log in|advertis"
    "|sponsor|read more|share this|comment|reply"
)
_SHORT_BLOCK_THRESHOLD = 250


class PageBatch:
    """The nodes of a batch of pages, concatenated in document order."""

    def __init__(self, pages: list[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.bounds = sizes_to_offsets([len(page) for page in pages])
        self.root = np.repeat(self.bounds[:-1], np.diff(self.bounds))
        self.parent = self.root + np.array([max(node.parent, 0) for node in self.nodes])
        self.depth = np.array([node.depth for node in self.nodes])
        self.trees = Trees(self.parent, self.depth)
        self.chars = np.array([len(node.text) for node in self.nodes])
        role_ids = np.array([ROLES.index(node.role) for node in self.nodes])
        hint_masks = np.array([node.hints for node in self.nodes])
        self.role = {role: role_ids == role_id for role_id, role in enumerate(ROLES)}
        self.hint = {hint: hint_masks >> bit & 1 == 1 for bit, hint in enumerate(HINTS)}

    @cached_property
    def in_furniture(self) -> np.ndarray:
        """Whether each node or an ancestor is marked up as boilerplate, such as a menu or advert.

        Boilerplate markup is ignored on elements that contain the headline or the main element.
        """
        boilerplate_masks = [
            *map(self.role.get, _BOILERPLATE_ROLES),
            *map(self.hint.get, BOILERPLATE_HINTS),
        ]
        has_main_content = (
            self.trees.sum_below(self.role["headline"] | self.role["main"]) > 0
        )
        return (
            self.trees.sum_above(np.any(boilerplate_masks, axis=0) & ~has_main_content)
            > 0
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        base_features = [
            np.ones(len(self.nodes)),
            self.depth == 0,
            self.chars > 0,
            self.in_furniture,
        ]
        # Distinguish article headers from site-wide headers.
        in_article = self.trees.sum_above(self.role["article"] | self.hint["story"]) > 0
        base_features.append((self.role["header"] | self.hint["head"]) & in_article)
        columns = [
            *base_features,
            *self.role.values(),
            *self.hint.values(),
            *self._text(),
            *self._place(),
        ]
        return np.array(columns, np.float32).T

    def _text(self) -> list[np.ndarray]:
        subtree_sum = self.trees.sum_below
        texts = [node.text for node in self.nodes]
        linked_chars = np.array([node.linked_chars for node in self.nodes])
        is_sentence = np.array([text.endswith((".", "!", "?", "。")) for text in texts])
        is_notice = [
            len(text) < _SHORT_BLOCK_THRESHOLD
            and _BOILERPLATE_PHRASE_RE.search(text.lower())
            for text in texts
        ]
        is_notice = np.array(is_notice, bool)
        n_chars = subtree_sum(self.chars) + 1
        n_blocks = subtree_sum(self.chars > 0)
        prose_chars = subtree_sum((self.chars - linked_chars) * ~self.in_furniture)
        page_ratio = prose_chars / (prose_chars[self.root] + 1)
        parent_ratio = prose_chars / (prose_chars[self.parent] + 1)
        # Article blocks are siblings, whereas comment and teaser blocks are nested.
        child_chars = np.bincount(
            self.parent, prose_chars * (self.chars > 0), len(prose_chars)
        )
        scaled_child_chars = child_chars / np.repeat(
            self._most(child_chars) + 1, np.diff(self.bounds)
        )
        return [
            n_blocks == 0,
            *(n_chars / (n_chars + scale) for scale in (30, 300)),
            n_blocks / (n_blocks + 3),
            subtree_sum((self.chars > 0) & (self.chars < 40)) / (n_blocks + 1),
            *(
                subtree_sum(counts) / n_chars
                for counts in (
                    linked_chars,
                    self.chars * is_sentence,
                    self.chars * is_notice,
                )
            ),
            subtree_sum(linked_chars) > 0.6 * n_chars,
            subtree_sum(np.array([node.controls for node in self.nodes]))
            / (n_blocks + 1)
            > 0.2,
            page_ratio,
            page_ratio > 0.9,
            parent_ratio,
            child_chars / (prose_chars + 1),
            scaled_child_chars,
            scaled_child_chars[self.parent],
        ]

    def _place(self) -> list[np.ndarray]:
        columns = []
        for is_landmark in (
            self.role["article"],
            self.role["main"],
            self.hint["story"],
        ):
            is_landmark = is_landmark & ~self.in_furniture
            n_enclosing = self.trees.sum_above(is_landmark)
            n_in_subtree = self.trees.sum_below(is_landmark)
            is_outside = (n_in_subtree[self.root] > 0) & (
                n_enclosing + n_in_subtree == 0
            )
            columns += [
                n_enclosing > 0,
                n_enclosing > 1,
                n_in_subtree > is_landmark,
                is_outside,
            ]

        n_in_subtree = self.trees.sum_below(self.role["headline"])
        n_preceding = np.cumsum(self.role["headline"]) - self.role["headline"]
        n_remaining = n_in_subtree[self.root] - (n_preceding - n_preceding[self.root])
        n_children = np.bincount(self.parent, self.depth > 0, len(n_in_subtree))
        return [
            *columns,
            n_in_subtree > 0,
            (n_in_subtree > 0) & (n_remaining == n_in_subtree),
            (n_in_subtree == 0) & (n_remaining > 0),
            (n_in_subtree == 0) & (n_in_subtree[self.parent] > 0),
            np.bincount(self.parent, self.role["headline"], len(n_in_subtree)) > 0,
            n_children == 1,
            n_children[self.parent] == 1,
        ]

    def _most(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.bounds[:-1])
