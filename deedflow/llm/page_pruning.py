"""Prune boilerplate subtrees from a page using site-level node importance.

Entropy detects content that repeats across a site. It cannot distinguish an article from comments
or rotating ads, which vary just as much, and it gives no signal for a single-page site. Content
node importance is therefore weighted by page-level signals: link density and markup roles.
"""

import math
from dataclasses import dataclass

from deedflow.llm.page_outline import Role
from deedflow.llm.tasks import Record

# A site may publish the same article several times, so repeated text can still be the main text.
_MIN_MAIN_TEXT_IMPORTANCE = 0.1
# How many times longer unmarked text must be to outrank text with this role as the main text.
_ROLE_BOOST = {Role.NAMED_MAIN: 4, Role.MAIN: 8, Role.ARTICLE: 12}


@dataclass(frozen=True)
class Pruning:
    """Prunes subtrees whose composite importance is below ``threshold``.

    A content node's composite importance is its weighted importance. For an element with s styles,
    it is a weighted average of its children's mean composite importance (with weight
    ``attenuation ** s``) and the element's own importance.
    """

    threshold: float = 0.35
    attenuation: float = 0.9

    def kept_nodes(
        self, nodes: list[Record], site_tree: dict[int, Record]
    ) -> list[bool]:
        """Return a mask of the outline nodes to keep. ``site_tree`` maps keys to site tree nodes."""
        weights, roles = _compute_markup_weights(nodes)
        importances = _compute_importances(nodes, site_tree)
        text_scores = [
            node["chars"] * weight * max(importance, _MIN_MAIN_TEXT_IMPORTANCE)
            for node, weight, importance in zip(nodes, weights, importances)
        ]
        main_idx = _find_main_text_node(nodes, text_scores, roles)
        main_path = _path_to_root(nodes, main_idx)
        if roles[main_idx] > Role.UNKNOWN or nodes[main_idx]["has_headline"]:
            # If explicitly marked main text repeats, that level of repetition is not boilerplate.
            importances = [
                min(1.0, importance + 1 - importances[main_idx])
                for importance in importances
            ]
        weighted_importances = [
            weight * importance for weight, importance in zip(weights, importances)
        ]
        headline_indices = [
            idx
            for idx, node in enumerate(nodes)
            if node["has_headline"] and weighted_importances[idx] >= self.threshold
        ]
        headline_path = (
            _path_to_root(nodes, max(headline_indices, key=roles.__getitem__))
            if headline_indices
            else []
        )

        composites = self._composites(
            nodes, site_tree, importances, weighted_importances
        )
        content_root = _find_content_root(nodes, roles, main_path, headline_path)
        always_kept = {*main_path[1:], *headline_path}
        is_kept = [True]
        in_content_root = [content_root == 0]
        for idx, node in enumerate(nodes[1:], 1):
            in_content_root.append(
                idx == content_root or in_content_root[node["parent"]]
            )
            is_important = in_content_root[idx] and composites[idx] >= self.threshold
            is_kept.append(
                idx in always_kept or (is_important and is_kept[node["parent"]])
            )
        return is_kept

    def _composites(
        self,
        nodes: list[Record],
        site_tree: dict[int, Record],
        importances: list[float],
        weighted_importances: list[float],
    ) -> list[float]:
        """Compute composite importances bottom-up, excluding children without text from the mean."""
        composites = [0.0] * len(nodes)
        child_scores = [[] for _ in nodes]
        for idx, node in reversed(list(enumerate(nodes))):
            if node["chars"]:
                composites[idx] = weighted_importances[idx]
            elif child_scores[idx]:
                site_node = site_tree.get(node["key"])
                child_weight = self.attenuation ** (
                    site_node["styles"] if site_node else 1
                )
                child_mean = sum(child_scores[idx]) / len(child_scores[idx])
                composites[idx] = (1 - child_weight) * importances[
                    idx
                ] + child_weight * child_mean
            else:
                continue
            child_scores[node["parent"]].append(composites[idx])
        return composites


def _compute_importances(
    nodes: list[Record], site_tree: dict[int, Record]
) -> list[float]:
    """Return each node's site-level importance, or 1 for a node that is unique to this page.

    Repetition is penalized less for nodes that appear on only a few of the site's pages, since
    those pages may be duplicates of one article.
    """
    importances = []
    for node in nodes:
        if site_node := site_tree.get(node["key"]):
            log_pages = math.log(site_node["pages"])
            log_total = math.log(site_tree[nodes[0]["key"]]["pages"])
            importances.append(
                1
                - (1 - site_node["importance"])
                * 2
                * log_pages
                / (log_pages + log_total)
            )
        else:
            importances.append(1.0)
    return importances


def _compute_markup_weights(nodes: list[Record]) -> tuple[list[float], list[Role]]:
    """Return each node's weight and its effective (own or inherited) role.

    The weight is the fraction of text outside links, or 0 inside an aside. An element that wraps
    the page's main content is not treated as an aside, regardless of its name.
    """
    subtree_chars = [node["chars"] for node in nodes]
    has_headline = [node["has_headline"] for node in nodes]
    wraps_main = [False] * len(nodes)
    for idx in range(len(nodes) - 1, 0, -1):
        parent, role = nodes[idx]["parent"], nodes[idx]["role"]
        subtree_chars[parent] += subtree_chars[idx]
        has_headline[parent] |= has_headline[idx]
        is_main = role == Role.MAIN or (role == Role.ARTICLE and has_headline[idx])
        wraps_main[parent] |= wraps_main[idx] or is_main

    roles = [Role.UNKNOWN]
    for idx, node in enumerate(nodes[1:], 1):
        role, parent_role = node["role"], roles[node["parent"]]
        if wraps_main[idx] or (
            has_headline[idx] and 2 * subtree_chars[idx] > subtree_chars[0]
        ):
            role = max(role, Role.UNKNOWN)
        roles.append(
            Role.ASIDE if Role.ASIDE in (role, parent_role) else max(role, parent_role)
        )
    weights = [
        0.0 if role == Role.ASIDE else 1 - node["link_chars"] / max(node["chars"], 1)
        for node, role in zip(nodes, roles)
    ]
    return weights, roles


def _find_main_text_node(
    nodes: list[Record], text_scores: list[float], roles: list[Role]
) -> int:
    """Return the index of the highest-scoring content node, after role and headline boosts."""

    def boosted_score(idx: int) -> float:
        return (
            text_scores[idx]
            * _ROLE_BOOST.get(roles[idx], 1)
            * (1 + nodes[idx]["has_headline"])
        )

    return max(range(len(nodes)), key=boosted_score)


def _find_content_root(
    nodes: list[Record],
    roles: list[Role],
    main_path: list[int],
    headline_path: list[int],
) -> int:
    """Return the index of the element that encloses all main text: the outermost ancestor with the
    main text's role, falling back to its lowest common ancestor with the headline, then the root.
    """
    role = roles[main_path[0]]
    if role > Role.UNKNOWN:
        return min(idx for idx in main_path if nodes[idx]["role"] == role)
    return max(set(main_path[1:]).intersection(headline_path), default=0)


def _path_to_root(nodes: list[Record], idx: int) -> list[int]:
    """Return the indices of a node and its ancestors, ending at the root."""
    path = []
    while idx >= 0:
        path.append(idx)
        idx = nodes[idx]["parent"]
    return path
