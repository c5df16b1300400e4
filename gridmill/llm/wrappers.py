"""Classify template nodes using statistics from aligned pages, and extract a page's main content.

Each template node is assigned a role. ``CONSTANT`` nodes have the same text on nearly all pages. ``FURNITURE`` is
boilerplate that varies: menus, adverts and comments. The ``SLOT`` is the main content node; everything outside it is
treated as template, marked or not. Marks are only hints. An element declared as boilerplate becomes a ``FRAME`` if it
wraps the article, and a suspect element is boilerplate only if it is small and recurs across the host's pages.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from gridmill.llm.dom import DECLARED, HEADINGS, SUSPECT, TEXT, Node, match_trees

PLAIN = "."
CONSTANT = "c"
FURNITURE = "f"
FRAME = "r"
SLOT = "s"

# Tags that can contain a whole article, tags that form part of one, and tags that caption the following content.
_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_ARTICLE_TAGS = frozenset([TEXT, "blockquote", "h1", "h2", "h3", "p", "pre"])
_CAPTION_TAGS = HEADINGS | {"caption", "dt", "th"}

# Minimum share of the surrounding variable text for a node to qualify as the slot or a frame.
_MAIN_SHARE = 0.6
_SHARE_WITH_HEADLINE = 0.4
# Suspect elements with the same label count as article content once their combined share reaches this threshold.
_FIXTURE_SHARE = 0.25


class NodeStats(NamedTuple):
    """A template node's total text size across pages, and whether the node and its exact text occur on nearly all."""

    size: int
    recurs: bool = False
    is_constant: bool = False


class _ContentWeight(NamedTuple):
    """The size of a node's ``varying`` text, and how much of it is ``marked`` as an article or is a ``headline``."""

    node: Node
    varying: int
    marked: int
    headline: int


def assign_roles(nodes: Sequence[Node], node_stats: Sequence[NodeStats]) -> str:
    """Return one role character for each of a tree's ``nodes``, which must be in document order."""
    stats = dict(zip(map(id, nodes), node_stats))
    tags = _collect_subtree_tags(nodes)
    roles = {id(node): CONSTANT for node in _find_boilerplate(nodes, stats)}
    declared = [
        node for node in nodes if node.mark == DECLARED and id(node) not in roles
    ]
    roles |= {
        id(node): FURNITURE
        for node in declared
        if not _may_contain_article(node, tags[id(node)])
    }

    weights = _compute_content_weights(nodes, stats, roles)
    total_weight = weights[id(nodes[0])].varying
    weight_by_label = Counter()
    suspects = [
        node for node in nodes if node.mark == SUSPECT and id(node) not in roles
    ]
    for node in suspects:
        weight_by_label[node.label] += weights[id(node)].varying
    for node in suspects:
        is_small = weight_by_label[node.label] < _FIXTURE_SHARE * total_weight
        if stats[id(node)].recurs and is_small and not tags[id(node)] & HEADINGS:
            roles[id(node)] = FURNITURE
    for node in declared:
        is_dominant = weights[id(node)].varying >= _MAIN_SHARE * total_weight
        roles.setdefault(
            id(node),
            FRAME if is_dominant or _has_article_markup(tags[id(node)]) else FURNITURE,
        )

    roles[
        id(_find_content_node(nodes[0], _compute_content_weights(nodes, stats, roles)))
    ] = SLOT
    return "".join(roles.get(id(node), PLAIN) for node in nodes)


def extract_page_text(
    page: Node, template: Sequence[Node] = (), roles: str = ""
) -> str:
    """Extract the page text in the template's slot. If no node matches the slot, use the page as its own template."""
    content, constant_ids = None, set()
    if template:
        role_by_id = dict(zip(map(id, template), roles))
        for node, page_node in match_trees(template[0], page):
            if role_by_id[id(node)] == SLOT:
                content = page_node
            elif role_by_id[id(node)] == CONSTANT and page_node.digest == node.digest:
                constant_ids.add(id(page_node))
    if content is None:
        template = page.walk()
        roles = assign_roles(
            template,
            [
                NodeStats(node.size, is_constant=id(node) in constant_ids)
                for node in template
            ],
        )
        content = template[roles.index(SLOT)]
    # Advert positions vary from page to page, so look up the roles of marked nodes by label.
    label_roles = {
        (node.label, role) for node, role in zip(template, roles) if node.mark
    }
    return "\n\n".join(_iter_text_blocks(content, constant_ids, label_roles))


def _collect_subtree_tags(nodes: Sequence[Node]) -> dict[int, set[str]]:
    tags = {}
    for node in reversed(nodes):
        tags[id(node)] = {node.tag}.union(*(tags[id(child)] for child in node.children))
    return tags


def _has_article_markup(tags: set[str]) -> bool:
    return "main" in tags or {"article", "h1"} <= tags


def _may_contain_article(node: Node, tags: set[str]) -> bool:
    hint_tags = (
        HEADINGS | {"p", "article"}
        if node.tag == "form"
        else {"h1"} if node.tag in _CONTAINER_TAGS else set()
    )
    return _has_article_markup(tags) or bool(tags & hint_tags)


def _find_boilerplate(
    nodes: Sequence[Node], stats: dict[int, NodeStats]
) -> Iterator[Node]:
    """Yield constant nodes, skipping articles with a constant headline, as those pages are revisions of one text."""
    constant_headline_ids, revision_ids = set(), set()
    for node in reversed(nodes):
        child_ids = set(map(id, node.children))
        if (
            node.tag == "h1" and stats[id(node)].is_constant
        ) or child_ids & constant_headline_ids:
            constant_headline_ids.add(id(node))
            if node.tag == "article" or child_ids & revision_ids:
                revision_ids.add(id(node))
    stack = [nodes[0]]
    while stack:
        node = stack.pop()
        if stats[id(node)].is_constant and id(node) not in revision_ids:
            yield node
        if node.tag != "article" or id(node) not in revision_ids:
            stack += node.children


def _compute_content_weights(
    nodes: Sequence[Node], stats: dict[int, NodeStats], roles: dict[int, str]
) -> dict[int, _ContentWeight]:
    """Compute each node's text weight, excluding boilerplate. Pages may have child nodes that the template lacks."""
    weights = {}
    for node in reversed(nodes):
        if roles.get(id(node)) in (CONSTANT, FURNITURE):
            weights[id(node)] = _ContentWeight(node, 0, 0, 0)
            continue
        children = [weights[id(child)] for child in node.children]
        varying = stats[id(node)].size - sum(
            stats[id(child.node)].size - child.varying for child in children
        )
        marked = (
            varying
            if node.tag in ("article", "main")
            else sum(child.marked for child in children)
        )
        headline = (
            varying if node.tag == "h1" else sum(child.headline for child in children)
        )
        weights[id(node)] = _ContentWeight(node, varying, marked, headline)
    return weights


def _find_content_node(root: Node, weights: dict[int, _ContentWeight]) -> Node:
    """Return the innermost node that contains the whole article."""
    slot = weights[id(root)]
    while slot.node.tag != "article":
        children = [
            weights[id(child)]
            for child in slot.node.children
            if weights[id(child)].varying
        ]
        inner = (
            _find_marked_child(children)
            if any(child.marked for child in children)
            else _find_dominant_child(slot, children)
        )
        if not inner:
            break
        slot = inner
    return slot.node


def _find_marked_child(children: list[_ContentWeight]) -> _ContentWeight | None:
    """Return the best child with article markup, or None if it has no headline and shares its label with another."""
    marked = [child for child in children if child.marked]
    best = max(marked, key=lambda child: (child.headline > 0, child.marked))
    return (
        best
        if best.headline
        or sum(child.node.label == best.node.label for child in marked) == 1
        else None
    )


def _find_dominant_child(
    parent: _ContentWeight, children: list[_ContentWeight]
) -> _ContentWeight | None:
    """Return the child with most of the variable text, unless a sibling is a headline, paragraph or similar section."""
    candidates = [
        child
        for child in children
        if child.node.tag in _CONTAINER_TAGS
        and child.varying - child.headline
        >= parent.varying * (_SHARE_WITH_HEADLINE if child.headline else _MAIN_SHARE)
    ]
    best = max(candidates, key=lambda child: child.headline, default=None)
    if not best:
        return None
    # Layouts often use anonymous containers, so these only count as similar when they are plain paragraphs.
    is_layout_container = (
        best.node.label in ("div", "td", "tr") and best.node.children[0].label != TEXT
    )
    for child in children:
        is_similar = child.node.label == best.node.label and not is_layout_container
        if child is not best and (
            child.headline or child.node.tag in _ARTICLE_TAGS or is_similar
        ):
            return None
    return best


def _iter_text_blocks(
    content: Node, constant_ids: set[int], label_roles: set[tuple[str, str]]
) -> Iterator[str]:
    """Yield the article text blocks under a node.

    Outside a marked article, link-only elements are treated as menus. A constant caption, such as the
    ``Ingredients`` heading of every recipe, is kept if the content after it is kept.
    """

    def should_keep(node: Node, in_article: bool, is_next_kept: bool) -> bool:
        if node.mark == DECLARED and (node.label, FRAME) not in label_roles:
            return False
        if node.mark == SUSPECT and (node.label, FURNITURE) in label_roles:
            return False
        if id(node) in constant_ids:
            return is_next_kept and _is_caption(node)
        return bool(in_article or node.size or node.tag in _ARTICLE_TAGS)

    stack = [(content, False)]
    while stack:
        node, in_article = stack.pop()
        if node.text or id(node) in constant_ids:
            yield from (
                descendant.text for descendant in node.walk() if descendant.text
            )
            continue
        in_article, is_kept = in_article or node.tag == "article", False
        for child in reversed(node.children):
            if is_kept := should_keep(child, in_article, is_kept):
                stack.append((child, in_article))


def _is_caption(node: Node) -> bool:
    """Return whether all of a node's text is inside headings or header cells."""
    stack = [node]
    while stack and not stack[-1].text:
        current = stack.pop()
        stack += () if current.tag in _CAPTION_TAGS else current.children
    return not stack
