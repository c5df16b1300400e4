"""Parse web pages into trees of block elements and align pairs of such trees.

Inline markup is flattened, and controls and hidden elements are dropped. All other blocks stay in the tree, with
boilerplate hints from their tag, class, id and role recorded in ``mark``. All algorithms are iterative, so nesting
depth is unlimited.
"""

import re
from collections import Counter
from collections.abc import Generator
from html import unescape
from typing import NamedTuple
from zlib import crc32

TEXT = "#text"
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# An element is DECLARED boilerplate if its tag or a whole name, such as ``cookie-bar``, identifies it as such. It is
# only SUSPECT if a boilerplate keyword is part of some other name, such as ``related-work``.
UNMARKED, SUSPECT, DECLARED, _UNSEEN = range(4)

# Elements that start a new block of text, and void elements, which have no content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Elements that render no body text.
_CONTROL_TAGS = frozenset("button object select svg template".split())
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu "
    "menubar modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Keywords that only describe position or layout.
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container form global inner item left links list main outer page "
    "panel posts primary right secondary section site slot stories top unit wrap wrapper".split()
)
# Classes such as "has-sidebar" describe an element's context or topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python limits the length of integer strings it will parse; eight digits are enough to detect an invalid code point.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_WORD_CHARACTER = re.compile(r"\w")


class Node(NamedTuple):
    """A text block or an element. ``size`` counts its non-link characters; ``digest`` hashes all of its text."""

    label: str
    digest: int
    size: int
    children: tuple["Node", ...] = ()
    text: str = ""
    mark: int = UNMARKED

    @property
    def tag(self) -> str:
        """The label without its class suffix."""
        return self.label.partition(".")[0]

    def walk(self) -> list["Node"]:
        """Return this node and all its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack += reversed(nodes[-1].children)
        return nodes


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, tolerating malformed markup. Elements without text are dropped."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes.lower())
    builder.add_text(html[position:])
    return builder.finish()


def match_trees(template: Node, page: Node) -> list[tuple[Node, Node]]:
    """Return the node pairs of an optimal top-down, order-preserving matching (Yang's simple tree matching, 1991).

    Only nodes with the same label match. Pairs with identical text get double weight, so static text is aligned.
    """
    page_digests = {node.digest for node in page.walk()}
    upper_bounds = {}
    for node in reversed(template.walk()):
        upper_bounds[id(node)] = (
            1
            + (node.digest in page_digests)
            + sum([upper_bounds[id(child)] for child in node.children])
        )
    stack = [_match_subtrees(template, page, upper_bounds)]
    result = None
    while stack:
        try:
            stack.append(_match_subtrees(*stack[-1].send(result), upper_bounds))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result[1]


_Matching = tuple[int, list[tuple[Node, Node]]]


def _match_subtrees(
    template_node: Node, page_node: Node, upper_bounds: dict[int, int]
) -> Generator[tuple[Node, Node], _Matching, _Matching]:
    """Return the weight and node pairs of an optimal matching of two subtrees.

    Instead of recursing, yields pairs of children and receives their optimal matchings via ``send``. A subtree is
    skipped unless the upper bound on its weight could improve the current best.
    """
    weight = 1 + (template_node.digest == page_node.digest)
    pairs = [(template_node, page_node)]
    # Each DP cell holds the best weight for two prefixes of the child lists, and a linked list of the matchings used.
    prev_row = [(0, None)] * (len(page_node.children) + 1)
    for template_child in template_node.children:
        row = [prev_row[0]]
        upper_bound = upper_bounds[id(template_child)]
        for page_child, diagonal, best in zip(
            page_node.children, prev_row, prev_row[1:]
        ):
            if row[-1][0] > best[0]:
                best = row[-1]
            if (
                diagonal[0] + upper_bound > best[0]
                and template_child.label == page_child.label
            ):
                if template_child.children:
                    gain, child_pairs = yield template_child, page_child
                else:
                    gain = 1 + (template_child.digest == page_child.digest)
                    child_pairs = [(template_child, page_child)]
                if diagonal[0] + gain > best[0]:
                    best = (diagonal[0] + gain, (child_pairs, diagonal[1]))
            row.append(best)
        prev_row = row
    gain, backpointer = prev_row[-1]
    while backpointer:
        child_pairs, backpointer = backpointer
        pairs += child_pairs
    return weight + gain, pairs


class _OpenElement(NamedTuple):
    """An unclosed element. For inline elements, ``text_before`` saves the preceding text, which resumes on close."""

    tag: str
    label: str
    mark: int
    children: list[Node]
    text_before: list[str]


class _TreeBuilder:
    def __init__(self):
        self._open = [_OpenElement("", "body", UNMARKED, [], [])]
        self._depths = Counter()
        self._run, self._link_size = [], 0
        self._in_link = self._in_code = self._has_own_words = False

    def add_text(self, raw_text: str) -> None:
        text = (
            unescape(_LONG_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._run.append(text)
        if self._in_link:
            self._link_size += len(text)
        elif _WORD_CHARACTER.search(text):
            self._has_own_words = True

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag == "br":
                self._run.append(" ")
            elif tag == "hr":
                self._end_block()
            return
        self._in_link |= tag == "a" and "href" in attributes
        self._in_code |= tag in ("code", "pre")
        label, mark = _get_label_and_mark(tag, attributes, self._depths["article"] > 0)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
                self._close()
        elif attributes.endswith("/"):
            return
        elif (
            mark == _UNSEEN
            or self._depths[tag]
            or (mark == DECLARED and not self._in_code)
        ):
            # In code samples, classes such as "comment" indicate syntax highlighting, not boilerplate.
            mark = _UNSEEN
        else:
            return
        self._open.append(_OpenElement(tag, label, mark, [], self._run))
        self._depths[tag] += 1
        self._run = []

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        self._in_code &= tag not in ("code", "pre")
        if self._depths[tag]:
            while self._close() != tag:
                pass
        elif tag in _BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Node:
        while len(self._open) > 1:
            self._close()
        self._end_block()
        return _element_to_node(self._open[0])

    def _end_block(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                is_link_only = self._link_size and not self._has_own_words
                size = 0 if is_link_only else max(len(text) - self._link_size, 0)
                self._open[-1].children.append(
                    Node(TEXT, crc32(text.encode()), size, (), text)
                )
            self._run, self._link_size, self._has_own_words = [], 0, False

    def _close(self) -> str:
        self._end_block()
        element = self._open.pop()
        self._depths[element.tag] -= 1
        self._run = element.text_before
        if element.children and element.mark != _UNSEEN:
            self._open[-1].children.append(_element_to_node(element))
        return element.tag


def _element_to_node(element: _OpenElement) -> Node:
    digest = size = 0
    for child in element.children:
        digest = crc32(child.digest.to_bytes(4), digest)
        size = size + child.size
    return Node(element.label, digest, size, tuple(element.children), "", element.mark)


def _get_label_and_mark(tag: str, attributes: str, in_article: bool) -> tuple[str, int]:
    """Return an element's label (its tag and first class or id, with digits removed) and its mark."""
    if not attributes:
        return _classify_by_names(tag, "", in_article)
    attr_values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    if "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", ""):
        return tag, _UNSEEN
    return _classify_by_names(
        tag,
        " ".join(
            [
                attr_values[name]
                for name in ("class", "id", "role")
                if name in attr_values
            ]
        ),
        in_article,
    )


def _classify_by_names(tag: str, raw_names: str, in_article: bool) -> tuple[str, int]:
    # A header inside an article contains its headline, so it is not boilerplate.
    is_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
        in_article and tag == "header"
    )
    mark = (
        _UNSEEN
        if tag in _CONTROL_TAGS
        else DECLARED if is_boilerplate_tag else UNMARKED
    )
    if not raw_names:
        return tag, mark
    names = re.sub(r"\d+", "", _DESCRIPTIVE_CLASS.sub("", raw_names)).split()
    # Skip headings, whose ids repeat the heading text.
    for name in [] if tag in HEADINGS else names:
        words = set(re.findall("[a-z]+", name))
        if matched_keywords := (words & _BOILERPLATE_WORDS) - {
            "header" if in_article else ""
        }:
            mark = max(
                mark, DECLARED if words - matched_keywords <= _LAYOUT_WORDS else SUSPECT
            )
    return ".".join([tag, *names[:1]]), mark
