"""Parse HTML into a tree of element and text nodes using the standard library's tokenizer."""

import re
from html.parser import HTMLParser

from termtide.llm.page_parts import BOILERPLATE, word_to_hint

TEXT_TAG = "#text"
LABEL_ATTRIBUTE = "data-content"

Attributes = list[tuple[str, str | None]]

# Element categories from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt"
    " ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_CHILD_TAGS = INLINE_TAGS | _HIDDEN_TAGS | {"br", "button", "input", "label"}
# Start tag -> (open tags it implicitly closes, tags that limit the scope of that rule).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
}
_IMPLIED_TAGS = frozenset(("html", "head", "body"))

_NAME_ATTRIBUTES = frozenset(("class", "id", "role", "itemprop", "aria-label"))
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _extract_name_hints(attributes: Attributes) -> list[str]:
    """Return a hint for each word in an element's naming attributes (class, id, role, etc.)."""
    names = " ".join(
        value for name, value in attributes if name in _NAME_ATTRIBUTES and value
    )
    return [word_to_hint(word.lower()) for word in _NAME_PART.findall(names)]


def _is_hidden(attributes: Attributes) -> bool:
    return any(
        name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value or "")
        for name, value in attributes
    )


class PageTree(HTMLParser):
    """A parsed page with nodes in document order. Node 0 is the root and text nodes are leaves.

    Inline markup is merged into its text node unless it is hidden, labelled or has a boilerplate
    hint. Elements that a browser does not render as text produce no nodes. Any string can be
    parsed, with no limit on nesting depth.
    """

    def __init__(self, html: str) -> None:
        super().__init__()
        self.parents = [0]
        self.depths = [0]
        self.tags = ["body"]
        self.hints = [()]
        self.labels: list[bool] = [False]
        self.chars, self.link_chars = [0], [0]
        # (node, text) pairs in document order. A block boundary is a space assigned to node 0.
        self.fragments: list[tuple[int, str]] = []
        self._stack: list[tuple[str, int]] = [("body", 0)]
        self._places: dict[str, list[int]] = {}
        # Count of open non-text elements, stack index of the hidden element, and current text node.
        self._unseen = self._hidden = self._run = 0
        self.feed(html)
        self.close()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as browsers do; older Pythons raise on some inputs."""
        return self.parse_bogus_comment(i, report)

    def _add(self, tag: str, hints: list[str], label: str | None = None) -> int:
        parent = self._stack[-1][1]
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.tags.append(tag)
        self.hints.append(hints)
        self.labels.append(self.labels[parent] if label is None else label == "1")
        self.chars.append(0)
        self.link_chars.append(0)
        return len(self.tags) - 1

    def _break(self) -> None:
        self._run = 0
        self.fragments.append((0, " "))

    def _innermost(self, tags: tuple[str, ...] | frozenset[str]) -> int:
        """Return the stack index of the innermost open element in ``tags``, or 0 if none."""
        return max(
            (indices[-1] for tag in tags if (indices := self._places.get(tag))),
            default=0,
        )

    def _close_from(self, index: int) -> None:
        while len(self._stack) > index:
            tag, node = self._stack.pop()
            if tag:
                self._places[tag].pop()
            if len(self._stack) == self._hidden:
                self._hidden = 0
            if tag in _HIDDEN_TAGS:
                self._unseen -= 1
            elif node != self._stack[-1][1]:
                self._run = 0
                if self.tags[node] not in INLINE_TAGS:
                    self._break()

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        if tag in _IMPLIED_TAGS:
            self.labels[0] |= (LABEL_ATTRIBUTE, "1") in attrs
            return
        if not self._unseen:
            if tag not in _PARAGRAPH_CHILD_TAGS and self._places.get("p"):
                self._close_from(self._places["p"][-1])
            if tag in _IMPLICIT_CLOSE_RULES:
                close_index, scope_index = map(
                    self._innermost, _IMPLICIT_CLOSE_RULES[tag]
                )
                if close_index > scope_index:
                    self.handle_endtag(self._stack[close_index][0])
            if tag not in INLINE_TAGS and tag not in _HIDDEN_TAGS:
                self._break()
        if tag in _VOID_TAGS:
            return
        node = self._stack[-1][1]
        hints = _extract_name_hints(attrs)
        label = dict(attrs).get(LABEL_ATTRIBUTE)
        if tag in _HIDDEN_TAGS:
            self._unseen += 1
        elif _is_hidden(attrs):
            self._hidden = self._hidden or len(self._stack)
        elif not self._unseen and (
            tag not in INLINE_TAGS or label or BOILERPLATE in hints
        ):
            node, self._run = self._add(tag, hints, label), 0
        self._places.setdefault(tag, []).append(len(self._stack))
        self._stack.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        top = len(self._stack) - 1
        if top and self._stack[top][0] == tag:
            self._close_from(top)
        elif not (
            index := self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,))
        ):
            if tag in ("p", "br") and not self._unseen:
                self._break()
        elif (
            tag in INLINE_TAGS
            and not self._hidden
            and self.tags[self._stack[top][1]] not in INLINE_TAGS
        ):
            # Close a misnested inline element without closing the blocks opened inside it.
            self._stack[self._places[tag].pop()] = "", self._stack[index][1]
        else:
            self._close_from(index)

    def handle_data(self, data: str) -> None:
        if self._unseen or self._hidden:
            return
        if n_chars := len(data.strip()):
            self._run = self._run or self._add(TEXT_TAG, [])
            self.chars[self._run] += n_chars
            if self._places.get("a"):
                self.link_chars[self._run] += n_chars
        self.fragments.append((self._run, data))

    def text(self, keep_mask: list[bool]) -> str:
        """Return the text of the selected nodes in document order, with whitespace collapsed."""
        parts = (
            text if keep_mask[node] or not node else "" for node, text in self.fragments
        )
        return " ".join("".join(parts).split())
