"""Lenient HTML parser that converts a page into text blocks and hashed subtrees."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from itertools import accumulate, takewhile
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Matches comments, declarations, elements whose content is not page text, and tags.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*+>?
    |(script|style|title|textarea|noscript|template|iframe)(?=[\s>])[^>]*+(?<!/)>
        .*?(?:</\1\b[^>]*+>|\Z)
    |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Tag names grouped by HTML element category.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form head header hgroup hr html legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form label menu nav select svg".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe topbar widget""".split()
)
# Class names with these prefixes describe an element's topic or state rather than its function.
_QUALIFIERS = set("category has is no tag with".split())


class TextBlock(NamedTuple):
    """Contiguous text between two block-level tags."""

    text: str
    is_link: bool


class Subtree(NamedTuple):
    """An element spanning blocks ``first:end``. Identical tags and text produce the same digest."""

    digest: int
    tag: str
    first: int
    end: int
    is_furniture: bool


class _OpenElement(NamedTuple):
    name: str
    tag: str
    first: int
    is_furniture: bool
    parts: list


class PageOutline:
    """A parsed page, with ``blocks`` in document order and ``subtrees`` in post-order."""

    def __init__(self, html: str) -> None:
        self.blocks: list[TextBlock] = []
        self.subtrees: list[Subtree] = []
        self._stack = [_OpenElement("", "", 0, False, [])]
        self._open: Counter[str] = Counter()
        self._text: list[str] = []
        self._plain = self._muted = 0

        tokens = _MARKUP_PATTERN.split(
            html.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
        )
        self._add_text(tokens[0])
        for closing, name, attributes, text in zip(
            *(tokens[offset::5] for offset in (2, 3, 4, 5))
        ):
            if closing:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def content(
        self, template: Container[int] = (), template_in_article: Container[int] = ()
    ) -> list[str]:
        """Return the main text blocks, excluding subtrees whose digests are in ``template``.

        ``template_in_article`` is used instead if the page marks up its article or main content.
        """
        keep_mask = self._outside_furniture()
        article_mask = self._marked_region(keep_mask)
        if has_article := any(article_mask):
            keep_mask = article_mask
        else:
            keep_mask = bytearray(
                keep and not block.is_link
                for keep, block in zip(keep_mask, self.blocks)
            )
        for tree in self.subtrees:
            if tree.digest in (template_in_article if has_article else template):
                keep_mask[tree.first : tree.end] = bytes(tree.end - tree.first)
        block_range = (
            range(len(keep_mask)) if has_article else self._around_headline(keep_mask)
        )
        return [self.blocks[index].text for index in block_range if keep_mask[index]]

    def _outside_furniture(self) -> bytearray:
        """Return a mask of the blocks outside boilerplate elements.

        An element that contains a landmark (main, h1 or article) and most of the text is treated
        as a page wrapper and retained, even if it is flagged as boilerplate.
        """
        keep_mask = bytearray(b"\1" * len(self.blocks))
        landmark_mask = bytearray(len(self.blocks))
        offsets = [0, *accumulate(len(block.text) for block in self.blocks)]
        for tree in (
            self._tagged("main")
            or self._tagged("h1")[-1:]
            or self._tagged("article")[:1]
        ):
            landmark_mask[tree.first] = 1
        for tree in self.subtrees:
            if tree.is_furniture and not (
                landmark_mask.find(1, tree.first, tree.end) >= 0
                and 2 * (offsets[tree.end] - offsets[tree.first]) > offsets[-1]
            ):
                keep_mask[tree.first : tree.end] = bytes(tree.end - tree.first)
        return keep_mask

    def _marked_region(self, keep_mask: bytearray) -> bytearray:
        """Restrict ``keep_mask`` to article elements, falling back to the main element.

        If any article has a headline, those without one are excluded as teasers or comments.
        """
        headline_mask = self._headlines(keep_mask)
        region_mask = bytearray(len(keep_mask))
        articles = self._tagged("article")
        with_headline = {
            tree
            for tree in articles
            if headline_mask.find(1, tree.first, tree.end) >= 0
        }
        for tree in reversed(articles):
            is_content = tree in with_headline or not with_headline
            span = slice(tree.first, tree.end)
            region_mask[span] = (
                keep_mask[span] if is_content else bytes(tree.end - tree.first)
            )
        for tree in () if any(region_mask) else self._tagged("main"):
            region_mask[tree.first : tree.end] = keep_mask[tree.first : tree.end]
        return region_mask

    def _around_headline(self, keep_mask: bytearray) -> range:
        """Return the block range of the smallest container with all headlines and most body text.

        Falls back to all blocks if there is no headline or no such container.
        """
        headline_mask = self._headlines(keep_mask)
        body_mask = (
            keep and not is_headline
            for keep, is_headline in zip(keep_mask, headline_mask)
        )
        lengths = (
            len(block.text) * is_body for block, is_body in zip(self.blocks, body_mask)
        )
        offsets = [0, *accumulate(lengths)]
        for tree in self._tagged("div", "td"):
            has_most_text = 2 * (offsets[tree.end] - offsets[tree.first]) > offsets[-1]
            if has_most_text and 0 < headline_mask.count(
                1, tree.first, tree.end
            ) == headline_mask.count(1):
                return range(tree.first, tree.end)
        return range(len(keep_mask))

    def _tagged(self, *tags: str) -> list[Subtree]:
        return [tree for tree in self.subtrees if tree.tag in tags]

    def _headlines(self, keep_mask: bytearray) -> bytearray:
        headline_mask = bytearray(len(keep_mask))
        for tree in self._tagged("h1"):
            headline_mask[tree.first] = keep_mask[tree.first]
        return headline_mask

    def _add_text(self, text: str) -> None:
        if not self._muted:
            self._text.append(unescape(text))
            if not self._open["a"] and not self._plain:
                self._plain = any(map(str.isalnum, self._text[-1]))

    def _end_block(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                self.blocks.append(
                    TextBlock(text, not self._plain and any(map(str.isalnum, text)))
                )
                self._stack[-1].parts.append(text)
            self._text, self._plain = [], False

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_tag("p")
            while self._stack[-1].tag in _IMPLIED_END_TAGS.get(name, ()):
                self._pop()
        elif name == "br":
            self._add_text(" ")
        elif name == "a":
            self._end_tag("a")
        if name in _VOID_TAGS or (
            name not in _BLOCK_TAGS and name != "a" and attributes.endswith("/")
        ):
            return
        role, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if name in ("html", "body", "main") or self._open["pre"] or self._open["code"]:
            is_boilerplate = False
        in_article = self._open["article"] or self._open["main"]
        is_boilerplate |= name in _BOILERPLATE_TAGS or (
            name == "header" and not in_article
        )
        if name in _BLOCK_TAGS:
            tag = role if role in ("article", "main") else name
            self._stack.append(
                _OpenElement(name, tag, len(self.blocks), is_boilerplate, [tag])
            )
        else:
            parent = self._stack[-1]
            self._stack.append(
                _OpenElement(
                    name, parent.tag, parent.first, is_boilerplate, parent.parts
                )
            )
            self._muted += is_boilerplate
        self._open[name] += 1

    def _end_tag(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_block()
        if not self._open[name]:
            return
        if name not in _BLOCK_TAGS:
            # An inline end tag must not close a block element that was opened inside it.
            inline_elements = takewhile(
                lambda element: element.name not in _BLOCK_TAGS, reversed(self._stack)
            )
            if not any(element.name == name for element in inline_elements):
                return
        while self._pop() != name:
            pass

    def _pop(self) -> str:
        name, tag, first, is_boilerplate, parts = self._stack[-1]
        if name in _BLOCK_TAGS:
            self._end_block()
        self._stack.pop()
        self._open[name] -= 1
        if name not in _BLOCK_TAGS:
            self._muted -= is_boilerplate
        elif len(self.blocks) > first:
            digest = xxh3_64_intdigest("\n".join(parts).encode()) - 2**63
            self.subtrees.append(
                Subtree(digest, tag, first, len(self.blocks), is_boilerplate)
            )
            self._stack[-1].parts.append(f"\t{digest}")
        return name


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's role and whether its attributes mark it as boilerplate or hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = values.get("role", "").lower()
    if (
        "hidden" in values
        or "display:none" in values.get("style", "").replace(" ", "").lower()
    ):
        return role, True
    for name in f"{values.get('class', '')} {values.get('id', '')}".split():
        words = [word.lower() for word in _NAME_PARTS_PATTERN.findall(name)]
        if not _BOILERPLATE_KEYWORDS.isdisjoint(words) and words[0] not in _QUALIFIERS:
            return role, True
    return role, role in _BOILERPLATE_ROLES
