"""Parse an HTML page into text blocks, each associated with the normalised path of its container."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
CONTAINER_TAGS = frozenset("article center div main ol section table td ul".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
NON_CONTENT_TAGS = frozenset("button object select svg template".split())
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
CODE_TAGS = frozenset("code pre".split())
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | BOILERPLATE_TAGS | OPTIONAL_END_TAGS
BLOCK_TAGS |= frozenset(
    "address blockquote br caption details dl fieldset figcaption figure hr p pre summary".split()
)

# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar""".split()
)
# Modifier classes such as "has-sidebar" and "tag-social" describe the page, not the element they are set on.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|no|is|tag|category|author)[-_]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# As in a browser, unclosed markup extends to the end of the page. No match fails late, so matching takes linear time.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*+=\s*+("[^"]*"?|'[^']*'?|\S*))?""")
_UNQUOTED_LAST_VALUE_PATTERN = re.compile(r"""=\s*+[^\s"'=]*+\Z""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Eight digits already exceed the Unicode range, and thousands would exceed Python's integer conversion limit.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Fraction of a child's score added to its parent, so the parent ranks first only if it has children of similar score.
INHERITED_SCORE_RATIO = 0.55
# Score multiplier for containers whose tag, class or id suggests article content.
CONTENT_HINT_WEIGHT = 2
_CONTENT_HINT_PATTERN = re.compile(r"(?<![a-z])(?:article|entry|post|story)(?![a-z])")
# A container inside the article is treated as a menu if links make up more than this fraction of its text.
MENU_LINK_DENSITY = 0.7
# A page with fewer non-boilerplate characters than this may have had its article misclassified as boilerplate.
SPARSE_PAGE_CHARS = 100


@dataclass(eq=False)
class Container:
    """All elements of a page that share the same normalised path."""

    step: str
    parent: "Container | None" = None
    children: dict[str, "Container"] = field(default_factory=dict)
    chars: int = 0
    link_chars: int = 0


class _Element(NamedTuple):
    tag: str
    container: Container
    block: str = ""
    link: bool = False
    # Tag of the outermost element that causes this element's text to be excluded.
    excluded_by: str = ""
    # Offset in the HTML at which the start tag ends.
    offset: int = 0


class PageOutline:
    """A page's containers and text blocks. Parsing tolerates unclosed and unmatched tags and uses no recursion."""

    def __init__(self, html: str):
        self._read(html, frozenset())
        missing_h1 = all(block_tag != "h1" for _, block_tag, _ in self.blocks)
        if (
            missing_h1
            and self._around_headline
            and sum(node.chars for node in self.containers) < SPARSE_PAGE_CHARS
        ):
            # A name such as "sidebar-left" or "comments-open" excluded the whole article as boilerplate, so reparse.
            self._read(html, self._around_headline)

    def best_path(self) -> str | None:
        """Return the path with the highest depth-discounted prose score, or None if the page has no prose."""
        scores = {
            container: max(container.chars - 2.0 * container.link_chars, 0)
            for container in self.containers
        }
        subtree_scores = dict(scores)
        for container in reversed(self.containers[1:]):
            scores[container.parent] += INHERITED_SCORE_RATIO * scores[container]
            subtree_scores[container.parent] += subtree_scores[container]
            if container.step.partition(".")[0] == "article":
                scores[container] = subtree_scores[container]
            if _CONTENT_HINT_PATTERN.search(container.step):
                scores[container] *= CONTENT_HINT_WEIGHT
        best = max(self.containers, key=scores.get)
        segments, container = [], best
        while container:
            segments.append(container.step)
            container = container.parent
        return " ".join(reversed(segments)) if scores[best] else None

    def find(self, path: str) -> Container | None:
        container = self.containers[0]
        for segment in path.split(" ")[1:]:
            container = container and container.children.get(segment)
        return container

    def text_of(self, article: Container) -> str:
        """Return the text of a container's subtree without its menus, prefixed by the main heading if directly before it."""
        subtree = {article}
        for container in self.containers:
            if container.parent in subtree:
                subtree.add(container)
        included = {
            node
            for node in subtree
            if node is article or node.link_chars <= MENU_LINK_DENSITY * node.chars
        }
        indices = [
            i
            for i, (container, _, _) in enumerate(self.blocks)
            if container in included
        ]
        if (
            indices
            and indices[0]
            and self.blocks[indices[0] - 1][1] == "h1"
            and self.blocks[indices[0]][1] not in HEADING_TAGS
        ):
            indices.insert(0, indices[0] - 1)
        return "\n".join(self.blocks[i][2] for i in indices)

    def _read(self, html: str, wrapper_offsets: frozenset[int]) -> None:
        """Parse the page. Elements at `wrapper_offsets` skip the boilerplate check on class, id and role."""
        self.containers = [Container("body")]
        self.blocks: list[tuple[Container, str, str]] = []
        self._open = [_Element("", self.containers[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._wrappers, self._around_headline = wrapper_offsets, frozenset()
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            is_self_closing = markup[0].endswith(
                "/>"
            ) and not _UNQUOTED_LAST_VALUE_PATTERN.search(markup["attributes"] or "")
            if markup["end"]:
                self._end_tag(tag)
            elif tag in RAW_TEXT_TAGS and not is_self_closing:
                raw_end = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = raw_end.start() if raw_end else len(html)
            elif tag:
                attr_pairs = _ATTRIBUTE_PATTERN.findall(markup["attributes"])
                self._start_tag(
                    tag,
                    {name.lower(): value.strip("\"'") for name, value in attr_pairs},
                    pos,
                )
                if is_self_closing:
                    self._end_tag(tag)
        self._add_text(html[pos:])
        self._end_block()

    def _start_tag(self, tag: str, attributes: dict[str, str], offset: int) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if tag != "br" and (
                self._open[-1].block == "p"
                or self._open[-1].block == tag in OPTIONAL_END_TAGS
            ):
                self._close(self._open[-1].block)
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        _, container, block_tag, in_link, excluded_by, _ = self._open[-1]
        if tag in NON_CONTENT_TAGS or (
            not excluded_by and self._is_furniture(tag, attributes, offset)
        ):
            excluded_by = tag
        if tag == "h1" and self._open_tags["article"] and not self._around_headline:
            self._around_headline = frozenset(element.offset for element in self._open)
        is_headline = (
            tag in HEADING_TAGS
            and excluded_by == "header"
            and self._open_tags["article"]
        )
        # Some sites wrap the whole page in a form or in an element with a boilerplate class name.
        is_content = (tag == "main" and excluded_by not in NON_CONTENT_TAGS) or (
            tag == "article" and excluded_by == "form"
        )
        if is_headline or is_content:
            excluded_by = ""
        if tag in CONTAINER_TAGS and not excluded_by:
            segment = _build_path_segment(tag, attributes)
            if segment not in container.children:
                container.children[segment] = Container(segment, container)
                self.containers.append(container.children[segment])
            container = container.children[segment]
        in_link = in_link or tag == "a" and "href" in attributes
        self._open.append(
            _Element(
                tag,
                container,
                tag if tag in BLOCK_TAGS else block_tag,
                in_link,
                excluded_by,
                offset,
            )
        )
        self._open_tags[tag] += 1

    def _is_furniture(self, tag: str, attributes: dict[str, str], offset: int) -> bool:
        if tag in BOILERPLATE_TAGS or not attributes:
            return tag in BOILERPLATE_TAGS
        if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style", "")
        ):
            return True
        # Ignore classes in code blocks (syntax highlighting) and ids in headings (they repeat the heading text).
        if offset in self._wrappers or any(
            self._open_tags[code_tag] for code_tag in CODE_TAGS
        ):
            return False
        hint_attrs = (
            ("class", "role")
            if tag in HEADING_TAGS or self._open[-1].block in HEADING_TAGS
            else ("class", "id", "role")
        )
        names = _MODIFIER_CLASS_PATTERN.sub(
            "", " ".join(attributes.get(attr, "") for attr in hint_attrs)
        )
        return not BOILERPLATE_NAMES.isdisjoint(
            word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", names)
        )

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            self._close(tag)

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.excluded_by:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
            self._pieces.append(text)
            self._holder = element
            element.container.link_chars += len(text.strip()) if element.link else 0

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._holder.container.chars += len(text)
            self.blocks.append((self._holder.container, self._holder.block, text))
        self._pieces.clear()


def _build_path_segment(tag: str, attributes: dict[str, str]) -> str:
    """Join the tag with its sorted classes, or its id, normalising numbers so that `post-17` equals `post-204`."""
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", attributes.get("class") or attributes.get("id", "")
    )
    return ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names.lower()).split()))])
