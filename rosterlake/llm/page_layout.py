"""Page layout analysis that separates the article from the surrounding boilerplate."""

import re
from collections import Counter
from collections.abc import Callable, Iterable

from rosterlake.llm.html_blocks import HEADINGS, Block, Element

# Tags, ARIA roles and words in class names or ids that indicate boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement advertising adverts alert announcement aside banner breadcrumb "
    "breadcrumbs comment comments consent cookie cookies copyright disclaimer discussion feedback "
    "foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination paywall popup promo recommended related replies reply respond responses "
    "share sharing side sidebar signup social sponsor sponsored subscribe teaser toolbar topbar "
    "trending widget".split()
)
# Class or id words marking elements whose header belongs to the article rather than the site.
_ARTICLE_WORDS = set("article entry post story".split())
# Headings that start a boilerplate section, in English, German, French and Spanish.
_BOILERPLATE_HEADING = re.compile(
    r"[\d\W]*(?:(?:readers?'? )?comments?|replies|responses|leave a (?:comment|reply)"
    r"|related(?: articles| posts| stories)?|kommentare|commentaires|comentarios)[\d\W]*",
    re.IGNORECASE,
)
# Class name prefixes that denote a state or topic, as in `has-sidebar` or `tag-ads`.
_QUALIFIERS = set("category has is no tag with without".split())
# Tags that hold part of an article rather than a whole one.
_CONTENT_BLOCK_TAGS = HEADINGS | set(
    "blockquote dd dl dt figure li ol p pre table tbody tr ul".split()
)
_PAGE_TAGS = ("", "html", "body")
# Score multiplier for text below the headline, and the longest byline allowed in between.
_BOOST, _LONGEST_BYLINE = 8, 60
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Layout:
    """Classification of a page's elements as boilerplate or article content.

    With `blind`, semantic hints from tags, roles, class names and ids are ignored.
    """

    def __init__(
        self, blocks: list[Block], elements: list[Element], blind: bool = False
    ):
        self._elements = elements
        self._prose = self._summed(blocks)
        self._headed = self._summed(
            block for block in blocks if block.element.box.tag == "h1"
        )
        self.furniture = set() if blind else self._furniture(blocks)
        content = [block for block in blocks if block.element not in self.furniture]
        article = (
            None
            if blind
            else self._declared(content, lambda element: element.tag == "article")
        )
        self.is_declared = article is not None
        if not blind and not article and (main := self._declared(content, _is_main)):
            main_subtree = self._below({main})
            content = [block for block in content if block.element in main_subtree]
        self.article = (
            self._below({article}) if article else self._guessed_article(content)
        )

    def _summed(self, blocks: Iterable[Block]) -> Counter[Element]:
        """Sum the blocks' non-link text length over each element's subtree."""
        lengths = Counter()
        for block in blocks:
            lengths[block.element] += _prose_length(block)
        for element in reversed(self._elements):
            if element in lengths:
                lengths[element.parent] += lengths[element]
        return lengths

    def _below(self, roots: set[Element]) -> set[Element]:
        for element in self._elements:
            if element.parent in roots:
                roots.add(element)
        return roots

    def _furniture(self, blocks: list[Block]) -> set[Element]:
        """Find boilerplate. Headers count only outside the content, and articles only if nested."""
        boilerplate = self._announced(blocks)
        in_article = set()
        in_content = set()
        for element in self._elements:
            tag = element.tag
            parent = element.parent
            words = _name_words(element)
            if tag == "article" or parent in in_article:
                in_article.add(element)
            has_article_word = tag != "body" and not words.isdisjoint(_ARTICLE_WORDS)
            if (
                tag == "article"
                or _is_main(element)
                or has_article_word
                or parent in in_content
            ):
                in_content.add(element)
            is_likely_boilerplate = (
                tag == "form"
                or not words.isdisjoint(_BOILERPLATE_WORDS)
                or (tag == "article" and parent in in_article)
                or (
                    (tag == "header" or "header" in words) and element not in in_content
                )
            )
            if (
                parent in boilerplate
                or tag in _BOILERPLATE_TAGS
                or element.attributes.get("role") in _BOILERPLATE_ROLES
                or (is_likely_boilerplate and not self._wraps_page(element))
            ):
                boilerplate.add(element)
        return boilerplate

    def _announced(self, blocks: list[Block]) -> set[Element]:
        """Find headings like "3 comments" and later siblings up to an equal or higher heading."""
        headings = (
            block for block in blocks if block.element.box.tag in HEADINGS - {"h1"}
        )
        boilerplate = {
            block.element.box
            for block in headings
            if _BOILERPLATE_HEADING.fullmatch(block.text)
        }
        open_sections = {}
        for element in self._elements if boilerplate else ():
            if element in boilerplate:
                open_sections[element.parent] = element.tag
            elif element.tag in HEADINGS and element.tag <= open_sections.get(
                element.parent, ""
            ):
                del open_sections[element.parent]
            elif element.parent in open_sections:
                boilerplate.add(element)
        return boilerplate

    def _wraps_page(self, element: Element) -> bool:
        """Check for a page-level tag or an element with the headline and most of the text."""
        has_most_text = 2 * self._prose[element] > self._prose[self._elements[0]]
        return (
            element.tag in (*_PAGE_TAGS, "main")
            or element in self._headed
            and has_most_text
        )

    def _declared(
        self, content: list[Block], predicate: Callable[[Element], bool]
    ) -> Element | None:
        """Return the top-scoring match if it has the headline or at least 20% of the content."""
        lengths = self._summed(content)
        candidates = [element for element in lengths if element and predicate(element)]
        best = max(
            candidates,
            key=lambda element: lengths[element] * self._boost(element),
            default=None,
        )
        is_eligible = (
            best in self._headed or 5 * lengths[best] >= lengths[self._elements[0]]
        )
        return best if is_eligible else None

    def _guessed_article(self, content: list[Block]) -> set[Element]:
        """Infer the article from the top-scoring container, similar siblings and its headline."""
        lengths, headlines, headline = Counter(), {}, None
        for block in content:
            container = find_container(block)
            lengths[container] += _prose_length(block)
            if block.element.box.tag == "h1":
                headline = block.element.box
            elif headline and block.link_share < 0.5:
                headlines[container] = headline
                headline = None if len(block.text) > _LONGEST_BYLINE else headline
        scores = {
            node: size * (_BOOST if node in headlines else 1)
            for node, size in lengths.items()
        }
        if (best := max(scores, key=scores.get, default=None)) is None:
            return set()
        if best.tag in _PAGE_TAGS:
            return {block.element for block in content if find_container(block) is best}
        signature = (
            best.parent,
            best.tag,
            best.attributes or ({} if best.tag == "section" else None),
        )
        siblings = {
            node
            for node in lengths
            if (node.parent, node.tag, node.attributes) == signature
        }
        return self._below({best, headlines.get(best, best), *siblings})

    def _boost(self, element: Element) -> int:
        return _BOOST if element in self._headed else 1


def _prose_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_main(element: Element) -> bool:
    return element.tag == "main" or element.attributes.get("role") == "main"


def find_container(block: Block) -> Element:
    """Return the element that contains the block as a paragraph, regardless of its markup."""
    container = block.element.box
    if (
        container.tag == "div"
        and not container.attributes
        and container.parent.box.tag == "div"
    ):
        container = container.parent.box
    for _ in range(4):
        if container.tag in _CONTENT_BLOCK_TAGS:
            container = container.parent.box
    return container


def _name_words(element: Element) -> set[str]:
    words = set()
    if attributes := element.attributes:
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            parts = [part.lower() for part in _NAME_WORD.findall(name)]
            if _QUALIFIERS.isdisjoint(parts[:1]):
                words.update(parts)
    return words
