"""Prune boilerplate subtrees from a page's DOM.

The site's style tree identifies template subtrees. Entropy gives no signal for a single-page site, and it
misclassifies comments and rotating ads as content because they vary just as much. A subtree is therefore also pruned
if its own markup identifies it as boilerplate, or if it has a high link density.
"""

from collections import Counter
from collections.abc import Container, Iterator

from airshed.llm.dom import Element, Page, Role

_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.6


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_protected_elements(page: Page) -> set[Element]:
    """Find the elements exempt from pruning: the path to the declared article, or else large headline wrappers."""
    boilerplate: set[Element] = set()
    for element in page.elements:
        if element.role == Role.FURNITURE or element.parent in boilerplate:
            boilerplate.add(element)
    candidates = [element for element in page.elements if element not in boilerplate]
    if content_roots := [
        element for element in candidates if element.role in (Role.MAIN, Role.ARTICLE)
    ]:
        return set(
            _iter_self_and_ancestors(
                max(content_roots, key=lambda element: element.chars)
            )
        )
    half_chars = sum(element.own_chars for element in candidates) / 2
    headline = next((element for element in candidates if element.tag == "h1"), None)
    wrappers = {
        e
        for e in _iter_self_and_ancestors(headline)
        if e.role == Role.LIKELY_FURNITURE and e.chars > half_chars
    }
    return {page.elements[0], *wrappers}


def _find_menus(page: Page) -> set[Element]:
    """Find the smallest subtrees outside an article that have several links and a high link density."""
    menus: set[Element] = set()
    links = Counter()
    link_chars = Counter()
    chars = Counter()
    for element in reversed(page.elements[1:]):
        n_links = links[element] + (
            0 if element.region == Role.ARTICLE else element.links
        )
        n_link_chars = link_chars[element] + element.link_chars
        n_chars = chars[element] + element.own_chars
        if n_links >= _MENU_MIN_LINKS and n_link_chars >= _MENU_LINK_DENSITY * n_chars:
            menus.add(element)
        else:
            links[element.parent] += n_links
            link_chars[element.parent] += n_link_chars
            chars[element.parent] += n_chars
    return menus


def _find_body_text_elements(page: Page, noisy_nodes: Container[int]) -> set[Element]:
    """Find plain elements next to content paragraphs, so that headings repeated in every article are preserved."""
    containers = {
        e.parent for e in page.elements if e.label == "p" and e.node not in noisy_nodes
    } - {page.elements[0]}
    prose: set[Element] = set()
    for element in page.elements[1:]:
        parent = element.parent
        if element.is_plain_prose and (
            parent in containers or parent in prose or parent.tag == "article"
        ):
            prose.add(element)
    return prose


def extract_main_blocks(page: Page, noisy_nodes: Container[int]) -> list[str]:
    """Return the main content blocks in document order, given the `noisy_nodes` from the site's style tree."""
    protected = _find_protected_elements(page)
    menus = _find_menus(page)
    prose = _find_body_text_elements(page, noisy_nodes)
    pruned: set[Element] = set()
    for element in page.elements:
        is_template = element.node in noisy_nodes and element not in prose
        is_boilerplate = element.role >= Role.LIKELY_FURNITURE or element in menus
        if element.parent in pruned or (
            (is_template or is_boilerplate) and element not in protected
        ):
            pruned.add(element)

    remaining = [
        (element, text) for element, text in page.blocks if element not in pruned
    ]
    for region in (Role.ARTICLE, Role.MAIN):
        # Trust a declared region only if it contains most of the remaining text. Otherwise it may just be a teaser.
        if (
            sum(
                len(text) if element.region >= region else -len(text)
                for element, text in remaining
            )
            > 0
        ):
            return [
                text
                for element, text in remaining
                if element.region >= region or element.tag == "h1"
            ]
    return [text for _, text in remaining]
