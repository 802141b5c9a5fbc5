"""Tokenize HTML into tags and text. Accepts any string and runs in linear time."""

import re
from collections.abc import Iterable, Iterator
from html import unescape

# Block-level elements, which start a new text block.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?:
        (script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTE_LIST_PATTERN}(?<!/)>(.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
        | !--(?:-?>|.*?(?:-->|\Z))
        | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NUMERIC_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# (preceding text, raw-text element name, its non-rendered content, closing slash, tag name, attributes).
# Markup fields that do not apply are None. All of them are None for a comment and for the final token.
Token = tuple[str, str | None, str | None, str | None, str | None, str | None]


def iter_html_tokens(html: str) -> Iterator[Token]:
    """Return an iterator over the HTML tokens in document order."""
    parts = _MARKUP_PATTERN.split(html) + [None] * _MARKUP_PATTERN.groups
    return zip(*[iter(parts)] * (_MARKUP_PATTERN.groups + 1))


def decode(text: str) -> str:
    """Unescape the HTML character references in the text."""
    # Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
    return (
        unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): decode("".join(values))
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def block_text(pieces: Iterable[str]) -> str:
    """Unescape and join a block's text fragments, trimming and collapsing whitespace."""
    return " ".join("".join(map(decode, pieces)).split())
