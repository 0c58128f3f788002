"""Heuristics for classifying HTML elements by tag and label (class, id and role)."""

import re
from collections.abc import Mapping

# Tags, and keywords in class names, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """alert banner breadcrumb breadcrumbs comment commentlist comments complementary consent
    contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pagination popup related replies reply share sidebar
    signup social subscribe toolbar topbar widget""".split()
)
# Boilerplate keywords that can also label an article's own header, which contains its title.
HEADER_WORDS = frozenset({"banner", "header", "masthead"})
# Keywords that indicate an article.
ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})

# Class names that describe an element's topic or features rather than its purpose.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|topic|with)[-_]\S*")
_DIGITS = re.compile(r"\d+")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")


def get_element_label(attributes: Mapping[str, str]) -> str:
    """Join an element's class, id and role into one string, with digits removed."""
    values = (
        attributes[name] for name in ("class", "id", "role") if name in attributes
    )
    return _DIGITS.sub("", " ".join(values))


def tokenize_label(label: str) -> set[str]:
    """Split a label into lowercase words, ignoring topic and feature class names."""
    return {word.lower() for word in _WORD.findall(_DESCRIPTIVE_NAME.sub("", label))}


def find_boilerplate_markers(tag: str, label: str) -> set[str]:
    """Return the tag and label keywords, if any, that mark an element as boilerplate."""
    return (tokenize_label(label) & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)


def is_inline_boilerplate(tag: str, label: str) -> bool:
    """Return whether an inline element is an advert or has a custom tag like ``cookie-banner``.

    Other labels are unreliable on inline elements, where 'comment' usually marks
    syntax-highlighted source code.
    """
    _, hyphen, suffix = tag.rpartition("-")
    return bool(
        (hyphen and suffix in BOILERPLATE_WORDS)
        or (label and tokenize_label(label) & ADVERT_WORDS)
    )
