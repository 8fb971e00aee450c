"""Common web page parts, and the hints derived from words in an element's names."""

import re

BOILERPLATE = "[furniture]"

# Maps each page part to its HTML tag and commonly used class names.
PAGE_PARTS = {
    "frame": (
        "div",
        "page wrapper container site row layout wrap inner outer grid col",
    ),
    "main": ("main", "main content main-content primary site-content"),
    "article": (
        "article",
        "article post entry story content article-body post-content text prose",
    ),
    "section": (
        "section",
        "section body entry-content story-body article-text paragraph lead",
    ),
    "header": ("header", "header masthead site-header top topbar banner logo branding"),
    "menu": (
        "nav",
        "nav menu navbar navigation breadcrumb breadcrumbs pagination pager toc skip",
    ),
    "footer": (
        "footer",
        "footer site-footer bottom copyright legal contentinfo colophon foot",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget aside rail complementary popular trending",
    ),
    "related": ("aside", "related recommended more share social sharing tags links"),
    "teaser": ("article", "teaser card item preview excerpt"),
    "notice": (
        "dialog",
        "cookie consent notice alert gdpr popup modal overlay disclaimer cookies",
    ),
    "advert": (
        "div",
        "ad ads advert advertisement sponsor sponsored promo ad-slot adsbygoogle",
    ),
    "form": ("form", "newsletter subscribe signup search login form"),
    "comments": (
        "section",
        "comments discussion responses replies comment-list disqus feedback",
    ),
    "comment": ("article", "comment reply comment-body comment-content review"),
}
# Excluded from hints because these words can also name parts of an article.
_AMBIGUOUS_WORDS = ("header", "top", "bottom", "more", "review", "discussion", "form")
_HINT_BY_WORD = {
    word: (
        f"[{part}]" if part in ("frame", "main", "article", "section") else BOILERPLATE
    )
    for part, (_, class_names) in reversed(PAGE_PARTS.items())
    for word in class_names.split()
    if word not in _AMBIGUOUS_WORDS
}
# Boilerplate keywords that also match as substrings of names without separators.
_BOILERPLATE_PATTERN = re.compile(
    "advert|breadcrumb|comment(?!ar)|cookie|footer|menu|newsletter|sidebar|sponsor|nav$|^nav"
    "|^ads?(?:banner|box|slot|unit)"
)


def word_to_hint(word: str) -> str:
    """Return the hint for a word, or the word itself if there is none.

    Shared hints let what is learned from common names generalise to rare ones.
    """
    return _HINT_BY_WORD.get(word) or (
        BOILERPLATE if _BOILERPLATE_PATTERN.search(word) else word
    )
