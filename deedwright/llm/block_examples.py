"""Generate training examples for the block classifier without manual labelling.

Labels are derived from pages with semantic article markup. Their text is then inserted into
synthetic layouts, with and without descriptive class names, so that the classifier generalizes to
pages with no semantic markup.
"""

import html
import random
from collections.abc import Sequence

from deedwright.llm.block_features import (
    CONTENT_NAMES,
    FURNITURE,
    BOILERPLATE_NAMES,
    HEADER,
    TAG_BITS,
    encode_block_paths,
)
from deedwright.llm.html_blocks import Page, parse_page

Example = tuple[Page, list[bool]]

# Prefixes every block of a synthetic article, and is removed once the labels are extracted.
_CONTENT_MARKER = "\ue000"
_SEMANTIC_TAGS = {
    "menu": "nav",
    "masthead": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
# Common phrases for each kind of boilerplate.
_BOILERPLATE_PHRASES = {
    "footer": [
        "© 2020 All rights reserved.",
        "Privacy policy | Terms of use | Contact",
    ],
    "sidebar": ["Related articles", "Most read", "You may also like"],
    "notice": ["We use cookies to improve your experience.", "Accept all cookies"],
    "advert": ["Advertisement", "Sponsored", "Buy now and save 50%"],
    "form": ["Subscribe to our newsletter", "Sign in", "Search"],
    "comments": ["Comments", "Reply", "Leave a comment", "says: 2 days ago"],
}


def label_by_markup(page: Page) -> list[bool] | None:
    """Label content blocks using ``<article>``, falling back to ``<main>``.

    Return None if neither contains a non-boilerplate block.
    """
    paths = encode_block_paths(page)
    for tag_bit in (TAG_BITS["article"], TAG_BITS["main"]):
        content_mask = [bool(path & tag_bit) and not path & FURNITURE for path in paths]
        if any(content_mask):
            byline_mask = [
                path & HEADER and not path & TAG_BITS["h1"] for path in paths
            ]
            return [
                content and not byline
                for content, byline in zip(content_mask, byline_mask)
            ]
    return None


class SyntheticPageGenerator:
    """Generate labelled pages by filling random layouts with words from sample texts."""

    def __init__(self, texts: Sequence[str], seed: int) -> None:
        fallback_texts = [
            phrase for phrases in _BOILERPLATE_PHRASES.values() for phrase in phrases
        ]
        self.texts = [
            text.replace(_CONTENT_MARKER, "?") for text in texts
        ] or fallback_texts
        self.random = random.Random(seed)
        self.style = "semantic"

    def example(self) -> Example:
        """Generate a labelled page using semantic tags, descriptive classes or opaque classes."""
        self.style = self.random.choice(
            ["semantic", "semantic", "named", "named", "opaque"]
        )
        main = self._some("menu advert", 0.2) + self._article()
        main += self._some("sharing sidebar comments form", 0.3)
        if self._chance(0.5):
            main = self._wrap(
                main, "main", self.random.choice(["main", "content", "wrapper"])
            )
        body = self._some("notice masthead menu advert sidebar form", 0.4) + main
        body += self._some("comments sidebar advert form notice", 0.3) + self._some(
            "footer", 0.8
        )
        for _ in range(self.random.choice([0, 0, 1, 2])):
            body = self._box(body)
        page = parse_page(f"<html><body>{body}</body></html>")
        labels = [block.text.startswith(_CONTENT_MARKER) for block in page.blocks]
        for block in page.blocks:
            block.text = block.text.replace(_CONTENT_MARKER, "")
        return page, labels

    def _article(self) -> str:
        if self._chance(0.04):
            return ""
        title = (
            f"<h1>{_CONTENT_MARKER}{self._words(12)}</h1>" if self._chance(0.85) else ""
        )
        if self.style != "opaque" and self._chance(0.2):
            title = self._wrap(
                f"{title}<p>{self._words(6)}</p>", "header", "entry-header"
            )
        paragraph_tag = self.random.choice(["p", "p", "p", "p", "p", "div"])
        count = self.random.choice([1, 1, 2, 3, 5, 8, 12, 20])
        parts = [self._article_part(paragraph_tag) for _ in range(count)]
        if self._chance(0.15):
            parts = [
                f"<section>{''.join(parts[i : i + 3])}</section>"
                for i in range(0, count, 3)
            ]
        text = self._box("".join(parts)) if self._chance(0.25) else "".join(parts)
        tag = self.random.choice(["article", "article", "article", "main"])
        return self._wrap(title + text, tag, self.random.choice(sorted(CONTENT_NAMES)))

    def _article_part(self, paragraph_tag: str) -> str:
        def render_content(tag: str, max_words: int, count: int = 1) -> str:
            return "".join(
                f"<{tag}>{_CONTENT_MARKER}{self._words(max_words)}</{tag}>"
                for _ in range(count)
            )

        list_tag = self.random.choice(["ul", "ol"])
        level = self.random.randint(2, 6)
        match self.random.randrange(24):
            case 0 | 1:
                return render_content(f"h{level}", 8) + render_content(
                    paragraph_tag, 120
                )
            case 2 | 3:
                return f"<{list_tag}>{render_content('li', 25, self.random.randint(2, 5))}</{list_tag}>"
            case 4:
                return f"<blockquote>{render_content('p', 60)}</blockquote>"
            case 5:
                return render_content(self.random.choice(["pre", "blockquote"]), 60)
            case 6:
                return f"<table><tr>{render_content('th', 3, 2)}</tr><tr>{render_content('td', 12, 2)}</tr></table>"
            case 7:
                return f"<dl>{render_content('dt', 3)}{render_content('dd', 20)}</dl>"
            case 8:
                return f"<figure>{render_content('figcaption', 12)}</figure>"
            case 9 | 10 | 11:
                return f"<p>{_CONTENT_MARKER}{self._words(40)} {self._link(8)} {self._words(20)}</p>"
            case 12 | 13 | 14 if self.style != "opaque":
                kind = self.random.choice(
                    sorted(BOILERPLATE_NAMES.keys() - {"masthead"})
                )
                return render_content(paragraph_tag, 120) + self._furniture(kind)
        return render_content(paragraph_tag, 200)

    def _some(self, kinds: str, probability: float) -> str:
        sampled_kinds = [kind for kind in kinds.split() if self._chance(probability)]
        if self._chance(0.3):
            self.random.shuffle(sampled_kinds)
        return "".join(map(self._furniture, sampled_kinds))

    def _furniture(self, kind: str) -> str:
        def render_line(max_words: int, tags: str = "p div span") -> str:
            use_phrase = kind in _BOILERPLATE_PHRASES and self._chance(0.3)
            text = (
                self.random.choice(_BOILERPLATE_PHRASES[kind])
                if use_phrase
                else self._words(max_words)
            )
            tag = self.random.choice(tags.split())
            return f"<{tag}>{text}</{tag}> "

        match kind:
            case "menu" | "sharing":
                inner = self._links(3)
            case "masthead":
                inner = render_line(4, "h1 div span") + self.random.choice(
                    ["", render_line(12), self._links(3)]
                )
            case "sidebar":
                teaser = self._wrap(render_line(60, "p"), "article", "post")
                inner = render_line(4, "h2 h3 h4") + self.random.choice(
                    [self._links(9), render_line(80), teaser]
                )
            case "form":
                inner = render_line(15, "p label") + render_line(2, "button")
            case "comments":
                inner = render_line(3, "h2 h3 h4") if self._chance(0.6) else ""
                for _ in range(self.random.randint(1, 4)):
                    author = render_line(3, "div span h4") if self._chance(0.7) else ""
                    inner += self._wrap(
                        author + render_line(120, "p"), "article", "comment"
                    )
            case _:
                inner = render_line(40) + (self._links(3) if self._chance(0.3) else "")
        class_names = BOILERPLATE_NAMES[kind].split() + ["header"] * 6 * (
            kind == "masthead"
        )
        return self._wrap(
            inner, _SEMANTIC_TAGS.get(kind), self.random.choice(class_names)
        )

    def _wrap(self, inner: str, tag: str | None, class_name: str) -> str:
        if self.style == "opaque":
            return self._box(inner)
        if tag and self.style == "semantic" and self._chance(0.8):
            return f"<{tag}>{inner}</{tag}>"
        return self._box(inner, class_name)

    def _box(self, inner: str, class_name: str = "") -> str:
        noise = ("".join(self.random.choices("bcfgkqvxz", k=3)) for _ in range(2))
        class_names = " ".join(
            [class_name, *(word for word in noise if self._chance(0.4))]
        )
        if self._chance(0.05):
            return f'<table><tr><td class="{class_names}">{inner}</td></tr></table>'
        tag = self.random.choice(["div", "div", "div", "div", "section"])
        return f'<{tag} class="{class_names}">{inner}</{tag}>'

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in range(self.random.randint(2, 6))]
        if self._chance(0.3):
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul><li>{'<li>'.join(links)}</ul>"

    def _link(self, max_words: int) -> str:
        return f'<a href="/">{self._words(max_words)}</a>'

    def _words(self, max_words: int) -> str:
        count = round(max_words ** self.random.random() ** 0.5)
        words = []
        while len(words) < count:
            words += self.random.choice(self.texts).split(" ", count)[:count]
        return html.escape(" ".join(words[:count]))

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability
