"""Extract block classifier features: tag path, hashed words, word count and link density."""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deedwright.llm.batches import lengths_to_bounds, bounds_to_segment_ids
from deedwright.llm.html_blocks import Element, Page
from deedwright.llm.words import split_words

# Tags with a dedicated bit in the path vector.
TAGS = """
    div section article main header footer nav aside form p h1 h2 h3 h4 h5 h6 ul ol li dl table td
    blockquote pre figure
""".split()

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer form dialog menu button select label svg template video audio object".split()
)
BOILERPLATE_NAMES = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager skip",
    "masthead": "masthead banner topbar toolbar logo brand branding",
    "footer": "footer foot contentinfo copyright legal colophon disclaimer",
    "sidebar": "sidebar side aside rail widget complementary related recommended popular trending",
    "sharing": "share sharing social tags",
    "notice": "notice cookie cookies consent gdpr alert alertdialog dialog modal popup overlay",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond responses discussion disqus",
}
# Tags and keywords that indicate a header (of the site or the article) or the main content.
HEADER_NAMES = frozenset("header head hdr".split())
CONTENT_NAMES = frozenset("article content entry main post story".split())

_BOILERPLATE_WORDS = frozenset(" ".join(BOILERPLATE_NAMES.values()).split())
# Tags treated as text elements rather than content containers.
_TEXT_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre hgroup".split()
)

# A path is a bitmask: these flags first, then the tag bits, then the hashed names.
FURNITURE, HEADER, CONTENT, UNDER_TITLE, DENSEST = (1 << bit for bit in range(5))
TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(TAGS, 5)}
_PATH_BITS, _NAME_BITS = 64, 32
_WORD_BUCKETS = 64
NUM_FEATURES = _PATH_BITS + _WORD_BUCKETS + 2


def encode_block_paths(page: Page) -> list[int]:
    """Return each block's path bitmask, combining the bits of all its ancestor elements."""
    elements = page.elements
    element_bits = [_encode_element(element) for element in elements]
    char_counts = [0.0] * len(elements)
    subtree_bits = element_bits.copy()
    for block in page.blocks:
        char_counts[block.element] += len(block.text) * (1 - block.link_share)
    for index in range(len(elements) - 1, 0, -1):
        char_counts[elements[index].parent] += char_counts[index]
        subtree_bits[elements[index].parent] |= subtree_bits[index]

    paths = [0] * len(elements)
    for index, element in enumerate(elements[1:], 1):
        # A page-level wrapper is not boilerplate, even if it is a form or named "has-sidebar".
        has_article = subtree_bits[index] & TAG_BITS["h1"] and subtree_bits[index] & (
            CONTENT | TAG_BITS["p"]
        )
        is_wrapper = (
            subtree_bits[index] & TAG_BITS["main"]
            or has_article
            and 2 * char_counts[index] > char_counts[0]
        )
        paths[index] = paths[element.parent] | element_bits[index] & ~(
            FURNITURE if is_wrapper else 0
        )

    for index, flag in _find_content_containers(page, paths):
        paths[index] |= flag
    for index, element in enumerate(elements[1:], 1):
        paths[index] |= paths[element.parent]
    return [paths[block.element] for block in page.blocks]


def encode_pages(pages: Sequence[Page]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` features per block, and the row bounds of each page."""
    blocks = [block for page in pages for block in page.blocks]
    paths = np.array(
        [path for page in pages for path in encode_block_paths(page)], "<u8"
    )
    features = np.zeros((len(blocks), NUM_FEATURES), np.float32)
    bits = np.unpackbits(paths.view(np.uint8), bitorder="little")
    features[:, :_PATH_BITS] = bits.reshape(-1, _PATH_BITS)

    words = split_words(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.string()))
    )
    word_counts = np.diff(words.bounds)
    block_ids = bounds_to_segment_ids(words.bounds)
    flat_indices = (
        block_ids * NUM_FEATURES
        + _PATH_BITS
        + (words.hashes() % _WORD_BUCKETS).astype(np.intp)
    )
    np.add.at(
        features.reshape(-1),
        flat_indices,
        (1 / (word_counts + 2)).astype(np.float32)[block_ids],
    )
    features[:, -2] = np.log1p(word_counts).clip(max=5) / 5
    features[:, -1] = [block.link_share for block in blocks]
    return features, lengths_to_bounds([len(page.blocks) for page in pages])


def _encode_element(element: Element) -> int:
    if element.tag in ("html", "body"):
        return 0
    bits = TAG_BITS.get(element.tag, 0)
    names = (element.tag, *element.names)
    if (
        element.is_hidden
        or element.tag in BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(names)
    ):
        bits |= FURNITURE
    if not HEADER_NAMES.isdisjoint(names):
        bits |= HEADER
    if not CONTENT_NAMES.isdisjoint(names):
        bits |= CONTENT
    for name in element.names:
        bits |= 1 << _PATH_BITS - 1 - zlib.crc32(name.encode()) % _NAME_BITS
    return bits


def _find_content_containers(page: Page, paths: list[int]) -> list[tuple[int, int]]:
    """Find the container with the most non-link text and the container of the title.

    Ignore boilerplate and return ``(element index, flag)`` pairs.
    """
    containers = [0]
    for index, element in enumerate(page.elements[1:], 1):
        inherits_container = (
            element.tag in _TEXT_TAGS
            or paths[index] & HEADER
            and paths[index] & CONTENT
        )
        containers.append(containers[element.parent] if inherits_container else index)

    char_counts: dict[int, float] = {}
    title_containers = []
    for block in page.blocks:
        path = paths[block.element]
        container = containers[block.element]
        if not path & FURNITURE and not paths[container] & HEADER:
            char_counts[container] = char_counts.get(container, 0) + len(block.text) * (
                1 - block.link_share
            )
            if path & TAG_BITS["h1"]:
                title_containers.append(container)
    container_flags = (
        [(max(char_counts, key=char_counts.get), DENSEST)] if char_counts else []
    )
    return container_flags + (
        [(max(title_containers, key=char_counts.get), UNDER_TITLE)]
        if title_containers
        else []
    )
