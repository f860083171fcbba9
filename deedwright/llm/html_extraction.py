"""Main-text extraction from web pages with a BiLSTM block labeller (Leonhardt et al., 2020)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedwright.llm.batches import map_texts
from deedwright.llm.block_examples import (
    SyntheticPageGenerator,
    Example,
    label_by_markup,
)
from deedwright.llm.block_features import NUM_FEATURES, encode_pages
from deedwright.llm.documents import sanitise_text
from deedwright.llm.html_blocks import parse_page
from deedwright.llm.lstm import BiLstm
from deedwright.llm.sampling import bounded_sample


@dataclass(frozen=True)
class LabellerConfig:
    """Training settings for the block labeller.

    To bound memory use, training samples at most ``max_pages`` pages of up to ``max_page_bytes``
    each. It also uses ``composed_pages`` synthetic pages generated from the sampled text.
    """

    max_pages: int = 200
    max_page_bytes: int = 2**17
    composed_pages: int = 1_500
    width: int = 32
    hidden: int = 16
    epochs: int = 10
    seed: int = 0


def train_labeller(
    pages: DataFrame,
    config: LabellerConfig = LabellerConfig(),
    labelled: Sequence[Example] = (),
    html_col: str = "html",
) -> BiLstm:
    """Train on a sample of ``pages``, which may be empty, plus any hand-labelled examples."""
    html_df = pages.select(sanitise_text(html_col).alias("html"))
    sample_df = bounded_sample(html_df, ["html"], config.max_pages, config.seed)
    train_df = sample_df.filter(F.octet_length("html") <= config.max_page_bytes)
    return fit_labeller(
        sorted(html for (html,) in train_df.collect()), config, labelled
    )


def fit_labeller(
    html_docs: Sequence[str], config: LabellerConfig, labelled: Sequence[Example] = ()
) -> BiLstm:
    """Fit on ``labelled``, pages whose markup identifies the article, and synthetic pages."""
    pages = [parse_page(html) for html in html_docs]
    examples = [
        *labelled,
        *(
            (page, block_labels)
            for page in pages
            if (block_labels := label_by_markup(page))
        ),
    ]
    generator = SyntheticPageGenerator(
        [block.text for page in pages for block in page.blocks], config.seed
    )
    examples += [generator.example() for _ in range(config.composed_pages)]

    features, bounds = encode_pages([page for page, _ in examples])
    labels = np.array([label for _, block_labels in examples for label in block_labels])
    labeller = BiLstm(NUM_FEATURES, config.width, config.hidden, config.seed)
    labeller.fit(features, bounds, labels, config.epochs, config.seed)
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the blocks classified as main content, one per line, in order.

    Each block is classified using the whole page as context, in both directions. Null or empty
    pages and pages without an article produce an empty string; malformed HTML is parsed on a
    best-effort basis. Duplicate rows get identical text, and empty input produces empty output.
    An existing ``text`` column is overwritten; all other columns pass through, including nulls.
    """

    @F.arrow_udf("string")
    def extract(html_docs: pa.Array) -> pa.Array:
        return map_texts(lambda chunk: predict_main_texts(chunk, labeller), html_docs)

    return pages.withColumn("text", extract(sanitise_text(html_col)))


def predict_main_texts(html_docs: pa.Array, labeller: BiLstm) -> pa.Array:
    """Return the main text of each HTML document in a batch."""
    pages = [parse_page(html) for html in html_docs.to_pylist()]
    features, bounds = encode_pages(pages)
    content_masks = np.split(labeller.predict(features, bounds) >= 0.5, bounds[1:-1])
    content_blocks = (
        compress(page.blocks, mask) for page, mask in zip(pages, content_masks)
    )
    return pa.array(
        ["\n".join(block.text for block in blocks) for blocks in content_blocks],
        pa.string(),
    )
