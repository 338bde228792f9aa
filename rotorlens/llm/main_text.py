"""Main text extraction from web pages with a recurrent block classifier (Leonhardt et al. 2020).

No manual labels are needed. The classifier is trained on sampled pages whose markup identifies the
article, and on synthetic pages generated from the sampled text, many of which lack such markup.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length, xxhash64

from rotorlens.llm.html_blocks import (
    N_FEATURES,
    PART_WORDS,
    Block,
    vectorize_blocks,
    parse_text_blocks,
    get_part_mask,
)
from rotorlens.llm.kernels import sanitize_text, with_kernel_columns
from rotorlens.llm.lstm import BiLstm
from rotorlens.llm.page_layouts import SyntheticPageGenerator
from rotorlens.llm.ragged import lengths_to_bounds
from rotorlens.llm.saved_models import read_model, write_model

_HIDDEN_SIZE = 24
_CHUNK_SIZE = 1 << 20


def _sample_pages(pages: DataFrame, n_pages: int, max_bytes: int) -> list[str]:
    """Sample pages by content hash. The hash threshold prevents every task from returning `n_pages` candidates."""
    html_df = pages.select(sanitize_text("html"))
    normalized_hash = xxhash64("html") / 2.0**64 + 0.5
    candidates_df = html_df.where(
        (normalized_hash < 2 * n_pages / max(pages.count(), 1))
        & octet_length("html").between(1, max_bytes)
    )
    return [
        row.html
        for row in candidates_df.distinct().orderBy(normalized_hash).take(n_pages)
    ]


def _derive_labels_from_markup(blocks: Sequence[Block]) -> np.ndarray:
    """Flag blocks marked up as article and no other page section except header, excluding link-heavy blocks."""
    parts_mask = get_part_mask(PART_WORDS.keys() - {"header"})
    article_mask = get_part_mask(["article"])
    return np.array(
        [
            block.path & parts_mask == article_mask and block.link_share < 0.8
            for block in blocks
        ],
        bool,
    )


@dataclass(frozen=True)
class BlockLabeller:
    """Classifies page blocks as main text or boilerplate with a trained bidirectional LSTM."""

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        sample_size: int = 256,
        max_page_bytes: int = 1 << 18,
        composed_pages: int = 3000,
        steps: int = 400,
        seed: int = 42,
    ) -> "BlockLabeller":
        """Train on synthetic pages and up to `sample_size` `html` values of at most `max_page_bytes` each.

        The result is independent of row order and partitioning. With empty input, only synthetic pages are used.
        """
        sample = [
            parse_text_blocks(html)
            for html in _sample_pages(pages, sample_size, max_page_bytes)
        ]
        generator = SyntheticPageGenerator(
            [
                block.text
                for blocks in sample
                for block in blocks
                if not block.link_share
            ],
            seed,
        )
        labeled_pages = [
            (blocks, labels)
            for blocks in sample
            if (labels := _derive_labels_from_markup(blocks)).any()
        ]
        synthetic_pages = [generator.page() for _ in range(composed_pages)]
        examples = [
            (vectorize_blocks(blocks), labels)
            for blocks, labels in [*labeled_pages, *synthetic_pages]
            if blocks
        ]
        rng = np.random.default_rng(seed)
        network = BiLstm.untrained(N_FEATURES, _HIDDEN_SIZE, rng)
        network.train(examples, steps, rng)
        return cls(network)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the network weights to `model_dir`."""
        write_model(
            spark,
            model_dir,
            type(self),
            weights=[weight.tolist() for weight in self.network.weights],
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "BlockLabeller":
        """Load a model written by `save`."""
        return cls(
            BiLstm(
                tuple(
                    np.array(weight, np.float32)
                    for weight in read_model(spark, model_dir, cls)["weights"]
                )
            )
        )

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main text blocks for each page."""
        lengths = np.array(list(map(len, pages)))
        is_main = (
            self.network.logits(
                vectorize_blocks([block for blocks in pages for block in blocks]),
                lengths,
            )
            > 0
        )
        return [
            is_main[start:end] for start, end in pairwise(lengths_to_bounds(lengths))
        ]

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add the main `text` of the full `html`, one block per line, and its length in code points as `n_chars`.

        Returns one row per input row and overwrites existing output columns. Null or empty HTML and pages without
        main text yield an empty string. Malformed HTML is parsed best-effort. Empty input produces empty output.
        """

        def extract_text(chunk: pa.RecordBatch) -> list[list]:
            parsed_pages = [
                parse_text_blocks(html) for html in chunk["html"].to_pylist()
            ]
            main_blocks = map(compress, parsed_pages, self.label(parsed_pages))
            texts = [
                "\n".join(block.text for block in blocks) for blocks in main_blocks
            ]
            return [texts, list(map(len, texts))]

        schema = "text string, n_chars bigint"
        return with_kernel_columns(
            pages, extract_text, schema, sanitize_text("html"), chunk_size=_CHUNK_SIZE
        )
