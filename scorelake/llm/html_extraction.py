"""Extract the main text of web pages using a graphical model over each page's block tree.

Each node is an article wrapper, article content or boilerplate. Pairwise potentials link its state
to its parent's, so a short line inside an article is kept while a long comment below it is dropped.
"""

from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorelake.llm.arrays import sizes_to_offsets
from scorelake.llm.batches import map_texts
from scorelake.llm.dom import parse_html
from scorelake.llm.dom_features import PageBatch
from scorelake.llm.sampling import bounded_sample, limit_by_bytes
from scorelake.llm.tree_model import fit_potentials, log_potentials
from scorelake.operators.scratch import ScratchDir

_STATES = _WRAPPER, _CONTENT, _BOILERPLATE = range(3)


@dataclass(frozen=True)
class ExtractionModel:
    """Model weights, indexed by parent state, node state and feature."""

    weights: np.ndarray


def label_by_markup(pages_df: DataFrame) -> DataFrame:
    """Build ``html`` and ``text`` training rows from pages whose markup identifies the article.

    The text comes from the page's only ``<article>``, falling back to its only ``<main>``, and
    excludes elements marked up as menus, adverts or similar. Other pages and nulls are dropped.
    """
    # Use explode because filtering on the text would make Spark parse each page twice.
    non_empty_texts = F.array_remove(
        F.array(map_texts(_extract_texts_by_markup, "string", "html")), ""
    )
    return pages_df.select("html", F.explode(non_empty_texts).alias("text"))


def train_extraction_model(
    labelled_df: DataFrame,
    *,
    max_pages: int = 2000,
    max_feature_bytes: int = 2**26,
    penalty: float = 1.0,
) -> ExtractionModel:
    """Train a model on rows of ``html`` and its main ``text``, which has one block per line.

    Rows with a null are ignored. If there are no training rows, the model keeps every block.

    Args:
        max_pages: Maximum number of training pages, sampled by hash.
        max_feature_bytes: Limit on the features collected to the driver (about 300 bytes per node).
    """
    with ScratchDir(labelled_df.sparkSession) as scratch:
        non_null_df = scratch.keep(labelled_df.select("html", "text").dropna())
        nodes_col = map_texts(_encode_labelled_nodes, "binary", "html", "text").alias(
            "nodes"
        )
        sample_df = bounded_sample(non_null_df, "html", max_pages).select(nodes_col)
        sample_df = limit_by_bytes(sample_df, "nodes", max_feature_bytes)
        encoded_pages = sorted(row.nodes for row in sample_df.collect())

    num_features = _parse_pages([b""]).features().shape[1]
    if not encoded_pages:
        weights = np.zeros((len(_STATES), len(_STATES), num_features))
        weights[:, _CONTENT, 0] = 10
        return ExtractionModel(weights)
    node_matrix = np.frombuffer(b"".join(encoded_pages), np.float32).reshape(
        -1, 3 + num_features
    )
    node_counts = [len(page) // node_matrix[0].nbytes for page in encoded_pages]
    parents, depths, labels = node_matrix[:, :3].astype(np.int64).T
    parents += np.repeat(sizes_to_offsets(node_counts)[:-1], node_counts)
    features = np.ascontiguousarray(node_matrix[:, 3:])
    return ExtractionModel(
        fit_potentials(
            parents, depths, features, labels, states=len(_STATES), penalty=penalty
        )
    )


def extract_main_text(
    html: Column | str, model: ExtractionModel, threshold: float = 0.5
) -> Column:
    """Return a struct of the main ``text`` and ``marginals``, every block's content probability.

    The text contains the blocks whose marginal is at least ``threshold``, one per line in page
    order, with character entities decoded and whitespace collapsed. Null or empty ``html``
    produces an empty string.
    """
    return_type = "struct<text: string, marginals: array<double>>"
    return map_texts(partial(_extract_batch, model, threshold), return_type, html)


def extract_pages(
    pages_df: DataFrame, model: ExtractionModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and the :func:`extract_main_text` fields, keeping duplicates."""
    extracted_col = extract_main_text("html", model, threshold).alias("extracted")
    return pages_df.select("page_id", "url", extracted_col).select(
        "page_id", "url", "extracted.*"
    )


def _parse_pages(sources: list[bytes]) -> PageBatch:
    return PageBatch(
        [parse_html(source.decode(errors="replace")) for source in sources]
    )


def _join_selected_blocks(pages: PageBatch, is_selected: np.ndarray) -> list[str]:
    blocks = [
        node.text if keep else ""
        for node, keep in zip(pages.nodes, is_selected.tolist())
    ]
    return [
        "\n".join(filter(None, blocks[start:end]))
        for start, end in pairwise(pages.bounds)
    ]


def _extract_batch(
    model: ExtractionModel, threshold: float, sources: list[bytes]
) -> list[tuple]:
    pages = _parse_pages(sources)
    pairwise_marginals, _ = pages.trees.sum_product(
        log_potentials(model.weights, pages.features())
    )
    content_probs = pairwise_marginals[:, _CONTENT].sum(axis=0).clip(0, 1)
    block_indices = np.flatnonzero(pages.chars)
    marginals = np.split(
        content_probs[block_indices], np.searchsorted(block_indices, pages.bounds[1:-1])
    )
    return list(
        zip(_join_selected_blocks(pages, content_probs >= threshold), marginals)
    )


def _extract_texts_by_markup(sources: list[bytes]) -> list[str]:
    pages, in_landmark = _parse_pages(sources), False
    for role in ("main", "article"):
        landmarks = pages.role[role] & ~pages.in_furniture
        has_single_landmark = pages.trees.sum_below(landmarks)[pages.root] == 1
        in_landmark = np.where(
            has_single_landmark, pages.trees.sum_above(landmarks) > 0, in_landmark
        )
    return _join_selected_blocks(pages, in_landmark & ~pages.in_furniture)


def _encode_labelled_nodes(sources: list[bytes], texts: list[bytes]) -> list[bytes]:
    """Serialize each page as a matrix with one row per node: parent, depth, state and features."""
    pages = _parse_pages(sources)
    is_content = np.zeros(len(pages.nodes), bool)
    for text, (start, end) in zip(texts, pairwise(pages.bounds)):
        block_indices = start + np.flatnonzero(pages.chars[start:end])
        lines = [
            " ".join(line.split()) for line in text.decode(errors="replace").split("\n")
        ]
        matcher = SequenceMatcher(
            None, [pages.nodes[index].text for index in block_indices], lines
        )
        for match_start, _, size in matcher.get_matching_blocks():
            is_content[block_indices[match_start : match_start + size]] = True

    content_counts = pages.trees.sum_below(is_content)
    states = np.where(content_counts > 0, _CONTENT, _BOILERPLATE)
    states[
        pages.parent[
            (content_counts > 0)
            & (content_counts == content_counts[pages.root])
            & (pages.depth > 0)
        ]
    ] = _WRAPPER
    columns = [pages.parent - pages.root, pages.depth, states, pages.features()]
    node_matrix = np.column_stack(columns).astype(np.float32)
    return [node_matrix[start:end].tobytes() for start, end in pairwise(pages.bounds)]
