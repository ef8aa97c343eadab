"""Extract the main text of web pages with two-pass block classification (based on Pomikálek, 2011).

The first pass classifies each block independently by its length, link density, stop-word density and markup. The
second labels the undecided blocks from their nearest classified neighbours, so extraction also works on pages that
use only ``div`` elements. It runs in a single scan with no shuffle.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from laneledger.llm.frames import apply_text_udf
from laneledger.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADING_TAGS,
    Block,
    extract_blocks,
)
from laneledger.llm.words import to_bytes_list

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it its not of on or she that the their they this
    to was we were which will with you
    als am auch auf aus bei das dem den der des die ein eine einen er es für hat im ist mit nach nicht sich sie sind
    und von war wie wird zu
    à au aux avec ce cette dans de du elle en est et il la le les mais ne nous ou par pas plus pour que qui sont sur
    un une
    al como con del el esta este ha las lo los más no o para pero por se su sus una y
    """.split())

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"

SENTENCE_TERMINATORS = tuple(".!?。！？")


class BlockRules(NamedTuple):
    """Block thresholds. Lengths are UTF-8 bytes; link density is per character and stop-word density per word."""

    stop_words: frozenset[str] = STOP_WORDS
    short_below: int = 70
    long_from: int = 200
    max_link_density: float = 0.5
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2


def _compute_stop_word_densities(
    blocks: Sequence[Block], rules: BlockRules
) -> list[float]:
    """Return each block's stop-word density, or all 1.0 if the page has too few stop words (unknown language)."""
    densities = []
    total_weight = 0
    weighted_density_sum = 0
    for block in blocks:
        words = block.text.lower().split()
        densities.append(
            sum(word.strip(string.punctuation) in rules.stop_words for word in words)
            / len(words)
        )
        weight = block.own_characters() * (block.markup != FURNITURE)
        total_weight = total_weight + weight
        weighted_density_sum = weighted_density_sum + weight * densities[-1]
    return (
        densities
        if weighted_density_sum >= rules.low_stop_density * total_weight
        else [1.0] * len(blocks)
    )


def classify_block(block: Block, stop_density: float, rules: BlockRules) -> str:
    """Classify a block independently of its neighbours (first pass).

    Comments and ads look like ordinary prose, so only their markup can identify them. Headings and sentences that are
    mostly links are left undecided, as are blocks with few stop words inside an article element, which may be code
    or tables.
    """
    is_link_heavy = block.link_density > rules.max_link_density
    in_article = block.markup == ARTICLE
    length = len(block.text.encode(errors="replace"))
    if block.markup == FURNITURE or (block.text.startswith("©") and not in_article):
        return BAD
    if block.box.tag == "h1" and (in_article or not is_link_heavy):
        return GOOD
    if is_link_heavy:
        is_sentence = block.box.tag == "p" and block.text.endswith(SENTENCE_TERMINATORS)
        return SHORT if is_sentence or block.box.tag in HEADING_TAGS - {"h1"} else BAD
    if length < rules.short_below:
        return SHORT
    if stop_density >= rules.high_stop_density and length >= rules.long_from:
        return GOOD
    return NEAR_GOOD if in_article or stop_density >= rules.low_stop_density else BAD


def _find_nearest_classified(
    labels: Sequence[str], order: range
) -> dict[int, int | None]:
    """Map each block index to the index of the nearest preceding good or bad block in the given order."""
    nearest, last_idx = {}, None
    for idx in order:
        nearest[idx] = last_idx
        last_idx = idx if labels[idx] in (GOOD, BAD) else last_idx
    return nearest


def _have_same_container(block: Block, other: Block) -> bool:
    """Check whether two blocks share a parent element other than the root, ``html`` or ``body``."""
    parent = block.box.parent
    return (
        parent is other.box.parent
        and parent is not None
        and parent.tag not in ("", "html", "body")
    )


def classify_by_context(blocks: Sequence[Block], labels: Sequence[str]) -> list[bool]:
    """Decide whether to keep each block, using its neighbours' labels (second pass).

    An undecided block between two good or two bad neighbours takes their label. Between a good and a bad one, it is
    kept only with further evidence that it is content. Page boundaries count as bad neighbours, and the boundaries of
    an article element as good ones.
    """
    if not any(
        label == GOOD and block.box.tag != "h1" for block, label in zip(blocks, labels)
    ):
        headline_idx = next(
            (idx for idx, label in enumerate(labels) if label == GOOD), 0
        )
        labels = [
            GOOD if label == NEAR_GOOD and idx >= headline_idx else label
            for idx, label in enumerate(labels)
        ]
    # Boilerplate can appear anywhere, even mid-article, so it should not affect its neighbours' labels.
    context_labels = [
        SHORT if block.markup == FURNITURE else label
        for block, label in zip(blocks, labels)
    ]
    indices = range(len(blocks))
    neighbour_maps = _find_nearest_classified(
        context_labels, indices
    ), _find_nearest_classified(context_labels, indices[::-1])

    def should_keep(idx: int) -> bool:
        block = blocks[idx]
        in_article = blocks[idx].markup == ARTICLE
        if labels[idx] in (GOOD, BAD):
            return labels[idx] == GOOD
        prev_is_good, next_is_good = (
            in_article if nearest[idx] is None else labels[nearest[idx]] == GOOD
            for nearest in neighbour_maps
        )
        if prev_is_good == next_is_good or in_article:
            return prev_is_good or next_is_good
        good_neighbour = blocks[neighbour_maps[next_is_good][idx]]
        if next_is_good and good_neighbour.box.tag == "h1":
            return False
        is_heading = next_is_good and block.box.tag in HEADING_TAGS
        return (
            labels[idx] == NEAR_GOOD
            or is_heading
            or _have_same_container(block, good_neighbour)
        )

    return [should_keep(idx) for idx in indices]


def html_to_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    blocks = extract_blocks(html)
    labels = [
        classify_block(block, density, rules)
        for block, density in zip(blocks, _compute_stop_word_densities(blocks, rules))
    ]
    return "\n\n".join(
        block.text
        for block, keep in zip(blocks, classify_by_context(blocks, labels))
        if keep
    )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add a ``text`` column with the article blocks of each full ``html`` page, in order and separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to one space. A single ``<br>`` counts
    as whitespace and two in a row end a block. All rows are returned; ``text`` is empty if the page is null, empty or
    has no article. Malformed HTML is parsed on a best-effort basis, with no length or depth limit. Empty input gives
    empty output. Input columns are preserved, except that an existing ``text`` column is replaced.
    """

    def extract_texts(htmls: pa.Array) -> pa.Array:
        sources = to_bytes_list(htmls.cast(pa.binary()).fill_null(b""))
        return pa.array(
            [
                html_to_main_text(source.decode("utf-8-sig", "replace"), rules)
                for source in sources
            ],
            pa.string(),
        )

    return pages.withColumn("text", apply_text_udf(extract_texts, "string", "html"))
