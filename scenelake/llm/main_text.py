"""Main text extraction from web pages using two-pass, rule-based block classification.

The method is from Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass classifies each block by length, link density and stop word density. The second labels each ambiguous
block from its nearest GOOD or BAD neighbours. Semantic markup for articles, menus and similar regions is
used when present but is not required.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from scenelake.llm.batches import map_texts
from scenelake.llm.html_blocks import ARTICLE, HEADINGS, UNMARKED, Block, parse_blocks

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be been but by can for from had has have he her his i in is it its not of on or she that
    the their there they this to was we were which will with you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat im ist mit nach nicht
    sich sie sind um und von war wie wird zu zum
    à au aux avec ce dans de du elle en est et il la le les mais ne nous par pas plus pour que qui se son sont sur
    un une
    al como con del el ha las lo los más no o para pero por su sus una y""".split()
)


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in code points and densities are fractions."""

    max_link_density: float = 0.4
    short_length: int = 70
    long_length: int = 160
    low_stop_density: float = 0.1
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the `keep` columns, the main `text` of each full `html` page (one block per line) and its length `n_chars`.

    The text is empty for null or empty pages and for pages without an article. Malformed HTML is parsed on a
    best-effort basis. Pages are processed independently with no shuffle, so duplicate rows, nulls in the `keep`
    columns and empty inputs pass through. Any `keep` column named `text` or `n_chars` is replaced.
    """

    def extract(htmls: pa.Array) -> dict:
        texts = [extract_page_text(html, thresholds) for html in htmls.to_pylist()]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return map_texts(pages, "html", extract, "text string, n_chars bigint", keep)


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Return the text of a page's GOOD blocks, one block per line."""
    blocks = parse_blocks(html)
    labels = [classify_block(block, thresholds) for block in blocks]
    if _article_is_marked(blocks, labels):
        labels = [
            BAD if _is_outside_article(block) else label
            for block, label in zip(blocks, labels)
        ]
    else:
        article_range = _find_article_range(blocks, labels)
        labels = [
            label if index in article_range else BAD
            for index, label in enumerate(labels)
        ]
    return "\n".join(
        block.text
        for block, label in zip(blocks, propagate_labels(blocks, labels))
        if label == GOOD
    )


def classify_block(block: Block, thresholds: BlockThresholds) -> str:
    """Classify a block independently of its neighbours (first pass).

    Inside article markup, a block that is short or has few stop words is ambiguous rather than BAD, since
    that is typical of tables, listings and text in other languages.
    """
    zone, length = block.element.zone, len(block.text)
    is_candidate = zone == ARTICLE or (zone == UNMARKED and "©" not in block.text)
    if not is_candidate or block.link_density > thresholds.max_link_density:
        return BAD
    words = block.text.lower().split()
    stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        length >= thresholds.long_length
        and stop_density >= thresholds.high_stop_density
    ):
        return GOOD
    if zone == ARTICLE:
        return NEARLY_GOOD
    if length < thresholds.short_length or block.element.block_tag in HEADINGS:
        return SHORT
    return NEARLY_GOOD if stop_density >= thresholds.low_stop_density else BAD


def propagate_labels(blocks: list[Block], labels: list[str]) -> Iterator[str]:
    """Resolve each ambiguous label from the nearest GOOD or BAD block on either side (second pass).

    If the two neighbours disagree, a NEARLY_GOOD block becomes GOOD, a heading follows the block it
    introduces, and a SHORT block follows the neighbour that is closer in the DOM tree.
    """
    # Promote prose directly below the headline to GOOD, so an article of only short paragraphs has a label to propagate.
    under_headline = [
        False,
        *(
            block.element.block_tag == "h1" and label != BAD
            for block, label in zip(blocks, labels)
        ),
    ]
    labels = [
        GOOD if label == NEARLY_GOOD and follows_h1 else label
        for label, follows_h1 in zip(labels, under_headline)
    ]
    ancestor_depths = [block.joint for block in blocks]
    preceding = list(_nearest_decided_labels(zip(blocks, labels, ancestor_depths)))
    following = list(
        _nearest_decided_labels(
            zip(blocks[::-1], labels[::-1], [0, *ancestor_depths[:0:-1]])
        )
    )[::-1]
    for index, (block, label) in enumerate(zip(blocks, labels)):
        (left, left_depth), (right, right_depth) = preceding[index], following[index]
        if label in (GOOD, BAD):
            yield label
        elif left == right:
            yield left
        elif block.element.block_tag in HEADINGS:
            precedes_bad_block = right == BAD and labels[index + 1 : index + 2] == [BAD]
            yield (
                BAD if precedes_bad_block and block.element.block_tag != "h1" else GOOD
            )
        else:
            good_depth, bad_depth = (
                (left_depth, right_depth) if left == GOOD else (right_depth, left_depth)
            )
            yield GOOD if label == NEARLY_GOOD or good_depth > bad_depth else BAD


def _nearest_decided_labels(
    labelled_blocks: Iterable[tuple[Block, str, int]],
) -> Iterator[tuple[str, int]]:
    """For each block, yield the label of the last GOOD or BAD block seen and the depth of their common ancestor.

    The page boundary counts as a BAD neighbour. A marked article's boundary counts as GOOD for the blocks inside it.
    """
    nearest_label, depth, zone = BAD, 0, UNMARKED
    for block, label, ancestor_depth in labelled_blocks:
        if block.element.zone == ARTICLE and zone != ARTICLE:
            nearest_label = GOOD
        depth = min(depth, ancestor_depth)
        zone = block.element.zone
        yield nearest_label, depth
        if label in (GOOD, BAD):
            nearest_label, depth = label, block.element.depth


def _article_is_marked(blocks: list[Block], labels: list[str]) -> bool:
    """Check whether article markup covers the headline or most prose, to rule out marked teasers beside an unmarked article."""
    candidates = [block for block, label in zip(blocks, labels) if label != BAD]
    marked = [block for block in candidates if block.element.zone == ARTICLE]
    has_headline = (
        any(block.element.block_tag == "h1" for block in marked) and len(marked) > 1
    )
    return has_headline or 2 * sum(len(block.text) for block in marked) > sum(
        len(block.text) for block in candidates
    )


def _find_article_range(blocks: list[Block], labels: list[str]) -> range:
    """Return the block indices of the smallest element containing both the headline and the largest body of prose.

    Notices and comments resemble prose, so they can only be detected by their position outside that element.
    Additional sections that start with a heading are included. If there is no headline, the range covers all blocks.
    """
    prose_lengths, last_block_index = Counter(), {}
    for index, (block, label) in enumerate(zip(blocks, labels)):
        if label in (GOOD, NEARLY_GOOD):
            prose_lengths[block.element.container_no] += len(block.text)
            last_block_index[block.element.container_no] = index
    body_end = (
        last_block_index[max(prose_lengths, key=prose_lengths.get)]
        if prose_lengths
        else 0
    )
    headlines = [
        index
        for index in range(body_end)
        if blocks[index].element.block_tag == "h1" and labels[index] != BAD
    ]
    if not headlines:
        return range(len(blocks))
    depth = min(block.joint for block in blocks[headlines[-1] + 1 : body_end + 1])
    boundaries = [
        index
        for index, block in enumerate(blocks)
        if block.joint < depth and not _is_section_heading(block, prose_lengths)
    ]
    start = max(
        (boundary for boundary in boundaries if boundary <= body_end), default=0
    )
    return range(
        start,
        min(
            (boundary for boundary in boundaries if boundary > body_end),
            default=len(blocks),
        ),
    )


def _is_section_heading(block: Block, prose_lengths: Counter) -> bool:
    """Check for a subheading with prose in its container. Comment headings don't match, as each comment has its own element."""
    return block.element.block_tag in HEADINGS - {"h1"} and prose_lengths[
        block.element.container_no
    ] > len(block.text)


def _is_outside_article(block: Block) -> bool:
    return block.element.zone == UNMARKED and block.element.block_tag != "h1"
