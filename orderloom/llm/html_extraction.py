"""Extract the main text of web pages with two-pass, rule-based block classification.

The method follows Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).
The first pass classifies each block independently by length, stop word density and link density.
The second labels the remaining ambiguous blocks from their nearest classified neighbours. Markup is
also taken into account: boilerplate elements are excluded, and inside the article element a low
stop word density is not enough to reject a block, which preserves tables, lists and text in other
languages.
"""

import re
from collections import Counter
from dataclasses import dataclass, replace
from enum import Enum, auto
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.html_blocks import HEADINGS, IN_ARTICLE, OUTSIDE, Block, split_blocks
from orderloom.llm.tasks import map_slices
from orderloom.llm.texts import Texts
from orderloom.llm.words import STOP_WORDS

# Matches comment section headings in the languages that have stop word lists.
_COMMENTS_HEADING = re.compile(
    r"""(?: (?:\d+\ |reader\ |user\ )? (?:comments?|kommentare?|comentarios?|commentaires?)
          | \d+\ (?:responses?|repl(?:y|ies))
          | (?:add|leave|post)\ a\ (?:comment|reply)
        ) (?:\ \(\d+\))? :?""",
    re.VERBOSE | re.IGNORECASE,
)


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    AMBIGUOUS = auto()


@dataclass(frozen=True)
class BlockRules:
    """Thresholds: lengths in characters, densities as fractions of a block's words or characters."""

    short: int = 70
    long: int = 200
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    most_links: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


DEFAULT_RULES = BlockRules()


def extract_main_text(pages: DataFrame, rules: BlockRules = DEFAULT_RULES) -> DataFrame:
    """Return `page_id`, `url` and `text` for each row of `pages` (`page_id`, `url`, `html`).

    `text` contains the article's blocks in page order, one per line. It is empty for null, empty
    and boilerplate-only pages. Long pages are not truncated. Rows are processed independently,
    without a shuffle, so null ids and duplicate rows pass through.
    """

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [main_text(html, rules) for html in Texts.of(batch["html"])]
        return batch.drop_columns("html").append_column(
            "text", pa.array(texts, pa.string())
        )

    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.col("html").cast("string"),
    )
    return map_slices(
        pages, extract, "page_id long, url string, text string", column="html"
    )


def main_text(html: str, rules: BlockRules = DEFAULT_RULES) -> str:
    blocks = _drop_comment_sections(_drop_boilerplate(split_blocks(html)))
    blocks = _infer_article_region(_drop_secondary_articles(blocks, rules))
    region = max((block.place.region for block in blocks), default=OUTSIDE)
    has_title = any(
        b.place.block_tag == "h1" and b.place.region == region for b in blocks
    )
    labels = [_classify_block(block, region, has_title, rules) for block in blocks]
    if Label.GOOD not in labels:
        labels = _promote_fallback_blocks(blocks, labels)
    before = _find_nearest_classified(labels, 1)
    after = _find_nearest_classified(labels, -1)

    def is_content(index: int) -> bool:
        if labels[index] in (Label.GOOD, Label.BAD):
            return labels[index] is Label.GOOD
        neighbours = [
            (
                None
                if neighbour_index is None
                else (blocks[neighbour_index], labels[neighbour_index])
            )
            for neighbour_index in (before[index], after[index])
        ]
        return _is_good_in_context(
            blocks[index], *neighbours, is_adjacent=after[index] == index + 1
        )

    return "\n".join(
        block.text for index, block in enumerate(blocks) if is_content(index)
    )


def _drop_boilerplate(blocks: list[Block]) -> list[Block]:
    """Drop boilerplate, except for a layout wrapper containing the title and most of the text."""
    sizes = Counter()
    for block in blocks:
        sizes[block.place.furniture] += block.plain_chars
    titled_ids = {
        block.place.furniture for block in blocks if block.place.block_tag == "h1"
    }
    keep_ids = {
        0,
        *(
            n
            for n in titled_ids
            if 0 not in titled_ids and 2 * sizes[n] > sizes.total()
        ),
    }
    return [block for block in blocks if block.place.furniture in keep_ids]


def _drop_comment_sections(blocks: list[Block]) -> list[Block]:
    """Drop a heading such as "3 comments" and everything after it in its parent element.

    Comments come last, so a section followed by a heading of the same level is kept as content.
    """
    content, comments = [], []
    for block in blocks:
        tag = block.place.block_tag
        opens_comments = (
            tag in HEADINGS and tag != "h1" and _COMMENTS_HEADING.fullmatch(block.text)
        )
        if comments:
            heading = comments[0].place
            if block.place.path[: len(heading.path) - 1] != heading.path[:-1]:
                comments = []
            elif tag in HEADINGS and tag <= heading.block_tag and not opens_comments:
                if tag == "h1" or len(block.place.path) == len(heading.path):
                    content += comments
                    comments = []
        (comments if comments or opens_comments else content).append(block)
    return content


def _drop_secondary_articles(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Drop articles next to or nested in the titled article, as they are teasers or comments.

    If the titled article has almost no text, longer articles are kept as possible main content.
    """
    titled_ids = {
        block.place.article for block in blocks if block.place.block_tag == "h1"
    } - {0}
    if not titled_ids:
        return blocks
    sizes = Counter()
    for block in blocks:
        sizes[block.place.article] += block.plain_chars
    main_size = max(sizes[n] for n in titled_ids)
    keep_ids = {
        0,
        *titled_ids,
        *(n for n, size in sizes.items() if main_size < min(size, rules.long)),
    }
    return [block for block in blocks if block.place.article in keep_ids]


def _infer_article_region(blocks: list[Block]) -> list[Block]:
    """If no article is declared, use the smallest element with the title and most of the text."""
    if any(block.place.region == IN_ARTICLE for block in blocks):
        return blocks
    sizes = Counter()
    for block in blocks:
        sizes.update(dict.fromkeys(block.place.path, block.plain_chars))
    total = sum(block.plain_chars for block in blocks)
    h1_ancestors = (
        block.place.path[:-1] for block in blocks if block.place.block_tag == "h1"
    )
    article = max(
        (n for path in h1_ancestors for n in path if 2 * sizes[n] > total), default=None
    )
    if all(article in block.place.path for block in blocks):
        return blocks
    return [
        (
            replace(block, place=block.place._replace(region=IN_ARTICLE))
            if article in block.place.path
            else block
        )
        for block in blocks
    ]


def _classify_block(
    block: Block, page_region: int, has_title: bool, rules: BlockRules
) -> Label:
    context, length = block.place, len(block.text)
    is_prose_element = context.block_tag == "p" or context.block_tag in HEADINGS
    if context.in_form:
        return Label.BAD
    if block.link_chars > rules.most_links * length:
        return (
            Label.AMBIGUOUS
            if context.region == IN_ARTICLE and is_prose_element
            else Label.BAD
        )
    if context.region < page_region:
        return (
            Label.AMBIGUOUS
            if context.block_tag == "h1" and not has_title
            else Label.BAD
        )
    if length < rules.short:
        return Label.AMBIGUOUS
    words = block.text.lower().split()
    stop_word_density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if stop_word_density >= rules.many_stop_words and length >= rules.long:
        return Label.GOOD
    if stop_word_density >= rules.few_stop_words:
        return Label.NEARLY_GOOD
    return (
        Label.AMBIGUOUS if context.region != OUTSIDE or is_prose_element else Label.BAD
    )


def _promote_fallback_blocks(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """For a page with no good blocks, promote nearly good ones, or else ambiguous paragraphs."""
    if Label.NEARLY_GOOD in labels:
        return [Label.GOOD if label is Label.NEARLY_GOOD else label for label in labels]
    return [
        (
            Label.GOOD
            if label is Label.AMBIGUOUS and block.place.block_tag == "p"
            else label
        )
        for block, label in zip(blocks, labels, strict=True)
    ]


def _find_nearest_classified(labels: list[Label], step: int) -> list[int | None]:
    """Return the index of each block's previous (`step` 1) or next (-1) good or bad block."""
    nearest = [None] * len(labels)
    last_classified = None
    for index in range(len(labels))[::step]:
        nearest[index] = last_classified
        if labels[index] in (Label.GOOD, Label.BAD):
            last_classified = index
    return nearest


type Neighbour = tuple[Block, Label] | None


def _is_good_in_context(
    block: Block, before: Neighbour, after: Neighbour, is_adjacent: bool
) -> bool:
    """Classify a block from its neighbours, using the closer one in the DOM tree if they disagree.

    Within an article one good neighbour is enough, and the article boundary counts as good. The
    page boundary counts as bad. A subheading directly above a rejected block, such as a list of
    links, is also rejected.
    """
    context = block.place

    def vote(neighbour: Neighbour) -> tuple[int, bool]:
        if neighbour is None or neighbour[0].place.region < context.region:
            return 0, context.region != OUTSIDE
        return (
            len(commonprefix([context.path, neighbour[0].place.path])),
            neighbour[1] is Label.GOOD,
        )

    votes = vote(before), vote(after)
    if (
        is_adjacent
        and context.block_tag in HEADINGS
        and (votes[1][1] or context.block_tag != "h1")
    ):
        return votes[1][1]
    if context.region != OUTSIDE:
        return votes[0][1] or votes[1][1]
    return max(votes)[1]
