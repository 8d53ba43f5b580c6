"""Per-block features derived from a page's word counts and link densities.

Features cover increasingly wide context: the block itself, its two neighbours, the blocks in its
layout box, and its *branch*, the subtree of the page that contains it. They are measured relative
to the page's *core*, the container with the most body text. Tag, class and id hints are only extra
features, which the decision tree may override. A hint on an element that also contains the core
cannot distinguish a block from the core.
"""

import bisect
import itertools
from collections import Counter, defaultdict
from typing import NamedTuple

from maltmatch.llm.html_blocks import Block, Element, split_blocks

_HEADING_WEIGHTS = {"h1": 2, "h2": 1, "h3": 1, "h4": 1, "h5": 1, "h6": 1}

# This tag and class pair is too common for a match to be informative.
_PLAIN_STYLE = ("div", "")

# Weights for selecting the core: a title's bonus in words and the multiplier for its container,
# then the discounts for words under a boilerplate hint or outside any paragraph.
_TITLE_WORDS, _TITLE_FACTOR = 10, 2.0
_FURNITURE_DISCOUNT, _LOOSE_DISCOUNT = 0.75, 0.5


class BlockFeatures(NamedTuple):
    """Features of a block. Word counts exclude link text, except for the block and its neighbours."""

    words: float
    link_density: float
    previous_words: float
    previous_link_density: float
    next_words: float
    next_link_density: float
    # Word count of the blocks in the same layout box, and its ratio to the core's word count.
    box_words: float
    box_share: float
    branch_words: float
    branch_link_density: float
    branch_mean_words: float
    branch_share: float
    core_words: float
    # Share of the core's words before this block, and distance in blocks to the nearest core block.
    core_before: float
    core_gap: float
    # Number of layout levels to ascend from the core to reach the branch.
    core_distance: float
    # 2 for a title, 1 for a subheading: for this block, and the first block of the branch and core.
    heading: float
    branch_heading: float
    core_heading: float
    # Whether the branch has the same tag and class as the core's text.
    twin: float
    # Boilerplate scores of the block's ancestors: those in its branch, and those shared with the core.
    furniture: float
    shared_furniture: float
    # 1 inside the element that marks the core as an article, -1 outside it, 0 if there is none.
    marked: float


def extract_block_features(html: str) -> list[tuple[str, BlockFeatures]]:
    """Return the text and features of each block in page order. Runs in linear time."""
    blocks = split_blocks(html)
    if not blocks:
        return []
    core = _MainContent(blocks)
    positions = [core.place_of(block.element) for block in blocks]
    branches = [position.branch or index for index, position in enumerate(positions)]
    blocks_by_branch = defaultdict(list)
    words_by_box = Counter()
    for branch, block in zip(branches, blocks, strict=True):
        blocks_by_branch[branch].append(block)
        words_by_box[block.element.box] += block.unlinked_words
    branch_stats = {
        branch: _branch_features(members, core.words)
        for branch, members in blocks_by_branch.items()
    }

    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    return [
        (
            block.text,
            BlockFeatures(
                *padded_stats[index + 1],
                *padded_stats[index],
                *padded_stats[index + 2],
                box_words=words_by_box[block.element.box],
                box_share=words_by_box[block.element.box] / max(core.words, 1),
                **branch_stats[branch],
                **core.seen_from(index),
                core_distance=position.distance,
                heading=_heading(block),
                twin=position.twin,
                furniture=core.place_of(block.holder).furniture,
                shared_furniture=position.shared_furniture,
                marked=position.marked,
            ),
        )
        for index, (block, position, branch) in enumerate(
            zip(blocks, positions, branches, strict=True)
        )
    ]


def _heading(block: Block) -> int:
    return _HEADING_WEIGHTS.get(block.element.tag, 0)


def _branch_features(blocks: list[Block], core_words: float) -> dict[str, float]:
    words = sum(block.unlinked_words for block in blocks)
    return {
        "branch_words": words,
        "branch_link_density": 1 - words / sum(block.words for block in blocks),
        "branch_mean_words": words
        / max(sum(not _heading(block) for block in blocks), 1),
        "branch_share": words / max(core_words, 1),
        "branch_heading": _heading(blocks[0]),
    }


class _ElementPosition(NamedTuple):
    """An element's position relative to the core. The core and its ancestors have no ``branch``."""

    distance: int
    shared_furniture: float
    marked: int
    # The tag and class that a branch starting here must have to match the core's text.
    usual_style: tuple[str, str]
    branch: Element | None = None
    twin: bool = False
    furniture: float = 0.0


class _MainContent:
    def __init__(self, blocks: list[Block]):
        containers = _find_containers(blocks)
        main_container = _find_main_container(blocks, containers)
        self._indexes = [
            index
            for index, container in enumerate(containers)
            if container is main_container
        ]
        core_blocks = [blocks[index] for index in self._indexes]
        self._running = [
            0,
            *itertools.accumulate(block.unlinked_words for block in core_blocks),
        ]
        self._heading = _heading(core_blocks[0])
        self.words = self._running[-1]

        path = list(main_container.ancestry())
        longest_element = max(
            core_blocks, key=lambda block: block.unlinked_words
        ).element
        article_level = next(
            (level for level, node in enumerate(path) if node.marks_article), None
        )
        shared_scores = list(
            itertools.accumulate((node.furniture for node in reversed(path)), max)
        )[::-1]
        self._places, distance = {}, 0
        for level, (inner, outer) in enumerate(
            itertools.pairwise([longest_element, *path])
        ):
            # An element with no more blocks than its child is only a wrapper and adds no distance.
            distance += level > 0 and outer.n_blocks > inner.n_blocks
            marked = 0 if article_level is None else 1 if level <= article_level else -1
            self._places[outer] = _ElementPosition(
                distance, shared_scores[level], marked, inner.style
            )

    def place_of(self, element: Element) -> _ElementPosition:
        uncached = itertools.takewhile(
            lambda node: node not in self._places, element.ancestry()
        )
        for node in reversed(list(uncached)):
            position = self._places[node.parent]
            if position.branch is None:
                same_style = (
                    node.style == position.usual_style and node.style != _PLAIN_STYLE
                )
                position = position._replace(branch=node, twin=same_style)
            if node.furniture > position.furniture:
                position = position._replace(furniture=node.furniture)
            self._places[node] = position
        return self._places[element]

    def seen_from(self, index: int) -> dict[str, float]:
        n_before = bisect.bisect_left(self._indexes, index)
        nearest = self._indexes[max(n_before - 1, 0) : n_before + 1]
        return {
            "core_words": self.words,
            "core_before": self._running[n_before] / max(self.words, 1),
            "core_gap": min(abs(index - core_index) for core_index in nearest),
            "core_heading": self._heading,
        }


def _find_containers(blocks: list[Block]) -> list[Element]:
    """Return each block's container, treating an element with a single block as a paragraph."""
    elements = [block.element for block in blocks]
    return [
        (node if node.n_blocks > 1 or not node.parent else node.parent).container
        for node in elements
    ]


def _find_main_container(blocks: list[Block], containers: list[Element]) -> Element:
    weights, titled = Counter(), set()
    for block, container in zip(blocks, containers, strict=True):
        is_title = _heading(block) == 2 and block.link_density < 1
        weight = block.unlinked_words + _TITLE_WORDS * is_title
        weight *= (1 - _FURNITURE_DISCOUNT) ** block.holder.furniture_depth
        weights[container] += weight * (1 - _LOOSE_DISCOUNT * block.element.is_box)
        if is_title:
            titled.add(container)
    return max(
        weights,
        key=lambda node: weights[node] * (_TITLE_FACTOR if node in titled else 1),
    )
