"""Main text extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Main content tends to share a few root-to-leaf tag paths with long, punctuated text. Text length
and punctuation are aggregated per path, and the totals and their ratios are fused into one score.
Smoothing propagates that score through the tree, which boosts the headings, lists and tables
between an article's paragraphs. Blocks that reach a threshold are selected as content.

Ratios cannot distinguish an article from other prose, such as comments or notices, so paths are
also weighted by the semantic roles of their ancestors and by the position of the headline. Comment
threads after the article are removed regardless of their length.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebreaker.llm.html_blocks import HEADINGS, Block, Element, parse_page
from ratebreaker.storage.shipping import ship_library

# Tags, and keywords in class names, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog discussion foot footer hidden menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply respond share sharing side sidebar
    social sponsor sponsored subscribe widget""".split()
)
_HEADER_WORDS = frozenset({"header", "masthead"})
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_COMMENT_TAGS = frozenset({"article", "div", "li"})
_MAX_BYLINE_LENGTH = 60
_THREAD_TITLE = re.compile(
    r"(\d+ |readers?'? )?(comments?|responses|replies)( \(\d+\))?:?", re.I
)
_AUTHOR_PREFIX = re.compile(r"[^.,!?:]{1,40}(?=: )")
_CONTAINER_TAGS = frozenset({"article", "center", "div", "form"})
_ARTICLE_CONTENT_TAGS = HEADINGS | frozenset(
    "blockquote dl figure ol pre table ul".split()
)
_PUNCTUATION = ".,;:!?。，、！？"

# Score multipliers: for a path outside the article or headline region, for a non-leading path,
# for propagation from child to parent, and for propagation into a generic container.
_ELSEWHERE = 0.1
_NOT_FIRST = 0.4
_OUTWARD = 0.3
_INTO_BOX = 0.4


def with_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add a `text` column by applying `extract_main_text` to `html`, without a shuffle.

    Null, empty and content-free pages yield an empty string. Duplicate rows and other columns are
    preserved; an existing `text` column is overwritten.
    """
    ship_library(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py() or "", threshold) for page in html),
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the text of the blocks that score at least `threshold` times the best score.

    Blocks are joined by blank lines in document order. All tied paths are included. Blocks with
    high link density are dropped unless they are headings.
    """
    page = parse_page(html)
    tree = _PageTree(page.elements)
    blocks = _remove_boilerplate(tree, page.blocks)
    blocks = [
        b for b in blocks if b.linked < 0.8 * len(b.text) or tree.tag(b) in HEADINGS
    ]
    if not blocks:
        return ""
    comment_indices = _find_comment_threads(tree, blocks)
    blocks = [block for i, block in enumerate(blocks) if i not in comment_indices]
    headline_idx = _find_headline(tree, blocks)
    priors = _compute_element_priors(
        tree, blocks[headline_idx : min(comment_indices, default=None)]
    )
    scores = _smooth_scores(
        tree, blocks, _score_tag_paths(tree, blocks, headline_idx, priors)
    )
    if _has_standfirst(tree, blocks[headline_idx:]):
        scores[headline_idx + 1] = 1
    selected = [i for i, score in enumerate(scores) if score >= threshold]
    # A trailing subheading belongs to the content after the article.
    if (
        selected[1:]
        and tree.tag(blocks[selected[-1]]) in HEADINGS
        and blocks[selected[-1] + 1 :]
    ):
        selected.pop()
    if selected and not any(tree.tag(blocks[i]) == "h1" for i in selected):
        selected[:0] = [i for i in range(selected[0]) if tree.tag(blocks[i]) == "h1"][
            -1:
        ]
    return "\n\n".join(blocks[i].text for i in selected)


class _PageTree:
    """A page's element tree, traversed in linear passes to support any nesting depth."""

    def __init__(self, elements: list[Element]) -> None:
        self.elements = elements
        self.edges = [
            (element.parent, child) for child, element in enumerate(elements)
        ][1:]
        self.path_of, path_ids = [0] * len(elements), {}
        for parent, child in self.edges:
            path_key = (
                self.path_of[parent],
                elements[child].tag,
                _tokenize_names(elements[child].classes),
            )
            self.path_of[child] = path_ids.setdefault(path_key, len(path_ids) + 1)

    def tag(self, block: Block) -> str:
        return self.elements[block.element].tag

    def path(self, block: Block) -> int:
        return self.path_of[block.element]

    def parent(self, block: Block) -> int:
        return self.elements[block.element].parent

    def spans(self, blocks: Sequence[Block]) -> list[range]:
        """Return the range of block indices that each element contains."""
        starts = [len(blocks)] * len(self.elements)
        stops = [0] * len(self.elements)
        for i, block in enumerate(blocks):
            starts[block.element] = min(starts[block.element], i)
            stops[block.element] = i + 1
        for parent, child in reversed(self.edges):
            starts[parent] = min(starts[parent], starts[child])
            stops[parent] = max(stops[parent], stops[child])
        return list(map(range, starts, stops))

    def containers(self, blocks: Sequence[Block]) -> list[int]:
        """Return each block's nearest container with other text, skipping sections with no h1."""
        lengths = self.text_lengths(blocks)
        ancestors = [0] * len(self.elements)
        h1_counts = self.totals([element.tag == "h1" for element in self.elements])
        for parent, child in self.edges:
            is_section = (
                self.elements[parent].tag == "section" and not h1_counts[parent]
            )
            is_wrapper = is_section or lengths[parent] == lengths[child]
            ancestors[child] = ancestors[parent] if is_wrapper else parent
        is_only_text = [
            lengths[block.element] == len(block.text) - block.linked for block in blocks
        ]
        return [
            ancestors[b.element] if is_only else b.element
            for b, is_only in zip(blocks, is_only_text)
        ]

    def within(self, *tags: str) -> list[bool]:
        """Return whether each element or any of its ancestors has one of `tags`."""
        return self.inside([element.tag in tags for element in self.elements])

    def inside(self, flags: list[bool]) -> list[bool]:
        """Propagate true flags to all descendants in place and return `flags`."""
        for parent, child in self.edges:
            flags[child] = flags[child] or flags[parent]
        return flags

    def totals(self, values: list[int]) -> list[int]:
        """Sum `values` over each element's subtree in place and return them."""
        for parent, child in reversed(self.edges):
            values[parent] += values[child]
        return values

    def text_lengths(self, blocks: Sequence[Block]) -> list[int]:
        lengths = [0] * len(self.elements)
        for block in blocks:
            lengths[block.element] += len(block.text) - block.linked
        return self.totals(lengths)


@lru_cache(maxsize=10_000)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", names))


def _remove_boilerplate(tree: _PageTree, blocks: list[Block]) -> list[Block]:
    """Drop blocks in menus, notices and other boilerplate. In headers, keep only headlines."""
    lengths = tree.text_lengths(blocks)
    landmark_counts = tree.totals(
        [element.tag in ("h1", "main") for element in tree.elements]
    )
    article_counts = tree.totals(
        [element.tag == "article" for element in tree.elements]
    )
    in_article = tree.within("article", "main")
    headline_counts = tree.totals(
        [e.tag == "h1" and inside for e, inside in zip(tree.elements, in_article)]
    )
    in_boilerplate, in_header, in_content = [], [], []
    for i, element in enumerate(tree.elements):
        words = _tokenize_names(element.names)
        # A form or a class such as "with-sidebar" may wrap the whole page.
        has_article = (
            landmark_counts[i]
            or not landmark_counts[0]
            and 0 < article_counts[i] == article_counts[0]
        )
        is_component = not (has_article and 4 * lengths[i] > lengths[0])
        has_boilerplate_hint = element.tag == "form" or bool(words & _BOILERPLATE_WORDS)
        is_aside = has_boilerplate_hint and is_component and not headline_counts[i]
        in_boilerplate.append(element.tag in _BOILERPLATE_TAGS or is_aside)
        in_header.append(
            element.tag == "header" or bool(words & _HEADER_WORDS) and is_component
        )
        in_content.append(in_article[i] or bool(words & _ARTICLE_WORDS))
    in_boilerplate, in_header, in_content = map(
        tree.inside, (in_boilerplate, in_header, in_content)
    )

    def should_keep(block: Block) -> bool:
        is_headline = in_content[block.element] and tree.tag(block) in HEADINGS
        return not in_boilerplate[block.element] and (
            is_headline or not in_header[block.element]
        )

    return list(filter(should_keep, blocks))


def _find_comment_threads(tree: _PageTree, blocks: list[Block]) -> set[int]:
    """Return the indices of the blocks in comment threads after the article.

    A thread extends to the end of its parent element. It is detected by its title, or by two or
    more consecutive comments that have either a byline or varying author-name prefixes.
    """
    after_headline = blocks[_find_headline(tree, blocks) + 1 :]
    lead = next((b for b in after_headline if tree.tag(b) not in HEADINGS), None)
    if lead is None:
        return set()
    spans = tree.spans(blocks)
    lead_parent = tree.parent(lead)
    article_end = max(
        i for i in spans[lead_parent] if tree.path(blocks[i]) == tree.path(lead)
    )

    def has_byline(byline: Block, body: Block, parent: int) -> bool:
        outline_tags = HEADINGS if parent == lead_parent else {"h1", "h2", "h3"}
        is_outline = (
            tree.tag(byline) in outline_tags | {"figcaption"} or tree.tag(body) == "li"
        )
        return (
            _is_byline(byline)
            and not is_outline
            and tree.path(byline) != tree.path(body)
        )

    comment_spans = defaultdict(list)
    authors = defaultdict(set)
    thread_starts = {}
    for parent, child in tree.edges:
        if not (span := spans[child]) or span[0] <= article_end:
            continue
        tag = tree.elements[child].tag
        first = blocks[span[0]]
        last = blocks[span[-1]]
        ends_with_byline = (
            tree.tag(first) == "p"
            and parent != lead_parent
            and has_byline(last, first, parent)
        )
        if tag in HEADINGS and _THREAD_TITLE.fullmatch(first.text):
            thread_starts.setdefault(parent, span.start)
        elif tag in _COMMENT_TAGS and (
            has_byline(first, last, parent) or ends_with_byline
        ):
            comment_spans[parent].append(span)
            authors[parent].add(child)
        elif (
            tag == "p"
            and parent != lead_parent
            and (author_match := _AUTHOR_PREFIX.match(first.text))
        ):
            comment_spans[parent].append(span)
            authors[parent].add(author_match[0])
    for parent, comments in comment_spans.items():
        start = comments[0].start
        is_contiguous_to_end = sum(map(len, comments)) == spans[parent].stop - start
        if is_contiguous_to_end and 1 < len(comments) < 2 * len(authors[parent]):
            thread_starts.setdefault(
                parent, start - (tree.tag(blocks[start - 1]) in HEADINGS)
            )

    comment_indices, max_stop = set(), 0
    for start, stop in sorted(
        (start, spans[parent].stop) for parent, start in thread_starts.items()
    ):
        comment_indices.update(range(max(start, max_stop), stop))
        max_stop = max(max_stop, stop)
    return comment_indices


def _is_byline(block: Block) -> bool:
    return len(block.text) <= _MAX_BYLINE_LENGTH and block.text[-1] not in ".!?。！？"


def _has_standfirst(tree: _PageTree, article: list[Block]) -> bool:
    """Return whether the headline, `article[0]`, is followed by a sibling intro paragraph."""
    if len(article) < 2 or tree.tag(article[1]) != "p":
        return False
    return tree.parent(article[0]) == tree.parent(article[1]) and not _is_byline(
        article[1]
    )


def _has_separate_body(tree: _PageTree, article: list[Block]) -> bool:
    """Return whether a standfirst is immediately followed by paragraphs in another element."""
    text_blocks = [block for block in article if tree.tag(block) not in HEADINGS]
    if (
        len(text_blocks) < 3
        or not _has_standfirst(tree, article)
        or tree.tag(article[2]) != "p"
    ):
        return False
    return (
        tree.parent(text_blocks[0])
        != tree.parent(text_blocks[1])
        == tree.parent(text_blocks[2])
    )


def _score_tag_paths(
    tree: _PageTree, blocks: list[Block], headline_idx: int, priors: list[float]
) -> list[float]:
    """Return the fused score of each block's tag path, normalized by the maximum score."""
    paths = [(tree.path(block), priors[block.element]) for block in blocks]
    lengths = Counter()
    punctuation_counts = Counter()
    containers = defaultdict(set)
    for path, block, container in zip(paths, blocks, tree.containers(blocks)):
        lengths[path] += len(block.text) - block.linked
        punctuation_counts[path] += sum(map(block.text.count, _PUNCTUATION))
        containers[path].add(container)

    def compute_fused_score(path: tuple[int, float]) -> float:
        totals = lengths[path] * (1 + punctuation_counts[path])
        ratios = totals / len(containers[path]) ** 2
        return totals**0.125 * ratios**0.375 * path[1]

    path_scores = {path: compute_fused_score(path) for path in lengths}
    in_article = tree.within("article")
    continuation_flags = [
        in_article[b.element] and len(containers[path]) == 1
        for b, path in zip(blocks, paths)
    ]

    # An article starts right after its headline. Penalize later paths, which may be comments.
    min_lead_score = max(path_scores.values()) / 4
    body_paths = paths[
        headline_idx + 1 + _has_separate_body(tree, blocks[headline_idx:]) :
    ]
    lead_path = next(
        (path for path in body_paths if path_scores[path] >= min_lead_score), None
    )
    scores = [
        path_scores[path]
        * (1 if lead_path in (None, path) or is_continuation else _NOT_FIRST)
        for path, is_continuation in zip(paths, continuation_flags)
    ]
    max_score = max(scores) or 1
    return [score / max_score for score in scores]


def _find_headline(tree: _PageTree, blocks: list[Block]) -> int:
    """Return the index of the h1 followed by the most text, preferring one inside an article.

    Without an h1, fall back to the h2 if there is exactly one, and otherwise to `len(blocks)`.
    """
    in_article = tree.within("article", "main")
    h1_indices, h2_indices = (
        [i for i, b in enumerate(blocks) if tree.tag(b) == h] for h in ("h1", "h2")
    )
    candidates = h2_indices if not h1_indices and len(h2_indices) == 1 else h1_indices
    rank_keys = {
        i: (in_article[blocks[i].element], sum(len(b.text) for b in blocks[i:end]))
        for i, end in pairwise([*candidates, len(blocks)])
    }
    return max(rank_keys, key=rank_keys.get, default=len(blocks))


def _compute_element_priors(tree: _PageTree, article: list[Block]) -> list[float]:
    """Return a weight per element, penalizing those outside the article or the headline region.

    `article` holds the blocks from the headline to the first comment thread. The headline region
    is the smallest element enclosing the headline that contains a significant share of their text.
    """
    in_article = tree.within("article", "main")
    text_blocks = [block for block in article if tree.tag(block) not in HEADINGS]
    lengths = tree.text_lengths(text_blocks[_has_separate_body(tree, article) :])
    region = article[0].element if article else 0
    while (
        region
        and tree.elements[region].tag != "article"
        and 8 * lengths[region] <= lengths[0]
    ):
        region = tree.elements[region].parent
    near_headline = tree.inside([i == region for i in range(len(tree.elements))])
    return [
        _ELSEWHERE ** (2 - inside - near)
        for inside, near in zip(in_article, near_headline)
    ]


def _flag_containers(
    tree: _PageTree, blocks: list[Block], in_article: list[bool]
) -> list[bool]:
    """Flag generic containers, excluding titled sections that repeat within an article."""
    is_container = [element.tag in _CONTAINER_TAGS for element in tree.elements]
    sections_by_path = defaultdict(list)
    for i, (element, span) in enumerate(zip(tree.elements, tree.spans(blocks))):
        if element.tag == "div" and in_article[i] and len(span) > 1:
            if tree.tag(blocks[span[0]]) in HEADINGS and not blocks[span[0]].linked:
                sections_by_path[tree.path_of[i]].append(i)
    for sections in sections_by_path.values():
        for i in sections:
            is_container[i] = len(sections) == 1
    return is_container


def _smooth_scores(
    tree: _PageTree, blocks: list[Block], scores: list[float]
) -> list[float]:
    """Propagate scores through the tree with decay and return the maximum reaching each block."""
    elements = tree.elements
    lengths = tree.text_lengths(blocks)
    in_article = tree.within("article")
    is_container = _flag_containers(tree, blocks, in_article)
    smoothed = [0.0] * len(elements)
    for block, score, container in zip(blocks, scores, tree.containers(blocks)):
        smoothed[block.element] = max(smoothed[block.element], score)
        if tree.tag(block) not in HEADINGS:
            smoothed[container] = max(smoothed[container], score)
    for parent, child in reversed(tree.edges):
        tag = elements[child].tag
        is_only_child = lengths[child] == lengths[parent]
        is_container[parent] &= not (is_only_child and tag in _ARTICLE_CONTENT_TAGS)
        skip_decay = (
            is_only_child
            or in_article[parent]
            or tag in ("blockquote", "dl", "ol", "ul")
        )
        smoothed[parent] = max(
            smoothed[parent], smoothed[child] * (1 if skip_decay else _OUTWARD)
        )
    for parent, child in tree.edges:
        smoothed[child] = max(
            smoothed[child],
            smoothed[parent] * (_INTO_BOX if is_container[child] else 1),
        )
    return [smoothed[block.element] for block in blocks]
