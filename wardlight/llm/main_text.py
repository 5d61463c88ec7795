"""Extract the main text of a web page by scoring its DOM tree.

Each paragraph is scored by its length and comma count, and the score propagates to its ancestors with decaying weights.
A container's score is discounted by its link density. The article consists of the highest-scoring container and any
siblings that continue it.

A boilerplate-like class or id heavily penalizes the paragraphs under it but does not exclude them outright, because
sites also wrap articles in `widget` and `content-sidebar-wrap`. If the paragraphs under such labels still outscore all
others, those labels are ignored for this page. Elements with any other boilerplate label are removed.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import cache, cached_property
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import map_texts
from wardlight.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    Element,
    inline_text,
    parse,
    iter_text_blocks,
)

_NON_CONTENT_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer head iframe menu nav noscript object script select style svg
    template textarea title video""".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search".split()
)
# Words in a class or id that indicate boilerplate. See _CONTENT_WORDS for those that indicate content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright disclaimer discussion disqus foot footer gdpr masthead menu modal nav
    navbar navigation newsletter notice overlay pager pagination popup promo recommended related replies reply respond
    responses share sharing side sidebar signup skip social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# A boilerplate word with a position prefix or type suffix, such as leftsidebar or cookiebar.
_COMPOUND_BOILERPLATE_WORD = re.compile(
    f"(?:bottom|left|main|page|right|site|top|user)?({'|'.join(sorted(_BOILERPLATE_WORDS, reverse=True))})"
    "(?:area|bar|block|box|buttons|bygoogle|container|form|links|list|posts|section|slot|unit|wrap|wrapper)?"
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond responses".split()
)
_CONTAINER_WORDS = frozenset(
    "area block box container item list section thread wrap wrapper".split()
)
# Page-level boilerplate that surrounds the content.
_NAVIGATION_WORDS = frozenset("footer menu nav navbar navigation".split())
_ADVERT_LABELS = frozenset("ad ads advertisement advertisements sponsored".split())
_ADVERT_ATTRIBUTES = frozenset(
    "data-ad data-ad-client data-ad-slot data-ad-unit".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Modifier classes such as has-sidebar or tag-cookies do not identify an element's role.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
# Boilerplate words that are also common in section titles, such as "Side effects" or "Related work".
_AMBIGUOUS_WORDS = frozenset(
    "discussion foot related responses share sharing side social".split()
)
# A comment section heading, such as "Comments", "12 replies to ..." or "Leave a reply".
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:comments?|replies|responses?|thoughts?)(?: (?:on|to) [\"“].*)?|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_LABEL_ATTRIBUTES = ("class", "itemprop", "id")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_SUBHEADING_TAGS = HEADING_TAGS - {"h1"}
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption legend li p pre summary".split()
)
_TEXT_STRUCTURE_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
_COMMAS = ",،、，"
_SHORT_TEXT_CHARS = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
# Paragraph score multipliers for (a pure boilerplate label, a label mixed with other words).
# User comments can outscore any article, so comment labels are penalized far more heavily.
_LABEL_MULTIPLIERS = {"furniture": (0.15, 1 / 3), "readers": (0.0, 0.05)}
_MARKED_CONTENT_BOOST = 3
_MIN_PROSE_SCORE = 5
_MAX_BYLINE_CHARS = 60
_SIBLING_SCORE_RATIO = 0.2
_MAX_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def _split_name(name: str) -> set[str]:
    parts = map(str.lower, _NAME_PART.findall(name))
    return {
        (
            compound[1]
            if (compound := _COMPOUND_BOILERPLATE_WORD.fullmatch(part))
            else part
        )
        for part in parts
    }


def _heading_text(element: Element) -> str:
    """Return the text of the element if it is a heading, otherwise that of its leading heading, if any."""
    if element.tag not in HEADING_TAGS:
        element = next(
            (
                child
                for child in element.children
                if not isinstance(child, str) or child.strip()
            ),
            "",
        )
    return (
        inline_text(element)
        if not isinstance(element, str) and element.tag in HEADING_TAGS
        else ""
    )


def _label_words(element: Element) -> dict[str, set[str]]:
    """Map each class, microdata property and id to its words, ignoring ambiguous words in heading anchor ids."""
    if element.attributes.keys().isdisjoint(_LABEL_ATTRIBUTES):
        return {}
    classes, itemprop, element_id = (
        element.attributes.get(name) or "" for name in _LABEL_ATTRIBUTES
    )
    id_words = _split_name(_MODIFIER_CLASS.sub("", element_id)) if element_id else set()
    if id_words & _BOILERPLATE_WORDS and id_words == _split_name(
        _heading_text(element)
    ):
        is_section = element.tag in HEADING_TAGS or _has_child(element, ("p",))
        id_words -= _AMBIGUOUS_WORDS if is_section else set()
    labels = {element_id: id_words} | {
        label: _split_name(label)
        for label in _MODIFIER_CLASS.sub("", f"{classes} {itemprop}").split()
    }
    return {label: words for label, words in labels.items() if words}


def _label_multiplier(words: set[str], has_content_label: bool) -> float:
    """Return the score multiplier for a boilerplate label. A content label alongside it can reduce the penalty."""
    is_pure = words <= _BOILERPLATE_WORDS | _CONTAINER_WORDS | _CONTENT_WORDS
    is_comment = words & _COMMENT_WORDS and (is_pure or not has_content_label)
    pure_multiplier, mixed_multiplier = _LABEL_MULTIPLIERS[
        "readers" if is_comment else "furniture"
    ]
    return pure_multiplier if is_pure else mixed_multiplier


def _score_text(text: str) -> float:
    return (1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)) * min(
        len(text) / _SHORT_TEXT_CHARS, 1
    ) ** 2


def _is_comment_section(element: Element) -> bool:
    return element.tag in ("div", "section") and bool(
        _COMMENTS_HEADING.fullmatch(_heading_text(element))
    )


def _iter_unwrapped_comments(parent: Element) -> Iterator[Element]:
    """Yield the children that form a comment section with no wrapper element.

    The section starts at a comments heading followed by a container or list, and ends before the next heading of the
    same or a higher level.
    """
    children = _child_elements(parent)
    section_heading_tag = None
    for child, next_child in zip(children, [*children[1:], None], strict=False):
        if child.tag in HEADING_TAGS and not (
            section_heading_tag and child.tag > section_heading_tag
        ):
            precedes_container = next_child and next_child.tag in (
                "article",
                "div",
                "form",
                "ol",
                "section",
                "ul",
            )
            section_heading_tag = (
                child.tag
                if precedes_container
                and _COMMENTS_HEADING.fullmatch(inline_text(child))
                else None
            )
        if section_heading_tag:
            yield child


def _is_landmark(element: Element) -> bool:
    return element.tag in ("article", "main") or element.attributes.get("role") in (
        "article",
        "main",
    )


def _is_non_content(element: Element) -> bool:
    """Return whether the element is hidden, an advert, or has a non-content tag or role.

    Attributes on `html` and `body` are ignored, since a whole page is only hidden until its scripts have run.
    """
    attributes = {} if element.tag in ("html", "body") else element.attributes
    return (
        element.tag in _NON_CONTENT_TAGS
        or bool(attributes)
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or attributes.get("role") in _BOILERPLATE_ROLES
            or (attributes.get("aria-label") or "").lower() in _ADVERT_LABELS
            or not _ADVERT_ATTRIBUTES.isdisjoint(attributes)
            or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
        )
    )


def _child_elements(parent: Element) -> list[Element]:
    return [child for child in parent.children if not isinstance(child, str)]


def _has_child(element: Element, tags: Container[str]) -> bool:
    return any(
        not isinstance(child, str) and child.tag in tags for child in element.children
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


class _ScoredPage:
    """A parsed page with its boilerplate marked as skipped and its containers scored."""

    def __init__(self, html: str):
        self.elements = parse(html)
        self.root = self.elements[0]
        self.labels = {element: _label_words(element) for element in self.elements}
        self.names = {
            element: set().union(*labels.values())
            for element, labels in self.labels.items()
        }
        self.has_child = cache(_has_child)
        self.skipped = {
            element for element in self.elements if _is_non_content(element)
        }
        for parent in {
            element.parent
            for element in self.elements
            if element.tag in _SUBHEADING_TAGS
        }:
            self.skipped.update(_iter_unwrapped_comments(parent))
        self.doubts: dict[Element, dict[str, float]] = {}
        self.in_article: set[Element] = set()
        self._read_markup()
        self.trust = {None: 1.0}
        self._skip_doubted()

        self.length, self.linked, self.points, self.own_points = (
            Counter() for _ in range(4)
        )
        for block, text, link_chars in iter_text_blocks(self.root, self.skipped):
            self._credit(block, text, link_chars)
        for element in reversed(self.elements):
            if element in self.length:
                self.length[element.parent] += self.length[element]
                self.linked[element.parent] += self.linked[element]

    @cached_property
    def _framed(self) -> set[Element]:
        """The elements that contain navigation or a footer."""
        nav_ancestors = set()
        for element in reversed(self.elements):
            if (
                element in nav_ancestors
                or element.tag in _NAVIGATION_WORDS
                or self.names[element] & _NAVIGATION_WORDS
            ):
                nav_ancestors.add(element.parent)
        return nav_ancestors

    def _wraps_page(self, form: Element, text_lengths: Counter) -> bool:
        """Return whether a form wraps the whole page, as on some sites.

        Such a form contains either all of the text, or most of it along with navigation or a footer.
        """
        return (
            text_lengths[form] == text_lengths[self.root]
            or 2 * text_lengths[form] > text_lengths[self.root]
            and form in self._framed
        )

    def _read_markup(self) -> None:
        """Skip forms, headers and comment sections, and record boilerplate label penalties in `doubts`.

        Wrappers are exempt: elements that contain the main element, an article with a headline, or a headline and most
        of the page's text. Labels inside a sentence or code apply to only a few words, so they are ignored unless they
        mark an advert. An article nested in one with its own headline and paragraphs is treated as a comment.
        """
        text_lengths, has_text = Counter(), set()
        has_headline, wrappers, in_landmark, in_headlined_article, inline_elements = (
            set() for _ in range(5)
        )
        for element in reversed(self.elements):
            if element not in self.skipped:
                own_length = sum(
                    len(child.strip())
                    for child in element.children
                    if isinstance(child, str)
                )
                if own_length or element.tag in ("code", "pre"):
                    has_text.add(element)
                text_lengths[element] += own_length
                text_lengths[element.parent] += text_lengths[element]
                if element in has_headline or element.tag == "h1":
                    has_headline.update((element, element.parent))
                if (
                    element in wrappers
                    or element.tag == "main"
                    or _is_landmark(element)
                    and element in has_headline
                ):
                    wrappers.update((element, element.parent))
        for element in self.elements:
            parent, labels = element.parent, self.labels[element]
            if parent in self.skipped:
                self.skipped.add(element)
                continue
            if element.tag not in BLOCK_TAGS and (
                parent in inline_elements or parent in has_text
            ):
                inline_elements.add(element)
                labels = {
                    label: words
                    for label, words in labels.items()
                    if words <= _ADVERT_LABELS
                }
            if _is_landmark(element) or parent in in_landmark:
                in_landmark.add(element)
            if element.tag == "article" or parent in self.in_article:
                self.in_article.add(element)
            if (
                parent in in_headlined_article
                or element.tag == "article"
                and element in has_headline
                and _has_child(element, ("p",))
            ):
                in_headlined_article.add(element)
            is_main_container = (
                element in has_headline
                and 2 * text_lengths[element] > text_lengths[self.root]
                and element.tag != "header"
            )
            if (
                is_main_container
                or element in wrappers
                or element.tag in ("html", "body")
            ):
                continue
            is_form = element.tag == "form" and not self._wraps_page(
                element, text_lengths
            )
            label_words = set().union(*labels.values())
            if (
                is_form
                or element.tag == "article"
                and parent in in_headlined_article
                or _is_comment_section(element)
            ):
                self.skipped.add(element)
            elif label_words & _BOILERPLATE_WORDS:
                has_content_label = any(
                    words <= _CONTENT_WORDS for words in labels.values()
                )
                boilerplate_labels = (
                    label for label in labels if labels[label] & _BOILERPLATE_WORDS
                )
                self.doubts[element] = {
                    label: _label_multiplier(labels[label], has_content_label)
                    for label in boilerplate_labels
                }
            elif (
                element.tag == "header"
                or "header" in label_words
                and element.tag not in HEADING_TAGS
            ):
                self._skip_header(
                    element,
                    keep_headings=element in in_landmark
                    or bool(label_words & _CONTENT_WORDS - {"main"}),
                )

    def _skip_header(self, header: Element, keep_headings: bool) -> None:
        """Skip a header, or reduce it to its headings when they belong to the article."""
        if keep_headings:
            blocks = iter_text_blocks(header, self.skipped)
            header.children = list(
                dict.fromkeys(
                    block for block, _, _ in blocks if block.tag in HEADING_TAGS
                )
            )
        else:
            self.skipped.add(header)

    def _skip_doubted(self) -> None:
        """Skip elements with boilerplate labels, except for labels that wrap the best paragraphs after penalties.

        Paragraphs are grouped by the labels of their nearest penalized element. A paragraph gets a score boost if it
        is marked as content or has a sibling heading.
        """
        nearest_penalized = {None: None}
        marked_content = set()
        for element in self.elements:
            multipliers = self.doubts.get(element, {})
            nearest_penalized[element] = (
                element if multipliers else nearest_penalized[element.parent]
            )
            self.trust[element] = min(
                [self.trust[element.parent], *multipliers.values()]
            )
            if (
                element.parent in marked_content
                or _is_landmark(element)
                or self.names[element] & _CONTENT_WORDS
            ):
                marked_content.add(element)
        block_scores = defaultdict(Counter)
        group_scores = Counter()
        penalized_inline = {
            node
            for node in self.doubts
            if node.tag not in BLOCK_TAGS and not self.has_child(node, BLOCK_TAGS)
        }
        for block, text, link_chars in (
            iter_text_blocks(self.root, self.skipped | penalized_inline)
            if self.doubts
            else ()
        ):
            is_boosted = (
                block in marked_content
                or block.parent
                and self.has_child(block.parent, HEADING_TAGS)
            )
            score = (
                _score_text(text)
                * (1 - link_chars / len(text))
                * (_MARKED_CONTENT_BOOST if is_boosted else 1)
            )
            if block.tag not in HEADING_TAGS:
                group = frozenset(self.doubts.get(nearest_penalized[block], ()))
                block_scores[group][block] += score
                group_scores[group] += score * self.trust[block]
        best_group = max(group_scores, key=group_scores.__getitem__, default=None)
        is_article = (
            group_scores[best_group]
            and block_scores[best_group].total() >= _MIN_PROSE_SCORE
        )
        wrappers = (
            _iter_self_and_ancestors(
                max(block_scores[best_group], key=block_scores[best_group].get)
            )
            if is_article
            else ()
        )
        allowed_prefixes = tuple(
            {
                f"{label}-"
                for wrapper in wrappers
                for label in self.doubts.get(wrapper, ())
            }
        )
        for element, multipliers in self.doubts.items():
            if not all(
                f"{label}-".startswith(allowed_prefixes) for label in multipliers
            ):
                self.skipped.add(element)

    def _credit(self, block: Element, text: str, link_chars: int) -> None:
        self.length[block] += len(text)
        self.linked[block] += link_chars
        score = _score_text(text) * min(_MARKED_CONTENT_BOOST * self.trust[block], 1)
        # Treat an element that contains a single text block as a paragraph, regardless of its tag.
        is_paragraph = block.tag in _PARAGRAPH_TAGS or not (
            _is_landmark(block) or self.has_child(block, BLOCK_TAGS)
        )
        container = block.parent if is_paragraph and block.parent else block
        self.own_points[container] += score
        for weight, ancestor in zip(
            _ANCESTOR_WEIGHTS, _iter_self_and_ancestors(container), strict=False
        ):
            self.points[ancestor] += weight * score

    def link_density(self, element: Element) -> float:
        return self.linked[element] / max(self.length[element], 1)

    def score(self, element: Element) -> float:
        """Score a container. Paragraphs next to the headline count double, and content markup adds a bonus."""
        score = self.points[element] + self.own_points[element] * self.has_child(
            element, ("h1",)
        )
        if _is_landmark(element):
            score += _CONTENT_BONUS
        elif self.names[element] & _CONTENT_WORDS:
            score += min(_CONTENT_BONUS, 5 * score)
        return score * (1 - self.link_density(element))

    def article(self) -> Element:
        """Return the highest-scoring container, expanded to its enclosing article or merged with related siblings."""
        best = max(self.points, key=self.score, default=self.root)
        best = next(
            (
                ancestor
                for ancestor in _iter_self_and_ancestors(best)
                if ancestor.tag == "article"
            ),
            best,
        )
        while best.parent and (
            self.length[best.parent] == self.length[best]
            or best.tag in _TEXT_STRUCTURE_TAGS
        ):
            if _is_landmark(best):
                break
            best = best.parent
        if not best.parent:
            return best
        merged = Element("div", {}, None)
        siblings = best.parent.children
        best_index = siblings.index(best)
        core = self._core(best)
        merged.children = [
            child
            for i, child in enumerate(siblings)
            if i == best_index or self._continues(child, best, core, i < best_index)
        ]
        return merged

    def _core(self, element: Element) -> Element:
        """Return the innermost of a chain of nested wrappers that contain the same text."""
        while not self.own_points[element] and not _is_landmark(element):
            text_children = [
                child for child in _child_elements(element) if self.length[child]
            ]
            if len(text_children) != 1:
                break
            (element,) = text_children
        return element

    def _continues(
        self, sibling: Element | str, best: Element, core: Element, precedes: bool
    ) -> bool:
        """Return whether a sibling of the best container is part of the article.

        A landmark only accepts siblings with the same tag and class. A container with a headline also accepts content
        that follows it. Any other container accepts the surrounding prose. A sibling is scored on the paragraphs
        directly in its innermost wrapper, so lists of containers, such as comments or teasers, do not qualify.
        """
        is_nested = best.parent.tag not in ("html", "body")
        if isinstance(sibling, str):
            return not _is_landmark(best) and is_nested
        sibling_score = self.own_points[self._core(sibling)] * (
            1 - self.link_density(sibling)
        )
        is_high_scoring = sibling_score >= max(
            _SIBLING_SCORE_RATIO * self.points[core], 2
        )
        is_same_type = sibling.tag == best.tag and sibling.attributes.get(
            "class"
        ) == best.attributes.get("class")
        is_content = bool(self.names[sibling] & _CONTENT_WORDS)
        if _is_landmark(best) or self.has_child(core, ("h1",)):
            is_continuation = not (_is_landmark(best) or precedes) and (
                is_content or is_nested and sibling_score >= _MIN_PROSE_SCORE
            )
            return (
                is_high_scoring
                and (is_same_type or is_continuation)
                and not self._is_teaser(sibling)
            )
        shares_labels = len(self.labels[sibling].keys() & self.labels[best].keys()) > 1
        has_similar_labels = (
            shares_labels
            or is_same_type
            and (best.tag == "section" or "class" in best.attributes)
        )
        is_lead = precedes and (
            sibling_score >= 2 and is_nested or _has_child(self._core(sibling), ("h1",))
        )
        is_article_part = (
            has_similar_labels or is_lead or is_content and sibling_score >= 2
        )
        is_prose = (
            is_article_part
            or sibling.tag in _PARAGRAPH_TAGS | _TEXT_STRUCTURE_TAGS | {"header"}
        )
        return self.link_density(sibling) < (
            2 * _MAX_PROSE_LINK_DENSITY
            if is_high_scoring
            else _MAX_PROSE_LINK_DENSITY if is_prose else 0
        )

    def _is_teaser(self, element: Element) -> bool:
        """Return whether the element is a teaser for another page: an article whose first heading is a link."""
        heading = next(
            (child for child in _child_elements(element) if child.tag in HEADING_TAGS),
            None,
        )
        return (
            element.tag == "article"
            and heading is not None
            and self.link_density(heading) > _MENU_LINK_DENSITY
        )

    def unnamed_furniture(self) -> set[Element]:
        """Find unlabeled boilerplate: link lists and comment threads. Anything in an `article` counts as content."""
        boilerplate = set()
        for element in self.elements:
            if (
                self.length[element]
                and element not in self.in_article
                and len(element.children) > 1
            ):
                if (
                    element.tag in ("div", "ol", "section", "ul")
                    and self.link_density(element) > _MENU_LINK_DENSITY
                ):
                    boilerplate.add(element)
                if _is_landmark(element) or self.has_child(element, ("h1",)):
                    boilerplate.update(self._closing_thread(element))
        return boilerplate

    def _closing_thread(self, article: Element) -> list[Element]:
        """Return an article's trailing comments: two or more siblings with the same tag and class and a byline each."""
        node = article
        while children := [
            child for child in _child_elements(node) if self.length[child]
        ]:
            node, signature = children[-1], (
                children[-1].tag,
                children[-1].attributes.get("class"),
            )
            matching = list(
                takewhile(
                    lambda child: (child.tag, child.attributes.get("class"))
                    == signature,
                    reversed(children),
                )
            )
            comments = (
                list(takewhile(self._is_signed, matching)) if len(matching) > 1 else []
            )
            if len(comments) > 1:
                return (
                    comments
                    if self.length[article]
                    - sum(self.length[comment] for comment in comments)
                    > 2 * _MAX_BYLINE_CHARS
                    else []
                )
            if _is_landmark(node) or self.has_child(node, ("h1",)):
                break
        return []

    def _is_signed(self, container: Element) -> bool:
        if container.tag not in ("article", "div", "li", "section"):
            return False
        (block, byline, _), *rest = islice(iter_text_blocks(container, self.skipped), 2)
        return (
            bool(rest)
            and block.tag not in HEADING_TAGS
            and len(byline) <= _MAX_BYLINE_CHARS
            and byline[-1] not in "?!."
        )


def extract(html: str) -> str:
    """Return the main text of a page, one block per line in document order, with whitespace collapsed."""
    page = _ScoredPage(html)
    return "\n".join(
        text
        for _, text, _ in iter_text_blocks(
            page.article(), page.skipped | page.unnamed_furniture()
        )
    )


def extract_main_text(html: Column) -> Column:
    return map_texts(html, lambda: lambda pages: map(extract, pages), "string")


def with_main_text(
    pages_df: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add a column with the main text of each full HTML page, without a shuffle.

    The text is empty for null or empty HTML and for pages that contain only boilerplate. Malformed markup is parsed on
    a best-effort basis, and long pages are not truncated. Score ties go to the first container. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns pass through, and an
    existing `text_column` is overwritten.
    """
    return pages_df.withColumn(text_column, extract_main_text(F.col(html_column)))
