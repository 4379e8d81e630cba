"""Extract the main text of web pages as the maximum-scoring subsequence of their words and tags.

A word's score is the probability that words in its context are content, and a tag is penalised in
proportion to the probability that it is not (after Pasternack and Roth, WWW 2009). Spark aggregates
the counts for both over labelled pages. One linear scan then finds each page's best contiguous region.
"""

import html
import re
from collections import Counter
from collections.abc import Container, Iterable, Mapping, Sequence
from functools import lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from headroom.llm.batches import (
    Batches,
    map_batches,
    map_each_text,
    iter_text_chunks,
    to_valid_utf8,
)

# HTML elements by their role in a page.
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "header hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav select svg".split())
# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

# Penalty, measured in words, for a tag with zero probability of being content.
TAG_COST = 3.25
# Strength of the prior, as a pseudo-count of labelled tokens.
_PRIOR_WEIGHT = 20

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z) | [!?][^>]*>?
        | (?P<raw>script|style|title|textarea|noscript|template|iframe(?![^<>]*/>))(?=[\s>]).*?(?:</(?P=raw)\s*>|\Z)
        | (?P<end>/)?(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_LABEL_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NO_LANDMARK, _MAIN, _ARTICLE, _LEAD_ARTICLE = range(4)

Weights = Mapping[str, float]


class _AttributeHints(NamedTuple):
    """Role and visibility hints parsed from an element's attributes."""

    landmark: int = _NO_LANDMARK
    furniture: bool = False
    header: bool = False
    hidden: bool = False


class _ElementContext(NamedTuple):
    """The context of a position in a page, derived from its enclosing elements. ``furniture`` flags boilerplate."""

    element: str = ""
    block: str = "body"
    landmark: int = _NO_LANDMARK
    furniture: bool = False
    form: bool = False
    link: bool = False


class _Token(NamedTuple):
    """A tag or text node, with its block index and nesting depth."""

    tag: str | None
    text: str
    setting: _ElementContext
    block_number: int
    depth: int
    opens: bool = False


def fit_weights(
    pages_df: DataFrame, *, html_column: str = "html", main_text: str | None = None
) -> dict[str, float]:
    """Fit a weight for each word and tag feature from all labelled pages.

    Labels come from the reference text in the ``main_text`` column or, if that is absent or null,
    from the page's ``article`` or ``main`` element. Pages with neither are skipped. The feature set
    is fixed at about a thousand entries, which bounds the rows collected to the driver.
    """

    def count_features(batches: Batches) -> Batches:
        total_counts = Counter()
        content_counts = Counter()
        for texts, chunk in iter_text_chunks(batches):
            for page, reference_text in zip(
                texts.to_pylist(), chunk["known"].to_pylist()
            ):
                for feature, size, is_content in _label_tokens(page, reference_text):
                    total_counts[feature] += size
                    content_counts[feature] += size * is_content
        if total_counts:
            yield pa.record_batch(
                [[*total_counts], [*total_counts.values()], [*content_counts.values()]],
                ["feature", "seen", "content"],
            )

    reference_col = to_valid_utf8(main_text) if main_text else lit(None).cast("string")
    labelled_df = pages_df.select(
        to_valid_utf8(html_column).alias("html"), reference_col.alias("known")
    )
    counts_df = map_batches(
        labelled_df, count_features, "feature string, seen long, content long"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("seen"), F.sum("content")).collect()
    return {
        feature: _score_feature(feature, n_seen, n_content)
        for feature, n_seen, n_content in totals
    }


def extract_main_text(
    pages_df: DataFrame,
    weights: Weights,
    *,
    html_column: str = "html",
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return the ``keep`` columns, each page's main ``text`` and its length in code points, ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. Boilerplate inside the best region, such as an advert, is removed. Null, empty and
    all-boilerplate pages produce "". Each input row, including duplicates, produces one output row, so
    empty input gives empty output. Other columns are ignored regardless of their names.
    """

    def extract(page: str) -> tuple[str, int]:
        text = extract_page_text(page, weights)
        return text, len(text)

    return map_each_text(
        pages_df, extract, "text string, n_chars long", html_column, keep
    )


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the text of the blocks overlapping a page's best region. Unseen features fall back to their prior."""
    tokens = _tokenize_page(page)
    features = _extract_features(tokens)
    scores = {
        feature: weights.get(feature) or _score_feature(feature)
        for feature in set(features)
    }
    region = tokens[
        find_best_region(
            scores[feature] * _token_size(token)
            for feature, token in zip(features, tokens)
        )
    ]
    region_blocks = {token.block_number for token in region}
    content_tokens = (
        token
        for token in tokens
        if token.block_number in region_blocks and not _is_boilerplate(token.setting)
    )
    blocks = (
        "".join(token.text for token in block)
        for _, block in groupby(content_tokens, lambda token: token.block_number)
    )
    return "\n\n".join(" ".join(words) for block in blocks if (words := block.split()))


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no sum is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def _tokenize_page(page: str) -> list[_Token]:
    """Tokenize a page, reparsing if an ``h1`` or article is flagged as boilerplate or there are multiple articles."""
    tokens = _parse_html(page)
    candidates = [
        token for token in tokens if token.opens and token.tag in ("h1", "article")
    ]
    if (
        any(_is_boilerplate(token.setting) for token in candidates)
        or sum(token.tag == "article" for token in candidates) > 1
    ):
        return _parse_html(page, _find_article_wrappers(tokens))
    return tokens


def _find_article_wrappers(tokens: list[_Token]) -> set[int]:
    """Return the start tag indices of elements that contain an ``h1`` and most of the page's words.

    Such an element wraps the article, even if it is a form or has a class like "sidebar-layout".
    """
    word_offsets = list(
        accumulate(
            (0 if token.tag else _token_size(token) for token in tokens), initial=0
        )
    )
    wrapper_indices = set()
    stack = []
    last_h1_index = -1
    for index, token in enumerate(
        [*tokens, _Token(None, "", _ElementContext(), 0, depth=0)]
    ):
        while len(stack) > token.depth:
            start = stack.pop()
            if (
                start < last_h1_index
                and 2 * (word_offsets[index] - word_offsets[start]) > word_offsets[-1]
            ):
                wrapper_indices.add(start)
        if token.opens:
            stack.append(index)
            last_h1_index = index if token.tag == "h1" else last_h1_index
    return wrapper_indices


def _parse_html(page: str, wrapper_indices: Container[int] = ()) -> list[_Token]:
    """Parse a page into tag and text tokens, tolerating missing and unmatched end tags as browsers do."""
    tokens: list[_Token] = []
    stack, open_counts, block_number, offset = [_ElementContext()], Counter(), 0, 0

    def add_text(raw: str) -> None:
        if raw:
            text = (
                html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            tokens.append(_Token(None, text, stack[-1], block_number, len(stack) - 1))

    def close_element(name: str) -> None:
        target_count = open_counts[name] - 1
        while open_counts[name] > target_count >= 0:
            open_counts[stack.pop().element] -= 1

    for markup in _MARKUP.finditer(page):
        add_text(page[offset : markup.start()])
        offset = markup.end()
        if not markup["name"]:
            continue
        name, context = markup["name"].lower(), stack[-1]
        block_number += name in BLOCK_TAGS
        opens = not (
            markup["end"]
            or name in VOID_TAGS
            or name in ("svg", "iframe")
            and markup["attributes"].endswith("/")
        )
        if markup["end"]:
            close_element(name)
        elif opens:
            if name in BLOCK_TAGS and (
                context.block == "p"
                or name in SIBLING_CLOSED_TAGS
                and context.block == name
            ):
                close_element(context.block)
            context = _derive_child_context(
                stack[-1],
                name,
                _parse_attribute_hints(markup["attributes"]),
                len(tokens) in wrapper_indices,
            )
            stack.append(context)
            open_counts[name] += 1
        tokens.append(
            _Token(
                name,
                " " if name == "br" else "",
                context,
                block_number,
                len(stack) - 1 - opens,
                opens,
            )
        )
    add_text(page[offset:])
    return tokens


@lru_cache(maxsize=64)
def _parse_attribute_hints(attributes: str) -> _AttributeHints:
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    labels = " ".join(
        values.get(key, "") for key in ("class", "id", "role", "itemprop")
    ).split()
    # Skip labels such as "has-sidebar", which describe the page rather than the element itself.
    element_labels = " ".join(
        label
        for label in labels
        if not label.startswith(("has-", "no-", "with-", "tag-", "category-"))
    )
    words = set(map(str.lower, _LABEL_WORD.findall(element_labels)))
    is_display_none = "display:none" in values.get("style", "").lower().replace(" ", "")
    return _AttributeHints(
        landmark=max(
            _ARTICLE * ("articlebody" in element_labels.lower()),
            _MAIN * (values.get("role", "").lower() == "main"),
        ),
        furniture=not words.isdisjoint(BOILERPLATE_KEYWORDS),
        header="header" in words,
        hidden=is_display_none
        or "hidden" in values
        or values.get("aria-hidden") == "true",
    )


@lru_cache(maxsize=4096)
def _derive_child_context(
    parent: _ElementContext, name: str, hints: _AttributeHints, is_wrapper: bool
) -> _ElementContext:
    """Derive an element's context from its parent context, tag name and attribute hints."""
    if name in ("html", "body"):
        hints = _AttributeHints()
    own_landmark = {
        "main": _MAIN,
        "article": _LEAD_ARTICLE if is_wrapper else _ARTICLE,
    }.get(name, hints.landmark)
    landmark = max(parent.landmark, own_landmark)
    is_page_header = (
        name == "header" or hints.header and own_landmark != _MAIN
    ) and landmark < _ARTICLE
    # By HTML convention, a nested article is a user comment.
    is_comment = name == "article" and parent.landmark >= _ARTICLE
    maybe_boilerplate = (
        hints.hidden
        or own_landmark != _MAIN
        and (parent.furniture or hints.furniture or is_comment)
    )
    is_boilerplate = (
        name in BOILERPLATE_TAGS
        or is_page_header
        or maybe_boilerplate
        and not is_wrapper
    )
    # Some sites wrap the whole page in a form.
    in_form = not is_wrapper and (
        name == "form" or parent.form and own_landmark == _NO_LANDMARK
    )
    block = name if name in BLOCK_TAGS else parent.block
    return _ElementContext(
        name, block, landmark, is_boilerplate, in_form, parent.link or name == "a"
    )


def _is_boilerplate(context: _ElementContext) -> bool:
    return context.furniture or context.form


def _token_size(token: _Token) -> int:
    """Return 1 for a tag, otherwise the word count. Scripts without spaces count as one word per 12 bytes."""
    if token.tag:
        return 1
    words = token.text.split()
    return max(len(words), len("".join(words).encode()) // 12)


def _find_best_landmark(tokens: list[_Token]) -> int:
    contexts = {token.setting for token in tokens if token.text.strip()}
    return max(
        (context.landmark for context in contexts if not _is_boilerplate(context)),
        default=_NO_LANDMARK,
    )


def _extract_features(tokens: list[_Token], landmark: int | None = None) -> list[str]:
    landmark = _find_best_landmark(tokens) if landmark is None else landmark
    return [_build_feature(token.tag, token.setting, landmark) for token in tokens]


@lru_cache(maxsize=4096)
def _build_feature(tag: str | None, context: _ElementContext, landmark: int) -> str:
    """Build a feature key from a token's type, zone relative to the page's best landmark, element and link status."""
    if _is_boilerplate(context):
        zone = "furniture"
    elif landmark == _NO_LANDMARK:
        zone = "unmarked"
    else:
        zone = "inside" if context.landmark == landmark else "outside"
    element = context.block if tag is None else tag if tag in BLOCK_TAGS else "inline"
    return f"{'tag' if tag else 'word'} {zone} {element} {'link' if context.link else 'plain'}"


def _label_tokens(
    page: str, reference_text: str | None
) -> Iterable[tuple[str, int, bool]]:
    """Yield each token's feature, size and label, and again without landmarks if the page has any."""
    tokens = _tokenize_page(page)
    landmark = _find_best_landmark(tokens)
    if reference_text is not None:
        normalized_reference = f" {' '.join(reference_text.split())} "
        texts = (" ".join(token.text.split()) for token in tokens)
        region = find_best_region(
            len(text) * (1 if text in normalized_reference else -1) - 0.1
            for text in texts
        )
        labels = [region.start <= index < region.stop for index in range(len(tokens))]
    elif landmark != _NO_LANDMARK:
        labels = [
            token.setting.landmark == landmark and not _is_boilerplate(token.setting)
            for token in tokens
        ]
    else:
        return
    sizes = list(map(_token_size, tokens))
    for assumed_landmark in {landmark, _NO_LANDMARK}:
        yield from zip(_extract_features(tokens, assumed_landmark), sizes, labels)


def _score_feature(feature: str, n_seen: int = 0, n_content: int = 0) -> float:
    token_type, zone, element, link = feature.split()
    if zone != "unmarked":
        prior = 0.99 if zone == "inside" else 0.001
    elif element in PROSE_TAGS or element == "inline" and link == "plain":
        prior = 0.9
    else:
        prior = 0.5 if token_type == "word" and link == "plain" else 0.1
    probability = (n_content + _PRIOR_WEIGHT * prior) / (n_seen + _PRIOR_WEIGHT)
    # Boilerplate is removed from the region anyway; keep its penalty low so a large advert does not split the article.
    cost = TAG_COST / 100 if zone == "furniture" else TAG_COST
    return probability if token_type == "word" else -cost * (1 - probability)
