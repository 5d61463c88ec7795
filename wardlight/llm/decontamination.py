"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in Spark functions.

1. Split every benchmark item into sliding windows of words, and every window into short shingles.
2. Scan the corpus once to count these shingles, and rank each window's shingles by ascending frequency.
3. Any span that matches a window must contain one of the window's rarest shingles, called its prefix. A second scan
   keeps only the positions of prefix shingles and joins them to the windows.
4. The shingle's offset determines where the window would start. A candidate is dropped if the document is shorter than
   the window or the window would be out of bounds. The rest are verified word by word, so hash collisions cannot cause
   false positives.

Full texts are never shuffled, only the context around each prefix shingle and one narrow row per document.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.functions.values import literal, named
from wardlight.llm.bloom import might_contain
from wardlight.operators.frames import merge_summaries, union_all
from wardlight.operators.joins import select_hot_keys, join_salted
from wardlight.sources.scratch import stored

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
# Documents are keyed by id and text hash, to distinguish rows with duplicate or null ids.
_DOCUMENT_KEY = ("id", "form")
_SENTINEL_POSITION = -1


@dataclass(frozen=True)
class OverlapSettings:
    """Criteria for matching a benchmark item in a document.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. It matches a document
    span of the same length if at least a `min_containment` fraction of the words agree by position. `shingle_words`
    affects only the cost of the join, never its result.
    """

    window_words: int = 10
    min_containment: float = 1.0
    shingle_words: int = 3

    def __post_init__(self) -> None:
        if min(self.window_words, self.shingle_words) < 1:
            raise ValueError("windows and shingles need at least one word")
        if not 0 < self.min_containment <= 1:
            raise ValueError(
                f"the containment must be above 0 and at most 1, got {self.min_containment}"
            )

    def shingle(self, width: int | str) -> str:
        """Return a SQL expression that hashes `width` elements of `words`, starting at `position`."""
        word_exprs = (
            f"if({width} > {offset}, get(words, position + {offset}), NULL)"
            for offset in range(self.shingle_words)
        )
        return f"xxhash64({width}, {', '.join(word_exprs)})"


def tokenize_words(text: Column) -> Column:
    """Split text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z. Null yields an empty array."""
    lowercased = F.translate(
        F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowercased, f"[{_SEPARATORS}]+"), "")


def _build_item_windows(items: DataFrame, settings: OverlapSettings) -> DataFrame:
    """Return one row per `item` and distinct window, with the window's text in `wording`."""
    window_size = settings.window_words
    starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_size} + 1, 1))) AS start",
    )
    windows = starts.selectExpr(
        "item", f"array_join(slice(words, start, {window_size}), ' ') AS wording"
    )
    return windows.filter("wording != ''").distinct()


def _build_window_shingles(
    item_windows: DataFrame, settings: OverlapSettings
) -> DataFrame:
    """Return each `shingle` of each distinct window, with its `offset` and the window's allowed mismatches (`misses`).

    Narrower shingles are used when a window is too short to guarantee an intact shingle between mismatches.
    """
    min_containment = literal(Decimal(str(settings.min_containment)))
    return (
        item_windows.select("wording")
        .distinct()
        .selectExpr("*", "split(wording, ' ') AS words")
        .selectExpr(
            "*", f"int(size(words) - ceil(size(words) * {min_containment})) AS misses"
        )
        .selectExpr(
            "*",
            f"int(least({settings.shingle_words}, size(words) div (misses + 1))) AS width",
        )
        .selectExpr("*", "explode(sequence(0, size(words) - width)) AS position")
        .selectExpr(
            "wording",
            "misses",
            "width",
            "position AS offset",
            f"{settings.shingle('width')} AS shingle",
        )
    )


def _build_text_shingles(
    texts: DataFrame, widths: Sequence[int], settings: OverlapSettings
) -> DataFrame:
    """Return one row per shingle width and word position, including a sentinel position so empty texts are kept."""
    positions = texts.selectExpr(
        "*", f"explode(sequence({_SENTINEL_POSITION}, size(words) - 1)) AS position"
    )
    # Emitting shingles from a generator hashes each one once, rather than again in every term of a filter.
    return positions.selectExpr(
        "*", f"explode(array({', '.join(map(settings.shingle, widths))})) AS shingle"
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one more than mismatches can break, and drop any not in the corpus."""
    rank_expr = "row_number() OVER (PARTITION BY wording ORDER BY frequency NULLS FIRST, shingle, offset)"
    ranked = shingles.join(frequencies, "shingle", "left").selectExpr(
        "*", f"{rank_expr} AS rarity"
    )
    prefixes = ranked.filter("rarity <= misses * width + 1 AND frequency > 0")
    return prefixes.select("shingle", "wording", "offset", "misses")


def _find_occurrences(
    candidates: DataFrame, prefixes: DataFrame, frequencies: DataFrame
) -> DataFrame:
    """Return the document key, `start`, `end` and `wording` of each verified window match."""
    hot_keys = select_hot_keys(
        frequencies.join(prefixes, "shingle", "left_semi"), "shingle", "frequency"
    )
    windows = prefixes.selectExpr("*", "split(wording, ' ') AS wanted")
    mismatch_count = "size(filter(wanted, (word, step) -> NOT word <=> get(context, start - context_start + step)))"
    return (
        join_salted(
            candidates, windows, "shingle", "struct(id, form, position)", hot_keys
        )
        .selectExpr(
            "*", "position - offset AS start", "position - offset + size(wanted) AS end"
        )
        .filter(
            f"size(wanted) <= n_words AND start >= 0 AND end <= n_words AND {mismatch_count} <= misses"
        )
        .select(*_DOCUMENT_KEY, "start", "end", "wording")
    )


@dataclass(frozen=True, eq=False)
class BenchmarkMatches:
    """The materialized result of `match_benchmark`. Per-document and per-item reports do not rescan the corpus."""

    sizes: DataFrame
    occurrences: DataFrame
    items: DataFrame
    item_windows: DataFrame

    def _credited(self) -> DataFrame:
        """Join each document's distinct matched windows to the benchmark items that contain them."""
        matched_windows = self.occurrences.select(*_DOCUMENT_KEY, "wording").distinct()
        hot_keys = select_hot_keys(
            matched_windows.groupBy("wording").count(), "wording", "count"
        )
        return join_salted(
            matched_windows, self.item_windows, "wording", "struct(id, form)", hot_keys
        )

    def by_document(self) -> DataFrame:
        """Return one row per `id` and text hash (`form`), with the other columns of `find_contamination`."""
        spans = self.occurrences.drop("wording")
        matched_items = self._credited().select(*_DOCUMENT_KEY, "item")
        # The arrays are bounded: `hits` by the document's word count, and `items` by the benchmark size.
        aggregated = (
            union_all([self.sizes, spans, matched_items])
            .groupBy(*_DOCUMENT_KEY)
            .agg(
                *named(
                    n_words="max(n_words)",
                    hits="sort_array(array_distinct(flatten(collect_set(sequence(start, end - 1)))))",
                    items="sort_array(collect_set(item))",
                )
            )
        )
        boundary_expr = "filter(hits, (hit, place) -> NOT get(hits, place {0} 1) <=> hit {0} 1)".format
        return aggregated.selectExpr(
            *_DOCUMENT_KEY,
            "bigint(n_words) AS n_words",
            "bigint(size(hits)) AS n_hit",
            f"zip_with({boundary_expr('-')}, {boundary_expr('+')}, (first, last) -> struct(first AS start, last + 1 AS end)) AS spans",
            "items",
        )

    def by_item(self) -> DataFrame:
        """Report leakage per item, so that a model already trained on the corpus can be evaluated on clean items.

        Each `item_id` has `n_windows` (distinct windows), `n_leaked` (windows found in the corpus), `n_documents`
        (documents with any match), `worst_document` (the document matching the most windows) and `worst_share` (the
        fraction it matches). Ties go to the smallest document id. An item without words has no windows, and items with
        a null id are grouped into one row.
        """
        leaked_windows = (
            self.occurrences.select("wording")
            .distinct()
            .selectExpr("*", "true AS leaked")
        )
        windows_by_item = self.item_windows.join(
            leaked_windows, "wording", "left"
        ).groupBy("item")
        match_counts = (
            self._credited()
            .groupBy("item", *_DOCUMENT_KEY)
            .agg(*named(held="count(*)"))
        )
        summaries = (
            self.items.select("item").distinct(),
            windows_by_item.agg(*named(n_windows="count(*)", n_leaked="count(leaked)")),
            match_counts.groupBy("item").agg(
                *named(
                    n_documents="count(*)",
                    worst="min(struct(-held, id IS NULL, id, held))",
                )
            ),
        )
        return merge_summaries(summaries, ["item"]).selectExpr(
            "item AS item_id",
            *(
                f"coalesce({name}, 0L) AS {name}"
                for name in ("n_windows", "n_leaked", "n_documents")
            ),
            "worst.id AS worst_document",
            "coalesce(worst.held / n_windows, 0D) AS worst_share",
        )


def match_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> BenchmarkMatches:
    """Match a benchmark of `item_id` and `text` against all documents. See `find_contamination` for edge cases."""
    text = F.col(text_column)
    texts = documents.select(
        F.col(id_column), F.xxhash64(text), tokenize_words(text)
    ).toDF(*_DOCUMENT_KEY, "words")
    items = benchmark.select(F.col("item_id"), tokenize_words(F.col("text"))).toDF(
        "item", "words"
    )
    item_windows = stored(_build_item_windows(items, settings))
    window_shingles = stored(_build_window_shingles(item_windows, settings))
    # Safe to collect: there are at most `shingle_words` distinct widths.
    widths = sorted(
        width for (width,) in window_shingles.select("width").distinct().collect()
    )
    text_shingles = _build_text_shingles(texts, widths or [1], settings)

    in_benchmark = might_contain(
        window_shingles.select("shingle").distinct(), F.col("shingle")
    )
    frequencies = stored(
        text_shingles.filter(in_benchmark)
        .groupBy("shingle")
        .agg(*named(frequency="count(*)"))
    )
    prefixes = stored(_select_prefix_shingles(window_shingles, frequencies))

    is_sentinel = F.col("position") == _SENTINEL_POSITION
    context_radius = settings.window_words - 1
    in_prefix = might_contain(prefixes.select("shingle").distinct(), F.col("shingle"))
    scanned = stored(
        text_shingles.filter(is_sentinel | in_prefix).selectExpr(
            *_DOCUMENT_KEY,
            "size(words) AS n_words",
            "position",
            "shingle",
            f"greatest(position - {context_radius}, 0) AS context_start",
            f"if(position < 0, NULL, slice(words, context_start + 1, {2 * context_radius + 1})) AS context",
        )
    )
    occurrences = stored(
        _find_occurrences(
            scanned.filter(~is_sentinel).distinct(), prefixes, frequencies
        )
    )
    return BenchmarkMatches(
        scanned.filter(is_sentinel).select(*_DOCUMENT_KEY, "n_words"),
        occurrences,
        items,
        item_windows,
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: OverlapSettings = OverlapSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Report each document's overlap with a benchmark of `item_id` and `text`.

    The columns are the id, `n_words`, `n_hit` (the number of words covered by a matched window), `spans` (those words
    as sorted ranges `start <= i < end`, with adjacent ranges merged) and `items` (the sorted ids of the matched items).

    Null and empty texts have no words, in either input, and long texts are never truncated. Rows with the same id and
    text are deduplicated; other rows with duplicate or null ids each get their own result. Items with the same id are
    treated as one item, and an item with a null id contributes hits but is not listed. A window shared by several
    items counts for all of them. Other columns are ignored. An empty corpus gives an empty result, and an empty
    benchmark leaves every document clean.
    """
    report = match_benchmark(
        documents, benchmark, settings, id_column, text_column
    ).by_document()
    return report.select(
        F.col("id").alias(id_column), "n_words", "n_hit", "spans", "items"
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Replace each span of words, along with its trailing separators, with a newline."""
    # The first token is whatever precedes the first word. Each later token is a word plus its trailing separators.
    tokens = F.split(
        F.concat(F.lit(" "), text), f"(?<=[{_SEPARATORS}])(?=[^{_SEPARATORS}])"
    )

    def join_clean_segments(token_array: Column) -> Column:
        first_indices = F.array_prepend(
            F.transform(spans["end"], lambda end: end + 1), 0
        )
        last_indices = F.array_append(spans["start"], F.size(token_array) - 1)
        segments = F.zip_with(
            first_indices,
            last_indices,
            lambda first, last: F.concat_ws(
                "", F.slice(token_array, first + 1, last - first + 1)
            ),
        )
        return F.substr(F.array_join(segments, "\n"), F.lit(2))

    # Binding the tokens to a lambda variable splits the text once rather than once per span.
    return F.transform(F.array(tokens), join_clean_segments)[0]


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_share: float = 0.0,
    settings: OverlapSettings = OverlapSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop documents with more than `max_share` of their words matched, and remove the matched words from the rest.

    Clean rows pass through unchanged and without a shuffle, including null texts, duplicates and all other columns.
    """
    contaminated = (
        match_benchmark(documents, benchmark, settings, id_column, text_column)
        .by_document()
        .filter("n_hit > 0")
    )
    contaminated = stored(
        contaminated.selectExpr(
            "struct(id, form) AS key", "spans", "n_hit / n_words AS share"
        )
    )
    join_key = F.struct(
        F.col(id_column).alias("id"), F.xxhash64(F.col(text_column)).alias("form")
    )
    is_candidate = might_contain(contaminated.select("key"), join_key)
    candidates = (
        documents.filter(is_candidate)
        .select(join_key.alias("key"), F.struct("*").alias("row"))
        .join(contaminated, "key", "left")
    )
    row, spans = F.col("row"), F.col("spans")
    cleaned_text = F.when(spans.isNull(), row[text_column]).otherwise(
        _remove_spans(row[text_column], spans)
    )
    cleaned_df = candidates.filter(
        spans.isNull() | (F.col("share") <= max_share)
    ).select(row.withField(text_column, cleaned_text))
    return documents.filter(~is_candidate).union(cleaned_df.toDF("row").select("row.*"))
