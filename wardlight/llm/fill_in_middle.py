"""Build fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) with Arrow compute kernels.

Each batch of texts is split into lists of units and flattened. A unit's index within its text assigns it to a segment:
prefix, middle or suffix. The units of each segment are selected, regrouped into lists and joined. Texts are never
converted to Python objects, and there is no shuffle. All random draws are derived from a hash of the id, so task
retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlight.llm.batches import iter_slices

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_EXAMPLE_SCHEMA = (
    "text string, form string, n_units long, prefix_chars long, middle_chars long"
)


@dataclass(frozen=True)
class FimSettings:
    """Configuration for splitting and formatting FIM examples.

    A unit ends at the `separator` or at the end of the text, so the default splits on lines and a space on words.
    With no separator, each code point is a unit, which trains a model to continue from inside a word or token.
    `percent` of the texts are transformed, and `suffix_first_percent` of those start with the suffix. The `markers`
    are the sentinel tokens that precede the prefix, the suffix and the middle.
    """

    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 0
    separator: str | None = "\n"
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages must lie between 0 and 100")
        if self.separator == "":
            raise ValueError("the separator must not be empty")
        has_nested_marker = any(
            left in right for left, right in permutations(self.markers, 2)
        )
        pairs = product(self.markers, repeat=2)
        if has_nested_marker or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError(
                "markers must not hold or overlap one another, or a text could not be restored"
            )


def _counts_to_offsets(counts: pa.Array) -> pa.Array:
    """Convert list lengths to Arrow list offsets, including the final end offset."""
    return pa.concat_arrays(
        [pa.array([0], pa.int64()), pc.cumulative_sum(counts.cast(pa.int64()))]
    )


def _flatten_lists(lists: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return the flattened values, each value's parent list index, and its position within that list."""
    values = pc.list_flatten(lists)
    parent_indices = pc.list_parent_indices(lists)
    start_offsets = _counts_to_offsets(pc.list_value_length(lists)).take(parent_indices)
    return values, parent_indices, pc.subtract(pa.arange(0, len(values)), start_offsets)


def _split_code_points(texts: pa.Array) -> pa.Array:
    """Split each text into a list of code points, using new offsets into the existing data buffer (zero-copy)."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    raw_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    # Every non-continuation byte starts a code point. So does the first byte of a text, even if it is invalid UTF-8.
    is_start = np.append(raw_bytes & 0xC0 != 0x80, True)
    is_start[offsets - offsets[0]] = True
    starts = (np.flatnonzero(is_start) + offsets[0]).astype(np.int32)
    code_points = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), data_buffer
    )
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), code_points)


def split_units(texts: pa.Array, separator: str | None) -> pa.Array:
    """Split each text into a list of units. Units keep their separator, so concatenating them restores the text."""
    if separator is None:
        return _split_code_points(texts)
    parts = pc.split_pattern(texts, separator)
    separator_counts = pc.subtract(pc.list_value_length(parts), 1)
    values, parent_indices, positions = _flatten_lists(parts)
    terminators = pc.if_else(
        pc.less(positions, separator_counts.take(parent_indices)), separator, ""
    )
    units = pc.binary_join_element_wise(values, terminators, "")
    # Only the part after the last separator can be empty, in which case it is dropped.
    is_non_empty = pc.not_equal(units, "")
    offsets = _counts_to_offsets(is_non_empty).take(
        _counts_to_offsets(pc.list_value_length(parts))
    )
    return pa.LargeListArray.from_arrays(offsets, units.filter(is_non_empty))


def cut_units(
    units: pa.Array, middle_start: pa.Array, middle_end: pa.Array
) -> list[pa.Array]:
    """Split each list of units at `middle_start` and `middle_end` into prefix, middle and suffix strings."""
    values, parent_indices, positions = _flatten_lists(units)
    is_past_split = (
        pc.greater_equal(positions, split_point.take(parent_indices)).cast(pa.int8())
        for split_point in (middle_start, middle_end)
    )
    segment_ids = pc.add(*is_past_split)
    counts = (
        middle_start,
        pc.subtract(middle_end, middle_start),
        pc.subtract(pc.list_value_length(units), middle_end),
    )
    return [
        pc.binary_join(
            pa.LargeListArray.from_arrays(
                _counts_to_offsets(count),
                values.filter(pc.equal(segment_ids, segment_id)),
            ),
            "",
        )
        for segment_id, count in enumerate(counts)
    ]


def _modulo(dividend: pa.Array, divisor: pa.Array | int) -> pa.Array:
    return pc.subtract(dividend, pc.multiply(pc.divide(dividend, divisor), divisor))


def build_fim_examples(
    texts: pa.Array, draws: list[pa.Array], settings: FimSettings
) -> pa.StructArray:
    """Build FIM examples for a batch of texts.

    Four random draws per text determine the two split points, whether to apply FIM, and the segment order.
    """
    texts, has_draws = pc.fill_null(texts.cast(pa.string()), ""), pc.is_valid(draws[0])
    first_split_draw, second_split_draw, sample_draw, order_draw = (
        pc.fill_null(draw, 0) for draw in draws
    )
    units = split_units(texts, settings.separator)
    n_units = pc.list_value_length(units)
    split_points = [
        _modulo(draw, pc.add(n_units, 1))
        for draw in (first_split_draw, second_split_draw)
    ]
    prefix, middle, suffix = cut_units(
        units, pc.min_element_wise(*split_points), pc.max_element_wise(*split_points)
    )

    marker_free_masks = (
        pc.invert(pc.match_substring(texts, marker)) for marker in settings.markers
    )
    is_sampled = pc.less(_modulo(sample_draw, 100), settings.percent)
    is_fim = reduce(
        pc.and_, [has_draws, is_sampled, pc.greater(n_units, 0), *marker_free_masks]
    )
    is_suffix_first = pc.less(_modulo(order_draw, 100), settings.suffix_first_percent)

    segments = zip(settings.markers, (prefix, suffix, middle), strict=True)
    marked_prefix, marked_suffix, marked_middle = (
        pc.binary_join_element_wise(marker, segment, "") for marker, segment in segments
    )
    context = pc.if_else(is_suffix_first, marked_suffix, marked_prefix), pc.if_else(
        is_suffix_first, marked_prefix, marked_suffix
    )
    fields = {
        "text": pc.if_else(
            is_fim, pc.binary_join_element_wise(*context, marked_middle, ""), texts
        ),
        "form": pc.if_else(
            is_fim, pc.if_else(is_suffix_first, SUFFIX_FIRST, PREFIX_FIRST), PLAIN
        ),
        "n_units": n_units,
        "prefix_chars": pc.if_else(
            is_fim, pc.utf8_length(prefix).cast(pa.int64()), None
        ),
        "middle_chars": pc.if_else(
            is_fim, pc.utf8_length(middle).cast(pa.int64()), None
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def fim_example_column(
    doc_id: Column, text: Column, settings: FimSettings = FimSettings()
) -> Column:
    """Return a struct column of the transformed `text`, its `form`, `n_units`, `prefix_chars` and `middle_chars`.

    Lengths are in code points. The random draws are the first four 32-bit words of the SHA-256 of `<seed>:<id>`.
    """
    digest = F.sha2(F.concat(F.lit(f"{settings.seed}:"), doc_id.cast("string")), 256)
    draws = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    )

    @F.arrow_udf(_EXAMPLE_SCHEMA)
    def examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            chunks = (chunk.flatten() for chunk in iter_slices(batch))
            yield pa.concat_arrays(
                [
                    build_fim_examples(texts, chunk_draws, settings)
                    for texts, *chunk_draws in chunks
                ]
            )

    return examples(
        F.struct(
            text.alias("text"),
            *(draw.alias(f"draw_{i}") for i, draw in enumerate(draws)),
        )
    )


def restored(
    text: Column, form: Column, settings: FimSettings = FimSettings()
) -> Column:
    """Reconstruct the original text from a FIM example's text and form."""
    prefix_marker, suffix_marker, middle_marker = settings.markers

    def extract_between(start_marker: str, end_marker: str) -> Column:
        return F.substring_index(
            F.substring_index(text, end_marker, 1), start_marker, -1
        )

    def reassemble(prefix_end: str, suffix_end: str) -> Column:
        middle = F.substring_index(text, middle_marker, -1)
        return F.concat(
            extract_between(prefix_marker, prefix_end),
            middle,
            extract_between(suffix_marker, suffix_end),
        )

    psm_case = F.when(form == PREFIX_FIRST, reassemble(suffix_marker, middle_marker))
    return psm_case.when(
        form == SUFFIX_FIRST, reassemble(middle_marker, prefix_marker)
    ).otherwise(text)


def fill_in_middle(
    documents: DataFrame,
    settings: FimSettings = FimSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one training example per row, with the id and the fields of `fim_example_column`.

    Each text is split at two unit boundaries, which include its start and end, so any segment may be empty; equal
    split points give an empty middle. The `psm` form is ordered prefix, suffix, middle and `spm` is suffix, prefix,
    middle, with each segment preceded by its marker. A text stays `plain`, with null lengths, if it is not sampled, is
    empty, contains a marker, or has a null id. Null text is treated as empty, and long texts are never truncated. Rows
    are processed independently, so duplicate rows give duplicate examples. Other columns are ignored, and empty input
    gives an empty result.
    """
    doc_id = F.col(id_column)
    examples = documents.select(
        doc_id, fim_example_column(doc_id, F.col(text_column), settings)
    ).toDF("id", "made")
    return examples.select(F.col("id").alias(id_column), "made.*")
