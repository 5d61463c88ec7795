"""Feature matrix definitions. Their schemas are fixed and do not depend on the input data."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardlight.domain import HISTORY_END, HISTORY_START
from wardlight.features import history
from wardlight.features.blocks import (
    FeatureBlock,
    get_features,
    get_feature_names,
    get_source_tables,
    build_window_features,
)
from wardlight.features.labels import FALL_LABEL, RTH_LABEL, WOUND_LABEL
from wardlight.features.vitals import VITAL_TYPES, build_vitals_block
from wardlight.operators.frames import require_columns
from wardlight.operators.windows import WINDOW_COLUMNS, WindowGrid
from wardlight.sources.records import Records

_WINDOW_SCHEMA = """resident_id string, facility_id string, window_start timestamp_ntz,
    window_end timestamp_ntz, feature_cutoff timestamp_ntz"""

# Matches count and flag features, where a missing column means that nothing was recorded.
_ZERO_FILL_PATTERN = re.compile(
    r"^(hist|admission|needs|labs|tag|dx)_|_measured_(3|7|14)d$"
)


@dataclass(frozen=True)
class MatrixSpec:
    """Specification of a feature matrix: labels and features over `days`-day windows from `start` to `end`."""

    name: str
    days: int
    start: datetime
    end: datetime
    labels: tuple[FeatureBlock, ...]
    blocks: tuple[FeatureBlock, ...]
    require_admission: bool = True

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"the start {self.start:%Y-%m-%d} must precede the end {self.end:%Y-%m-%d}"
            )

    @property
    def label_names(self) -> list[str]:
        return get_feature_names(self.labels)

    @property
    def feature_names(self) -> list[str]:
        return get_feature_names(self.blocks)

    @property
    def tables(self) -> list[str]:
        return get_source_tables((*self.labels, *self.blocks))

    def as_entered(self) -> MatrixSpec:
        """Return a copy whose features exclude late-arriving records, as in a daily run. Labels are unchanged."""
        return replace(self, blocks=tuple(block.as_entered() for block in self.blocks))

    def grid(self, records: Records) -> WindowGrid:
        return WindowGrid.over_stays(
            records.residents, self.start, self.end, self.days, self.require_admission
        )

    def build(self, records: Records, grid: WindowGrid | None = None) -> DataFrame:
        """Build the labelled matrix for all windows, or only for those in `grid` if given."""
        return build_window_features(
            records,
            grid or self.grid(records),
            (*self.labels, *self.blocks),
            WINDOW_COLUMNS,
        )

    def labelled_windows(
        self, records: Records, blocks: Sequence[FeatureBlock] = ()
    ) -> DataFrame:
        """Return the windows and their labels, with only the given feature blocks."""
        return build_window_features(
            records, self.grid(records), (*self.labels, *blocks), WINDOW_COLUMNS
        )


def _build_model_blocks(
    vitals: FeatureBlock,
    transfers: FeatureBlock = history.UNPLANNED_TRANSFERS,
    needs: FeatureBlock = history.NEEDS_BY_CATEGORY,
) -> tuple[FeatureBlock, ...]:
    return (
        history.DEMOGRAPHICS,
        vitals,
        history.DIAGNOSES,
        history.INCIDENTS,
        transfers,
        history.ADMISSIONS,
        needs,
        history.LABS,
        history.TAGS,
    )


# Daily scoring uses the weekly features, with no start date filter on vitals.
SCORING_BLOCKS = _build_model_blocks(build_vitals_block())


def weekly(start: datetime = HISTORY_START, end: datetime = HISTORY_END) -> MatrixSpec:
    """Return the training matrix spec for the fall and return-to-hospital models."""
    return MatrixSpec(
        "weekly",
        7,
        start,
        end,
        (FALL_LABEL, RTH_LABEL),
        _build_model_blocks(build_vitals_block(since=start)),
    )


def fortnightly(
    start: datetime = HISTORY_START, end: datetime = HISTORY_END
) -> MatrixSpec:
    """Return the training matrix spec for the wound model.

    Feature names match the weekly matrix, but this one includes planned transfers and vitals from before
    `start`, matches needs by keyword, and keeps residents without an admission date.
    """
    blocks = _build_model_blocks(
        build_vitals_block(), history.ALL_TRANSFERS, history.NEEDS_BY_KEYWORD
    )
    return MatrixSpec(
        "fortnightly", 14, start, end, (WOUND_LABEL,), blocks, require_admission=False
    )


def study(start: datetime = HISTORY_START, end: datetime = HISTORY_END) -> MatrixSpec:
    """Return the weekly spec for analysis: all vitals clamped, no admission features, unknown risk scores null."""
    blocks = tuple(
        history.DIAGNOSES_WITH_NULL_SCORES if block == history.DIAGNOSES else block
        for block in _build_model_blocks(build_vitals_block(start, VITAL_TYPES))
        if block != history.ADMISSIONS
    )
    return MatrixSpec("study", 7, start, end, (FALL_LABEL, RTH_LABEL), blocks)


def feature_store_schema(blocks: Sequence[FeatureBlock] = SCORING_BLOCKS) -> StructType:
    features_ddl = ", ".join(
        f"{feature.name} {feature.data_type}" for feature in get_features(blocks)
    )
    return StructType.fromDDL(f"{_WINDOW_SCHEMA}, {features_ddl}")


def conform_to_schema(batch_df: DataFrame, schema: StructType) -> DataFrame:
    """Give a feature batch exactly the columns, order and types of a feature store.

    A missing count or flag becomes 0 and any other missing feature null. The window columns cannot be
    made up, so their absence is an error.
    """
    require_columns(batch_df, WINDOW_COLUMNS, "window columns")
    target_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if batch_df.dtypes == target_dtypes:
        return batch_df
    existing_columns = set(batch_df.columns)

    def column_or_default(name: str) -> str:
        if name in existing_columns:
            return f"`{name}`"
        return "0" if _ZERO_FILL_PATTERN.search(name) else "NULL"

    return batch_df.selectExpr(
        *(
            f"CAST({column_or_default(name)} AS {dtype}) AS `{name}`"
            for name, dtype in target_dtypes
        )
    )


def pack(df: DataFrame, blocks: Sequence[FeatureBlock]) -> DataFrame:
    """Pack each block of a flat feature table into one array column, except demographics (age and tenure)."""
    array_exprs = {}
    for block in blocks:
        if block != history.DEMOGRAPHICS:
            names = get_feature_names([block])
            array_exprs |= dict.fromkeys(
                names, f"array({', '.join(names)}) AS {block.name}"
            )
    return df.selectExpr(
        *dict.fromkeys(array_exprs.get(name, name) for name in df.columns)
    )
