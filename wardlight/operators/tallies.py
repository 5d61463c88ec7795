"""Record counts per window or per resident, computed for multiple tables and count specs at once.

A record that applies to a range of windows is encoded as a +1 delta at the start of the range and a -1 at its
end. Deltas are aggregated before being combined with the windows, leaving each resident at most one row per
window and spec regardless of record volume. A running sum then yields every count, so the cost is
O(records + windows) rather than O(records * windows), and wide rows are only built after the last shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardlight.functions.values import any_of, equals, is_in, literal, named
from wardlight.operators.frames import union_all
from wardlight.operators.windows import SLOT, Span, WindowGrid


@dataclass(frozen=True)
class CountSpec:
    """A count of the records that satisfy `where` during their `span`. Without a span, time is ignored.

    With `distinct`, it counts the distinct values of that string expression, including null.
    """

    name: str
    span: Span | None = None
    where: str = "true"
    distinct: str | None = None


@dataclass(frozen=True, eq=False)
class CountSource:
    """Records with a `resident_id` column, and the count specs to evaluate on them."""

    records: DataFrame
    tallies: Sequence[CountSpec]


def count_by_window(
    grid: WindowGrid,
    sources: Sequence[CountSource],
    extra_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row per window with its timestamps, passthrough columns and a count per spec (0 if nothing matches).

    `extra_dfs` are keyed by `SLOT` and have a bounded number of rows per window. Their non-null
    values are merged into the window's row in the same shuffle, which avoids a join.
    """
    names = [spec.name for source in sources for spec in source.tallies]
    spec_ids = {name: spec_id for spec_id, name in enumerate(names)}
    if len(spec_ids) < len(names):
        raise ValueError("tally names must be unique")
    if not names and not extra_dfs:
        return grid.with_times(grid.slots())

    dfs = [grid.slots().selectExpr("*", "true AS _exists"), *extra_dfs]
    passthrough_cols = [
        column for df in dfs for column in df.columns if column not in SLOT
    ]
    if names:
        dfs.append(
            _compute_net_deltas(grid, sources, spec_ids).selectExpr(
                *SLOT, "struct(_tally, _change) AS _entry"
            )
        )
    # Repartition each input separately so that those already partitioned by resident are not shuffled again.
    combined_df = union_all(map(grid.by_resident, dfs))
    combined_df = (
        grid.by_resident(combined_df)
        if grid.tasks
        else combined_df.repartition("resident_id")
    )
    if extra_dfs or grid.is_single_moment:
        # Aggregate to one row per window. The map of deltas stays small, with at most one entry per spec.
        merge_exprs = {
            column: f"any_value({column}, true)" for column in passthrough_cols
        }
        merge_exprs |= (
            {"_changes": "map_from_entries(collect_list(_entry))"} if names else {}
        )
        combined_df = combined_df.groupBy(*SLOT).agg(*named(**merge_exprs))
        totals = (
            _running_sum_expr(grid, f"_changes[{spec_id}]")
            for spec_id in spec_ids.values()
        )
    else:
        # With nothing to merge, it is enough to sort a window's deltas immediately before its own row.
        deltas = (
            f"if(_entry._tally = {spec_id}, _entry._change, 0L)"
            for spec_id in spec_ids.values()
        )
        totals = (
            _running_sum_expr(grid, delta, order="_index, _exists NULLS FIRST")
            for delta in deltas
        )

    count_exprs = (
        f"coalesce({total}, 0L) AS {name}"
        for name, total in zip(names, totals, strict=True)
    )
    return grid.with_times(
        combined_df.selectExpr(*SLOT, *passthrough_cols, *count_exprs)
        .filter("_exists")
        .drop("_exists")
    )


def compute_count_deltas(grid: WindowGrid, sources: Sequence[CountSource]) -> DataFrame:
    """Compute the change in record count from the resident's previous window, per `SLOT`, `_tally` and `_value`.

    The `_change` values are additive across batches of records.
    """
    spec_ids = {spec.name: spec.name for source in sources for spec in source.tallies}
    grouped_deltas = _compute_record_deltas(
        grid.locate(_explode_spans(grid, sources, spec_ids))
    ).groupBy(*SLOT, "_tally", "_value")
    return grouped_deltas.agg(*named(_change="sum(_change)")).filter("_change != 0")


def build_count_rows(
    sources: Sequence[CountSource],
    at: WindowGrid | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per record and matching spec, at any time or `at` a single point in time, with the `keep` columns.

    Streaming sources are supported: rows from separate batches can be merged and summed together.
    """
    if at is not None and not at.is_single_moment:
        raise ValueError(
            "counting per resident needs a grid whose windows all start at the same moment"
        )
    spec_ids = {spec.name: spec.name for source in sources for spec in source.tallies}
    return union_all(
        _matches(source, spec_ids, at, "1L AS _records", *keep) for source in sources
    )


def merge_count_rows(count_rows: DataFrame) -> DataFrame:
    """Aggregate to one row per resident, spec and distinct value, dropping counts that sum to zero."""
    merged_df = count_rows.groupBy("resident_id", "_tally", "_value").agg(
        *named(_records="sum(_records)")
    )
    return merged_df.filter("_records != 0")


def count_by_resident(
    residents: DataFrame, count_rows: DataFrame, specs: Sequence[CountSpec]
) -> DataFrame:
    """Add each spec's total to `residents` from the output of `build_count_rows`, defaulting to 0."""
    sum_exprs = {
        spec.name: f"sum({'1L' if spec.distinct else '_records'}) FILTER (WHERE {equals('_tally', spec.name)})"
        for spec in specs
    }
    totals_df = (
        merge_count_rows(count_rows).groupBy("resident_id").agg(*named(**sum_exprs))
    )
    return residents.join(totals_df, "resident_id", "left").selectExpr(
        *residents.columns, *(f"coalesce({name}, 0L) AS {name}" for name in sum_exprs)
    )


def _running_sum_expr(
    grid: WindowGrid, delta: str, per: Sequence[str] = (), order: str = "_index"
) -> str:
    """Build SQL for the running sum of `delta` over a resident's windows, up to and including the current one."""
    if grid.is_single_moment:
        return delta
    partition_cols = ", ".join(["resident_id", "_origin", *per])
    return f"sum({delta}) OVER (PARTITION BY {partition_cols} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"


def _compute_net_deltas(
    grid: WindowGrid, sources: Sequence[CountSource], spec_ids: Mapping[str, int]
) -> DataFrame:
    """Compute the net change in each count from the resident's previous window."""

    def sum_record_deltas(located_df: DataFrame) -> DataFrame:
        return _sum_deltas(_compute_record_deltas(located_df))

    def sum_distinct_deltas(located_df: DataFrame) -> DataFrame:
        return _sum_deltas(
            _compute_distinct_deltas(grid, _compute_record_deltas(located_df))
        )

    aggregations = (_filter_sources(sources, distinct=False), sum_record_deltas), (
        _filter_sources(sources, distinct=True),
        sum_distinct_deltas,
    )
    return union_all(
        grid.summarise(_explode_spans(grid, subset, spec_ids), agg_fn)
        for subset, agg_fn in aggregations
        if subset
    )


def _sum_deltas(deltas_df: DataFrame) -> DataFrame:
    return (
        deltas_df.groupBy(*SLOT, "_tally")
        .agg(*named(_change="sum(_change)"))
        .filter("_change != 0")
    )


def _filter_sources(
    sources: Sequence[CountSource], distinct: bool
) -> list[CountSource]:
    filtered_sources = (
        CountSource(
            source.records,
            [spec for spec in source.tallies if bool(spec.distinct) == distinct],
        )
        for source in sources
    )
    return [source for source in filtered_sources if source.tallies]


def _explode_spans(
    grid: WindowGrid, sources: Sequence[CountSource], spec_ids: Mapping[str, int | str]
) -> DataFrame:
    """Return one row per record and matching spec, with that spec's `_since` and `_until` bounds."""
    span_dfs = []
    for source in sources:
        since = _case_by_count_spec(
            {spec_ids[spec.name]: grid.since(spec.span) for spec in source.tallies}
        )
        until = _case_by_count_spec(
            {spec_ids[spec.name]: grid.until(spec.span) for spec in source.tallies}
        )
        span_dfs.append(
            _matches(source, spec_ids, grid, f"{since} AS _since", f"{until} AS _until")
        )
    return union_all(span_dfs)


def _compute_record_deltas(located_df: DataFrame) -> DataFrame:
    """Emit +1 at the first window a record applies to, and -1 after the last unless the run ends there."""
    deltas_expr = "inline(array(struct(_from AS _index, 1L AS _change), struct(_to AS _index, -1L AS _change)))"
    return (
        located_df.selectExpr(
            "resident_id", "_origin", "_tally", "_value", "_end", deltas_expr
        )
        .filter("_index < _end")
        .drop("_end")
    )


def _compute_distinct_deltas(
    grid: WindowGrid, record_deltas_df: DataFrame
) -> DataFrame:
    """Emit +1 when a value's record count becomes positive and -1 when it returns to zero."""
    return (
        record_deltas_df.groupBy(*SLOT, "_tally", "_value")
        .agg(*named(_net="sum(_change)"))
        .filter("_net != 0")
        .selectExpr(
            "*", f"{_running_sum_expr(grid, '_net', per=('_tally', '_value'))} AS _held"
        )
        .selectExpr(
            *SLOT, "_tally", "bigint(_held > 0) - bigint(_held - _net > 0) AS _change"
        )
    )


def _matches(
    source: CountSource,
    spec_ids: Mapping[str, int | str],
    grid: WindowGrid | None,
    *columns: str,
) -> DataFrame:
    """Return one row per record and matching spec, with the spec ID as `_tally`, its `_value`, and `columns`."""
    time_filters = {
        spec: grid.reaches(spec.span) if grid else "true" for spec in source.tallies
    }
    matched_ids = ", ".join(
        f"if(({spec.where}) AND {time_filters[spec]}, {literal(spec_ids[spec.name])}, NULL)"
        for spec in source.tallies
    )
    value = _case_by_count_spec(
        {
            spec_ids[spec.name]: f"string({spec.distinct or 'NULL'})"
            for spec in source.tallies
        }
    )
    matches_any_spec = any_of(spec.where for spec in source.tallies)
    return (
        source.records.filter(
            f"resident_id IS NOT NULL AND {matches_any_spec} AND {any_of(time_filters.values())}"
        )
        .selectExpr("*", f"explode(array({matched_ids})) AS _tally")
        .filter("_tally IS NOT NULL")
        .selectExpr("resident_id", "_tally", f"{value} AS _value", *columns)
    )


def _case_by_count_spec(exprs_by_id: Mapping[int | str, str]) -> str:
    """Build a CASE expression on `_tally`. Identical expressions share a branch to keep generated code small."""
    ids_by_expr = defaultdict(list)
    for spec_id, expr in exprs_by_id.items():
        ids_by_expr[expr].append(spec_id)
    *when_exprs, else_expr = ids_by_expr
    branches = " ".join(
        f"WHEN {is_in('_tally', ids_by_expr[expr])} THEN {expr}" for expr in when_exprs
    )
    return f"CASE {branches} ELSE {else_expr} END" if when_exprs else else_expr
