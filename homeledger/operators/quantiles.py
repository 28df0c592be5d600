"""Exact medians and percentiles for groups of any size.

Spark's exact ``percentile`` collects an entire group in one task. Here a task collects only the
values strictly inside a bracket (a value interval) around the target rank and counts the rest. For a
small group the bracket is unbounded. For a large one, quantile sketches with a guaranteed rank error
narrow it until its values fit in a task. The sketches only choose the bracket, so the result is exact.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.functions.quoting import identifier
from homeledger.operators.joins import join_lookup, find_skewed_keys, lookup_table
from homeledger.runtime import Checkpoint, get_max_task_rows

GRID_STEPS = 200
SKETCH_ACCURACY = 2000

# A narrowed bracket spans at most two grid steps plus three rank errors on either side: 1.3% of the previous one.
NARROWING_FACTOR = 50

_LOWEST = "double('-inf')"
_HIGHEST = "double('inf')"


class Quantile(NamedTuple):
    """The value at position (n - 1) * fraction among a column's n sorted values, with linear interpolation."""

    column: str
    fraction: float


def median(column: str) -> Quantile:
    """Return the ``Quantile`` for the exact median of a double column."""
    return Quantile(column, 0.5)


class _Bracket(NamedTuple):
    """SQL builder for selecting and counting values of ``column`` relative to the bounds ``low`` and ``high``."""

    column: str
    low: str
    high: str

    @property
    def inside(self) -> str:
        return f"if({self.column} > {self.low} AND {self.column} < {self.high}, {self.column}, NULL)"

    def state(self, extra_fields: str) -> str:
        """Return SQL for an aggregate struct of the bounds, the counts needed to locate a rank, and ``extra_fields``."""
        return (
            f"struct(count({self.column}) AS n, count_if({self.column} <= {self.low}) AS under,"
            f" count_if({self.column} < {self.low}) AS too_low,"
            f" count_if({self.column} > {self.high} AND {self.high} < {_HIGHEST}) AS too_high,"
            f" max({self.low}) AS low, max({self.high}) AS high, {extra_fields})"
        )


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column | Quantile],
    max_group_size: int | None = None,
) -> DataFrame:
    """Group by ``keys`` and compute ``measures``, which may mix standard aggregates and exact quantiles.

    ``df`` is read more than once if it has large groups, so it should be checkpointed.
    ``max_group_size`` is a known upper bound on the row count of any group.
    """
    quantiles = list(
        dict.fromkeys(m for m in measures.values() if isinstance(m, Quantile))
    )
    skewed_keys = find_skewed_keys(df, keys, max_group_size)
    if skewed_keys is None:
        brackets = {
            quantile: _Bracket(quantile.column, _LOWEST, _HIGHEST)
            for quantile in quantiles
        }
    else:
        brackets = _stored_brackets(quantiles)
        df = join_lookup(df, narrow_bounds(df, keys, quantiles, skewed_keys), keys)

    state_cols = {
        bracket: f"_state_{index}" for index, bracket in enumerate(brackets.values())
    }
    standard_aggs = {
        name: measure
        for name, measure in measures.items()
        if not isinstance(measure, Quantile)
    }
    aggregated_df = df.groupBy(*keys).agg(
        *(measure.alias(name) for name, measure in standard_aggs.items()),
        *(
            F.expr(
                bracket.state(f"sort_array(collect_list({bracket.inside})) AS inside")
            ).alias(state_col)
            for bracket, state_col in state_cols.items()
        ),
    )

    def build_output_sql(name: str, measure: Column | Quantile) -> str:
        value = (
            identifier(name)
            if name in standard_aggs
            else _interpolation_sql(state_cols[brackets[measure]], measure.fraction)
        )
        return f"{value} AS {identifier(name)}"

    return aggregated_df.selectExpr(
        *keys, *(build_output_sql(name, measure) for name, measure in measures.items())
    )


def _rank_position_sql(state_col: str, fraction: float) -> str:
    return f"(({state_col}.n - 1) * {fraction!r}D)"


def _interpolation_sql(state_col: str, fraction: float) -> str:
    def value_at_rank(rank: str) -> str:
        bracket_value = (
            f"get({state_col}.inside, try_cast({rank} - {state_col}.under AS int))"
        )
        return f"if({rank} < {state_col}.under, {state_col}.low, coalesce({bracket_value}, {state_col}.high))"

    position = _rank_position_sql(state_col, fraction)
    lower = value_at_rank(f"floor({position})")
    upper = value_at_rank(f"ceil({position})")
    weight = f"({position} % 1)"
    interpolated = f"{lower} * (1 - {weight}) + {upper} * {weight}"
    return f"""
        CASE
            WHEN {state_col}.n = 0 THEN NULL
            WHEN {position} NOT BETWEEN {state_col}.too_low AND {state_col}.n - 1 - {state_col}.too_high
                THEN raise_error('A sketch missed its error bound, so a quantile would not be exact.')
            WHEN {lower} = {upper} THEN {lower}
            ELSE {interpolated}
        END
    """


def _stored_brackets(quantiles: Sequence[Quantile]) -> dict[Quantile, _Bracket]:
    return {
        quantile: _Bracket(
            quantile.column,
            f"coalesce(_low_{i}, {_LOWEST})",
            f"coalesce(_high_{i}, {_HIGHEST})",
        )
        for i, quantile in enumerate(quantiles)
    }


def narrow_bounds(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    skewed_keys: Checkpoint,
) -> Checkpoint:
    """Narrow the bounds around each quantile of each skewed group until the values between them fit in a task."""
    grid_sql = (
        f"array({', '.join(f'{step / GRID_STEPS}D' for step in range(GRID_STEPS + 1))})"
    )
    brackets = {
        quantile: _Bracket(quantile.column, _LOWEST, _HIGHEST) for quantile in quantiles
    }
    bounds = skewed_keys
    max_bracket_size = skewed_keys.frame.agg(F.max("group_rows")).first()[0]
    while max_bracket_size > get_max_task_rows(df.sparkSession):
        state_cols = {
            bracket: f"_state_{index}"
            for index, bracket in enumerate(brackets.values())
        }
        sketch_aggs = (
            F.expr(
                bracket.state(
                    f"count({bracket.inside}) AS size,"
                    f" approx_percentile({bracket.inside}, {grid_sql}, {SKETCH_ACCURACY}) AS grid"
                )
            ).alias(state_col)
            for bracket, state_col in state_cols.items()
        )
        sketches_df = (
            join_lookup(df, bounds, keys, "inner").groupBy(*keys).agg(*sketch_aggs)
        )
        bound_exprs = []
        for index, quantile in enumerate(quantiles):
            low, high = _grid_bounds(state_cols[brackets[quantile]], quantile.fraction)
            bound_exprs += [f"{low} AS _low_{index}", f"{high} AS _high_{index}"]
        bounds = lookup_table(sketches_df.selectExpr(*keys, *bound_exprs))
        brackets = _stored_brackets(quantiles)
        max_bracket_size //= NARROWING_FACTOR
    return bounds


def _grid_bounds(state_col: str, fraction: float) -> tuple[str, str]:
    """Return SQL for the grid values just below and above the target rank, with a margin of twice the sketch error."""
    rank = f"(floor({_rank_position_sql(state_col, fraction)}) - {state_col}.under)"
    error_margin = 2 * GRID_STEPS / SKETCH_ACCURACY

    def grid_position_sql(offset: int) -> str:
        return f"({rank} + {offset}) * {GRID_STEPS} / greatest({state_col}.size, 1)"

    lower_index = (
        f"least(floor({grid_position_sql(-1)} - {error_margin}), {GRID_STEPS})"
    )
    upper_index = f"greatest(ceil({grid_position_sql(3)} + {error_margin}), 0)"
    return (
        f"coalesce(get({state_col}.grid, try_cast({lower_index} AS int)), {state_col}.low)",
        f"coalesce(get({state_col}.grid, try_cast({upper_index} AS int)), {state_col}.high)",
    )
