"""Window calculations over groups that may be too long for one task.

`Window.partitionBy(series)` sorts each series in a single task, and one tick feed can be a third of
the table. Here a long group is cut into consecutive *slices* at sampled rows, and windows run per
slice. Results stay exact, because each slice is given what it needs from the others:

* for a frame of nearby rows, copies of the few rows across its borders;
* for a running or overall aggregate, one precomputed value that stands for the other slices.

Short groups are one slice. When no group is long, the plan is just the plain window. Before a
second window, the long groups are split off and materialized, so that what their slices need from
each other is read instead of being computed again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewright.model import SERIES_COLUMNS
from ratewright.operators.relational import block_filter_pushdown
from ratewright.sizing import get_slice_rows
from ratewright.sources.folders import materialize

# Slices grow rather than multiply beyond this number. The cuts are counted against it before use,
# and that bounds both things broadcast here: the cuts, and one row of totals per slice.
MAX_SLICES = 100_000
_SAMPLES_PER_SLICE = 32
_SPLIT_THRESHOLD_SLICES = 4
_MAX_NAMED_GROUPS = 100

_GROUP = "_group"
_BOUNDARIES = "_cuts"
_IS_SPLIT = "_is_cut"
_REPEATS = "_repeats"
_SLICE = "_slice"
_IS_OVERLAP = "_borrowed"
_CARRY = "_carry"
_COPY = "_copy"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be combined. Nulls are skipped."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """The sum of a value over some rows of a group."""
    return MergeableAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def max_of(value: Column | str) -> MergeableAggregate:
    """The greatest value over some rows of a group."""
    return MergeableAggregate(value, F.max, F.greatest)


def min_of(value: Column | str) -> MergeableAggregate:
    """The least value over some rows of a group."""
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """The rows of each group in order. Methods add columns; `to_frame` returns the result."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    reach: int
    max_rows: int
    largest_group: int
    in_cut_group: Column | None = None
    # The groups that were not cut, which `rows` includes until the cut ones are split off.
    uncut: DataFrame | None = None
    windows: int = 0

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str] = tuple(SERIES_COLUMNS),
        order: Sequence[str] = ("timestamp",),
        *,
        reach: int = 0,
        ties: bool = False,
        max_rows: int | None = None,
        largest_group: int | None = None,
    ) -> OrderedGroups:
        """Look for long groups and cut them. This counts and, if need be, samples `rows`.

        Args:
            rows: The rows to put in sequence.
            keys: The columns that identify a group.
            order: The columns that order a group, ascending.
            reach: The furthest that `nearby` will look, in rows.
            ties: Whether rows may be equal in `keys` and `order`; their order is then arbitrary.
            max_rows: An upper bound on the number of rows, if that is cheaper than counting.
            largest_group: An upper bound on the rows of one group, if one is known.
        """
        max_rows = rows.count() if max_rows is None else max_rows
        whole = cls(rows, keys, order, reach, max_rows, largest_group or max_rows)
        size = max(get_slice_rows(rows.sparkSession), whole.max_rows // MAX_SLICES)
        if whole.largest_group <= _SPLIT_THRESHOLD_SLICES * size:
            return whole
        cuts = materialize(whole._sample_cuts(size))
        all_cuts, most_cuts, cuts_repeat = cuts.agg(
            F.sum(F.size(_BOUNDARIES)), F.max(F.size(_BOUNDARIES)), F.bool_or(_REPEATS)
        ).first()
        if not all_cuts:
            return whole
        if all_cuts > 2 * MAX_SLICES:
            return cls.of(
                rows, keys, order, reach=reach, ties=ties, max_rows=2 * all_cuts * size
            )
        if ties and (reach or cuts_repeat):
            # A cut can only separate equal rows once each has an identity that survives a retry.
            named = materialize(rows.withColumn(_COPY, F.monotonically_increasing_id()))
            return cls.of(
                named, keys, [*order, _COPY], reach=reach, max_rows=whole.max_rows
            )
        return whole._cut_at(cuts.drop(_REPEATS), most_cuts)

    @property
    def is_sliced(self) -> bool:
        """Whether any group was cut."""
        return self.in_cut_group is not None

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns computed from the row alone."""
        uncut = self.uncut.withColumns(columns) if self.is_sliced else None
        return replace(self, rows=self.rows.withColumns(columns), uncut=uncut)

    def nearby(
        self,
        compute: Callable[[DataFrame, WindowSpec], DataFrame],
        *,
        before: int | None = None,
        after: int = 0,
    ) -> OrderedGroups:
        """Add columns that look at most `before` rows back and `after` rows ahead.

        `compute(rows, window)` adds them with ordinary window functions. `before` defaults to
        the whole reach.
        """
        before = self.reach if before is None else before
        if max(before, after) > self.reach:
            raise ValueError(
                f"these sequences were cut for a reach of {self.reach} rows"
            )
        if not self.is_sliced:
            return replace(self, rows=compute(self.rows, self._window()))
        ready = self._before_window()
        padded = ready.rows.withColumn(_IS_OVERLAP, F.lit(False))
        for count, step in ((before, 1), (after, -1)):
            if count:
                padded = padded.unionByName(ready._lend(count, step))
        own_rows = (
            compute(padded, self._window())
            .filter(~F.col(_IS_OVERLAP))
            .drop(_IS_OVERLAP)
        )
        return replace(ready, rows=own_rows, uncut=compute(self.uncut, self._window()))

    def running(self, **folds: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over the row and all earlier rows of its group."""
        return self._fold(folds, Window.currentRow)

    def earlier(self, **folds: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over all earlier rows of the group."""
        return self._fold(folds, -1)

    def later(self, **folds: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over all later rows of the group."""
        return self._fold(folds, -1, backwards=True)

    def overall(self, **folds: MergeableAggregate) -> OrderedGroups:
        """Add aggregates over the whole group."""
        return self._fold(folds, Window.unboundedFollowing)

    def numbered(self) -> OrderedGroups:
        """Add `position`, which counts each group's rows from 0."""
        counted = self.running(position=sum_of(F.lit(1)))
        return counted.with_columns(position=F.col("position") - 1)

    def to_frame(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._of_all(lambda rows: rows.drop(_IS_SPLIT, _SLICE, _COPY))

    def per_slice(self, by: Column, *aggregates: Column) -> DataFrame:
        """Aggregate each slice by a further key, which needs no shuffle after a window.

        The result has the keys, that further key, the aggregates, and whether the group `is_cut`.
        """
        grouped = self._of_all(
            lambda rows: rows.groupBy(*self._partition(), by).agg(*aggregates)
        )
        is_cut = F.col(_IS_SPLIT) if self.is_sliced else F.lit(False)
        return grouped.withColumn("is_cut", is_cut).drop(_IS_SPLIT, _SLICE)

    def _before_window(self) -> OrderedGroups:
        rows = (
            materialize(self.rows.filter(self.in_cut_group))
            if self.windows
            else self.rows
        )
        return replace(self, rows=rows, windows=self.windows + 1)

    def _of_all(self, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
        if self.windows > 1:
            return finish(self.uncut).unionByName(finish(self.rows))
        return finish(self.rows)

    def _sample_cuts(self, size: int) -> DataFrame:
        """Every n-th row of a sample, for the groups that have so many.

        Sampled rows are real rows, so each slice but a group's last holds at least `reach` rows
        and a frame never spans more than one border.
        """
        step = max(self.reach + 1, min(_SAMPLES_PER_SLICE, size))
        sample = self.rows.select(*self.keys, *self.order).sample(
            min(1.0, step / size), seed=0
        )
        place = F.struct(*self.order)
        in_order = self._window()
        marks = {
            _IS_SPLIT: F.row_number().over(in_order) % step == 0,
            _REPEATS: place.eqNullSafe(F.lag(place, step).over(in_order)),
        }
        return (
            sample.withColumns(marks)
            .filter(_IS_SPLIT)
            .groupBy(*self.keys)
            .agg(
                F.collect_list(place).alias(_BOUNDARIES),
                F.bool_or(_REPEATS).alias(_REPEATS),
            )
            .select(
                F.struct(*self.keys).alias(_GROUP),
                F.sort_array(_BOUNDARIES).alias(_BOUNDARIES),
                _REPEATS,
            )
        )

    def _cut_at(self, cuts: DataFrame, most_cuts: int) -> OrderedGroups:
        """Number each row's slice by a binary search of its group's cuts, one bit at a time."""
        rows = self.rows.join(
            F.broadcast(cuts), F.struct(*self.keys) == F.col(_GROUP), "left"
        )
        rows = rows.withColumns({_IS_SPLIT: F.isnotnull(_BOUNDARIES), _SLICE: F.lit(0)})
        for bit in reversed(range(most_cuts.bit_length())):
            further = F.col(_SLICE) + 2**bit
            reached = F.try_element_at(_BOUNDARIES, further) <= F.struct(*self.order)
            rows = rows.withColumn(
                _SLICE, F.when(reached, further).otherwise(F.col(_SLICE))
            )
        # Unless it is settled, the optimizer unfolds the search, which triples with every step.
        rows = block_filter_pushdown(rows.drop(_GROUP, _BOUNDARIES), _SLICE)
        uncut = rows.filter(~F.col(_IS_SPLIT))
        return replace(
            self, rows=rows, uncut=uncut, in_cut_group=self._cut_group_filter(cuts)
        )

    def _cut_group_filter(self, cuts: DataFrame) -> Column:
        """With few cut groups it also names their text keys, so that scans can skip the others."""
        condition = F.col(_IS_SPLIT)
        texts = [
            key for key, kind in self.rows.select(*self.keys).dtypes if kind == "string"
        ]
        groups = cuts.select(*(f"{_GROUP}.{key}" for key in texts)).take(
            _MAX_NAMED_GROUPS + 1
        )
        if len(groups) <= _MAX_NAMED_GROUPS:
            for key in texts:
                condition &= F.col(key).isin(
                    {group[key] for group in groups}
                ) | F.isnull(key)
        return condition

    def _partition(self) -> list[str]:
        return [*self.keys, _IS_SPLIT, _SLICE] if self.is_sliced else list(self.keys)

    def _window(self, backwards: bool = False) -> WindowSpec:
        direction = F.desc if backwards else F.asc
        return Window.partitionBy(self._partition()).orderBy(
            *map(direction, self.order)
        )

    def _lend(self, count: int, step: int) -> DataFrame:
        """Copies of each slice's last rows for the next slice, or first rows for the previous."""
        near_border = F.row_number().over(self._window(backwards=step > 0)) <= count
        return (
            self.rows.filter(self.in_cut_group)
            .withColumn(_IS_OVERLAP, near_border)
            .filter(_IS_OVERLAP)
            .withColumn(_SLICE, F.col(_SLICE) + step)
        )

    def _fold(
        self, folds: dict[str, MergeableAggregate], end: int, backwards: bool = False
    ) -> OrderedGroups:
        frame = self._window(backwards).rowsBetween(Window.unboundedPreceding, end)
        local = {
            name: fold.aggregate(fold.value).over(frame) for name, fold in folds.items()
        }
        if not self.is_sliced:
            return self.with_columns(**local)

        whole_group = end == Window.unboundedFollowing
        ready = self._before_window()
        carries = F.broadcast(ready._carries(folds, whole_group, backwards))

        def merged(name: str) -> Column:
            combine = F.coalesce if whole_group else folds[name].combine
            return combine(F.col(_CARRY)[name], local[name])

        rows = ready.rows.join(
            carries, F.struct(*self.keys, _SLICE) == F.col(_GROUP), "left"
        )
        rows = rows.withColumns({name: merged(name) for name in folds})
        return replace(
            ready, rows=rows.drop(_GROUP, _CARRY), uncut=self.uncut.withColumns(local)
        )

    def _carries(
        self, folds: dict[str, MergeableAggregate], whole_group: bool, backwards: bool
    ) -> DataFrame:
        """One row per slice, with the folds over the slices that come first or over all slices."""
        end = Window.unboundedFollowing if whole_group else -1
        slices = (
            Window.partitionBy(*self.keys)
            .orderBy(F.desc(_SLICE) if backwards else F.asc(_SLICE))
            .rowsBetween(Window.unboundedPreceding, end)
        )
        within = [
            fold.aggregate(fold.value).alias(name) for name, fold in folds.items()
        ]
        across = [
            fold.aggregate(name).over(slices).alias(name)
            for name, fold in folds.items()
        ]
        return (
            self.rows.filter(self.in_cut_group)
            .groupBy(*self.keys, _IS_SPLIT, _SLICE)
            .agg(*within)
            .select(
                F.struct(*self.keys, _SLICE).alias(_GROUP),
                F.struct(*across).alias(_CARRY),
            )
        )
