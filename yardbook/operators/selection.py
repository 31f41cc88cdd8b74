"""Dashboard selections: a trailing date window and four label filters."""

import dataclasses
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardbook.functions.text import MISSING_LABEL
from yardbook.operators.lots import clean_lots
from yardbook.schema import LABELS

# Available trailing windows, in days. The first is the default.
WINDOWS = (7, 30, 60, 90, 180)

# Maps each label to the name of its filter list, in cascading filter order.
LABEL_LISTS = {
    "saleyard": "saleyards",
    "category": "categories",
    "weight_range": "weight_ranges",
    "sale_prefix": "sale_prefixes",
}


def _contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Match any substring using a balanced OR tree, as a long chain overflows the planner's stack."""
    mid = len(substrings) // 2
    if not mid:
        return text.contains(substrings[0])
    return _contains_any(text, substrings[:mid]) | _contains_any(text, substrings[mid:])


@dataclasses.dataclass(frozen=True)
class Selection:
    """Filters for the last ``window_days`` before ``as_of`` and for labels. Empty lists match all.

    The day exactly ``window_days`` ago is excluded. There is no upper bound, so a report dated
    after ``as_of`` is included.
    """

    as_of: date = dataclasses.field(default_factory=date.today)
    window_days: int = WINDOWS[0]
    saleyards: Sequence[str] = ()
    categories: Sequence[str] = ()
    weight_ranges: Sequence[str] = ()
    sale_prefixes: Sequence[str] = ()

    @property
    def first_day(self) -> date:
        """The earliest day inside the window."""
        return self.as_of - timedelta(days=self.window_days - 1)

    def in_window(self) -> Column:
        """Check whether a lot falls within the date window. Undated lots are excluded."""
        return F.col("report_date") >= self.first_day

    def matches(self, labels: Iterable[str] = LABELS) -> Column:
        """Check whether a cleaned lot matches the filters for the given labels."""
        predicate = F.lit(True)
        for label in labels:
            if filter_values := getattr(self, LABEL_LISTS[label]):
                predicate &= F.col(label).isin(list(filter_values))
        return predicate

    def may_match(self) -> Column:
        """Return a coarse filter on the raw saleyard that, unlike ``matches``, can be pushed down.

        Parquet can then skip row groups whose dictionary has no name containing a selected one.
        """
        if not self.saleyards or MISSING_LABEL in self.saleyards:
            return F.lit(True)
        return _contains_any(F.col("saleyard"), self.saleyards)

    def at(self, *saleyards: str) -> Self:
        """Return a copy with the given saleyards, e.g. when a user clicks a favourite."""
        return dataclasses.replace(self, saleyards=saleyards)


def filter_by_labels(lots: DataFrame, selection: Selection) -> DataFrame:
    """Return the cleaned lots that match a selection's four label filters, regardless of date."""
    return clean_lots(lots.filter(selection.may_match())).filter(selection.matches())


def select_lots(lots: DataFrame, selection: Selection) -> DataFrame:
    """Return the cleaned lots that match a selection's date window and label filters."""
    return filter_by_labels(lots.filter(selection.in_window()), selection)
