"""Trace a selection back to its source reports and history rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardbook.functions.dates import DISPLAY_DATE
from yardbook.operators.joins import join_on
from yardbook.operators.lots import clean_lots
from yardbook.operators.selection import Selection, select_lots
from yardbook.schema import REPORT_KEY
from yardbook.storage import materialize


def reports_used(selected_lots: DataFrame) -> DataFrame:
    """Per saleyard, the dates of its selected lots as text: ``9 April 2025, 10 April 2025``.

    The set collected for a saleyard holds at most one value per calendar day.
    """
    dates = F.sort_array(F.collect_set("report_date"))
    formatted = F.array_join(
        F.transform(dates, lambda day: F.date_format(day, DISPLAY_DATE)), ", "
    )
    reports = selected_lots.select(*REPORT_KEY).dropna().distinct()
    return reports.groupBy("saleyard").agg(formatted.alias("report_dates"))


def export_rows(
    lots: DataFrame, selection: Selection, all_filters: bool = False
) -> DataFrame:
    """Return the cleaned lots to export for a selection.

    With ``all_filters``, return only the selected lots. Otherwise, return all lots whose date and
    saleyard each occur among the selected ones. The two filters are independent, so a report
    without any selected lot can be exported.
    """
    selected_lots = select_lots(lots, selection)
    if all_filters:
        return selected_lots
    # Get both sets of values in one scan: each row has a saleyard or a date, with the other null.
    key_values = materialize(
        selected_lots.groupingSets([[name] for name in REPORT_KEY], *REPORT_KEY)
        .count()
        .drop("count")
    )
    export_df = clean_lots(lots.filter(selection.in_window() & selection.may_match()))
    for name in REPORT_KEY:
        export_df = join_on(
            export_df, key_values.select(name).dropna(), [name], "left_semi"
        )
    return export_df
