"""Importing, exporting, compacting and auditing the price history in ``lots``."""

from pyspark.sql import DataFrame, SparkSession

from yardbook.jobs import maintenance
from yardbook.operators import copies, history_checks, renames
from yardbook.operators.history_lines import history_lots, parse_history_lines
from yardbook.operators.lots import priced_lots
from yardbook.operators.names import match_saleyard_names, rename_saleyards
from yardbook.operators.selection import Selection, select_lots
from yardbook.operators.series import weekly_prices
from yardbook.plans import AS_OF
from yardbook.sources.history import History
from yardbook.sources.tables import read_table, table_path
from yardbook.storage import scratch_folder


def import_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the CSV copy of the history as typed lots and return them with their line numbers."""
    source_path = table_path(data_dir, "combined_lines")
    output_dir = scratch_folder(spark, "import")
    return maintenance.import_history_csv(
        spark, source_path, f"{output_dir}/history", output_dir
    )


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history as CSV and return the lots read back from the files."""
    output_dir = scratch_folder(spark, "csv")
    return maintenance.export_history_csv(
        spark, table_path(data_dir, "lots"), output_dir
    )


def history_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the history into one output per category, and count the lots and heads in each."""
    output_dir = scratch_folder(spark, "by-category")
    return maintenance.split_by_category(
        spark, table_path(data_dir, "lots"), output_dir
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the history by month, and report the rows removed per month."""
    history_path = scratch_folder(spark, "history")
    return maintenance.compact_history(
        spark, table_path(data_dir, "lots"), history_path
    )


def reconcile_history_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the CSV copy matches the typed history for each report."""
    csv_lots = history_lots(
        parse_history_lines(read_table(spark, data_dir, "combined_lines"))
    )
    return history_checks.reconcile_copies(
        csv_lots, read_table(spark, data_dir, "lots")
    )


def merge_history_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the typed history and its CSV copy into one deduplicated history table."""
    history_path = scratch_folder(spark, "history")
    output_dir = scratch_folder(spark, "import")
    maintenance.import_lots(spark, table_path(data_dir, "lots"), history_path)
    maintenance.import_history_csv(
        spark, table_path(data_dir, "combined_lines"), history_path, output_dir
    )
    return History(spark, history_path).read()


def lot_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each saleyard for duplicate, undated, unlabelled, unpriced and inconsistent lots."""
    return history_checks.quality_audit(read_table(spark, data_dir, "lots"))


def unpriced_head_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the downward bias from unpriced heads in each 180-day market average."""
    selected_lots = select_lots(
        read_table(spark, data_dir, "lots"), Selection(AS_OF, 180)
    )
    return history_checks.unpriced_head_bias(selected_lots)


def sale_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each saleyard's usual sale schedule."""
    return history_checks.sale_gaps(read_table(spark, data_dir, "lots"))


def copied_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports duplicated across saleyards with the same date and content."""
    return copies.copied_reports(read_table(spark, data_dir, "lots"))


def near_copied_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate pairs of same-day reports that share at least 80% of their lines."""
    return copies.near_copied_reports(read_table(spark, data_dir, "lots"))


def _matched_names(lots: DataFrame, data_dir: str) -> DataFrame:
    table_names = ("download_ledger", "favourites")
    tables = (read_table(lots.sparkSession, data_dir, name) for name in table_names)
    return match_saleyard_names(lots, *tables)


def _read_combined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lots").union(
        read_table(spark, data_dir, "regional_lots")
    )


def match_renamed_saleyards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each name in the history, ledger and favourites to its canonical saleyard."""
    return _matched_names(read_table(spark, data_dir, "lots"), data_dir)


def saleyard_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect saleyard renames and their dates across the main and regional histories."""
    return renames.saleyard_renames(_read_combined_history(spark, data_dir))


def matched_saleyard_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly prices per canonical saleyard and category across both histories."""
    lots = _read_combined_history(spark, data_dir)
    canonical_lots = rename_saleyards(lots, _matched_names(lots, data_dir))
    return weekly_prices(priced_lots(canonical_lots), ["saleyard", "category"])
