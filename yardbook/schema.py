"""Column names, file headers and the declared schema of every input table.

A *report* is one saleyard's sale on one day, and a *lot* is one price line of a report. A lot's
four string columns are its *labels* and its nine numeric columns are its *measures*.
"""

# Maps each lot column, in table order, to its header in report files and CSV exports.
HEADINGS = {
    "saleyard": "Saleyard",
    "report_date": "Report Date",
    "category": "Category",
    "weight_range": "Weight Range",
    "sale_prefix": "Sale Prefix",
    "head_count": "Head Count",
    "head_change": "Head Change",
    "min_lwt_ckg": "Min Lwt c/kg",
    "max_lwt_ckg": "Max Lwt c/kg",
    "avg_lwt_ckg": "Avg Lwt c/kg",
    "avg_lwt_change": "Avg Lwt Change",
    "min_price_head": "Min $/Head",
    "max_price_head": "Max $/Head",
    "avg_price_head": "Avg $/Head",
}

LOT_COLUMNS = tuple(HEADINGS)
REPORT_KEY = ("saleyard", "report_date")
STOCK_LABELS = ("category", "weight_range", "sale_prefix")
LABELS = ("saleyard", *STOCK_LABELS)
LINE_COLUMNS = tuple(name for name in LOT_COLUMNS if name not in REPORT_KEY)
MEASURES = tuple(name for name in LINE_COLUMNS if name not in LABELS)

LOTS = ", ".join(
    [
        "saleyard string",
        "report_date date",
        *(f"{name} string" for name in STOCK_LABELS),
        *(f"{name} double" for name in MEASURES),
    ]
)
DELIVERIES = "delivery_id bigint, file_name string, landed_at timestamp, content string"
TEXT_LINES = "line_no bigint, line_text string"
CATALOG = "pos bigint, saleyard string, raw_date string"
LEDGER = "seq bigint, saleyard string, raw_date string"
ATTEMPTS = (
    "attempt_id bigint, saleyard string, raw_date string, attempt_no int, "
    "attempted_at timestamp, outcome string, file_name string, message string"
)
REQUESTS = (
    "request_id bigint, user_name string, requested_at timestamp, window_days int, "
    "saleyards array<string>, categories array<string>, weight_ranges array<string>, "
    "sale_prefixes array<string>, focus_saleyard string, metrics array<string>, "
    "all_filters boolean"
)


def favourites_schema(num_slots: int = 5) -> str:
    """Return the wide favourites schema: one row per user, with ``num_slots`` ranked saleyards."""
    slot_fields = (f"favourite_{slot} string" for slot in range(1, num_slots + 1))
    return ", ".join(["line_no bigint", "user_name string", *slot_fields])
