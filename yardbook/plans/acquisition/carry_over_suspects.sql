SELECT seq, saleyard, report_date, lag(seq) OVER logged AS previous_seq,
       lag(saleyard) OVER logged AS previous_saleyard
FROM ${ledger_entries}
WINDOW logged AS (ORDER BY seq)
QUALIFY named AND lag(named) OVER logged
    AND report_date = lag(report_date) OVER logged AND saleyard <> previous_saleyard
