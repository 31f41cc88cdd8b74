SELECT saleyard, report_date, bool_and(attempted) AS is_new
FROM (SELECT saleyard, report_date, false AS attempted FROM ${ledger_entries} WHERE named
      UNION
      SELECT saleyard, report_date, true FROM ${attempt_entries} WHERE named AND outcome = 'saved')
GROUP BY ALL
