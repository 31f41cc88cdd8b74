WITH lost AS (
    SELECT arg_min(entry.saleyard, seq) AS saleyard, entry.report_date,
           replace(traced.saleyard, ' ', '_') AS stem
    FROM ${reconcile_ledger} traced
    JOIN ${ledger_entries} entry
      ON entry.report_date = traced.report_date
     AND trim(replace(entry.saleyard, '_', ' '), ${white_space}) = traced.saleyard
    WHERE status = 'lost'
    GROUP BY entry.report_date, traced.saleyard),
spelt AS (
    SELECT *, unnest([strftime(report_date, '%d-%m-%Y'), strftime(report_date, '%-d-%m-%Y'),
                      strftime(report_date, '%d-%-m-%Y'), strftime(report_date, '%-d-%-m-%Y')])
        AS day
    FROM lost),
landed AS (
    SELECT *, replace(ltrim(replace(file_name, '_', ' '), ${white_space}), ' ', '_') AS name
    FROM ${triage_report_files} JOIN report_files USING (delivery_id, file_name))
SELECT spelt.saleyard, spelt.report_date,
       replace(spelt.saleyard, ' ', '_') || strftime(spelt.report_date, '_%d-%m-%Y.csv')
           AS file_name,
       coalesce(last(status ORDER BY landed_at, delivery_id) FILTER (status IS NOT NULL),
                'never_landed') AS cause
FROM spelt LEFT JOIN landed ON starts_with(name, stem || '_' || day)
GROUP BY spelt.saleyard, spelt.report_date
