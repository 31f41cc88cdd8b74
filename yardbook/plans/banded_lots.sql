-- Every weighted lot twice: under its own band, and under the total row.
SELECT *, weight_range AS band, false AS is_total FROM ${weighted_lots}
UNION ALL
SELECT *, 'Grand Total', true FROM ${weighted_lots}
