SELECT week,
       max(value) FILTER (weight_range = '0-200') AS band_0_200,
       max(value) FILTER (weight_range = '200-280') AS band_200_280,
       max(value) FILTER (weight_range = '280-330') AS band_280_330,
       max(value) FILTER (weight_range = '330-400') AS band_330_400,
       max(value) FILTER (weight_range = '400-520') AS band_400_520,
       max(value) FILTER (weight_range = '520-750') AS band_520_750,
       max(value) FILTER (weight_range = '750-1000') AS band_750_1000,
       max(value) FILTER (weight_range = '1000+') AS band_1000_plus,
       max(value) FILTER (weight_range = 'nan') AS band_nan
FROM ${weekly_trend}
WHERE metric = 'avg_price_per_head'
  AND weight_range IN ('0-200', '200-280', '280-330', '330-400', '400-520', '520-750', '750-1000',
                       '1000+', 'nan')
GROUP BY week
