-- uses: report_selection
SELECT e.folder, coalesce(entity_name, e.folder) AS entity_name, chosen_file AS source_file,
       content_fiscal_year AS fiscal_year, year_detected AS fiscal_year_detected,
       CASE WHEN fiscal_year >= 2025 THEN 'current' WHEN fiscal_year < 2025 THEN 'stale' ELSE 'unknown' END
           AS data_vintage_flag,
       figures.currency AS currency, rate_to_zar AS fx_rate_to_zar,
       if(x.currency = 'ZAR', NULL, rate_date) AS fx_rate_date,
       figures.revenue AS revenue_millions,
       round_even(revenue_millions * rate_to_zar * 10, 0) / 10 AS revenue_zar_millions,
       figures.cost_of_sales AS cost_of_sales_millions,
       round_even(cost_of_sales_millions * rate_to_zar * 10, 0) / 10 AS cost_of_sales_zar_millions,
       figures.trade_receivables AS trade_receivables_millions,
       round_even(trade_receivables_millions * rate_to_zar * 10, 0) / 10 AS trade_receivables_zar_millions,
       figures.trade_payables AS trade_payables_millions,
       round_even(trade_payables_millions * rate_to_zar * 10, 0) / 10 AS trade_payables_zar_millions,
       figures.inventory AS inventory_millions,
       round_even(inventory_millions * rate_to_zar * 10, 0) / 10 AS inventory_zar_millions,
       flag AS file_selection_flag
FROM current_extracts e
LEFT JOIN company_registry ON canonical = e.folder
LEFT JOIN report_selection s ON s.folder = e.folder AND target_year IS NULL
LEFT JOIN fx_rates x ON x.currency = figures.currency
