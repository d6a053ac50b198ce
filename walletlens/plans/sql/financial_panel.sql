-- uses: latest_records, current_financials
SELECT entity_name, fiscal_year, canonical, source_file, currency, rate_to_zar AS fx_rate_to_zar,
       if(currency = 'ZAR', NULL, rate_date) AS fx_rate_date,
       revenue AS revenue_m, round_even(revenue * rate_to_zar * 10, 0) / 10 AS revenue_zar_m,
       cost_of_sales AS cost_of_sales_m, round_even(cost_of_sales * rate_to_zar * 10, 0) / 10 AS cost_of_sales_zar_m,
       operating_expenses AS operating_expenses_m,
       round_even(operating_expenses * rate_to_zar * 10, 0) / 10 AS operating_expenses_zar_m,
       trade_receivables AS trade_receivables_m,
       round_even(trade_receivables * rate_to_zar * 10, 0) / 10 AS trade_receivables_zar_m,
       trade_payables AS trade_payables_m,
       round_even(trade_payables * rate_to_zar * 10, 0) / 10 AS trade_payables_zar_m,
       inventory AS inventory_m, round_even(inventory * rate_to_zar * 10, 0) / 10 AS inventory_zar_m,
       fx_gains_losses AS fx_gains_losses_m,
       round_even(fx_gains_losses * rate_to_zar * 10, 0) / 10 AS fx_gains_losses_zar_m,
       foreign_revenue_pct, fiscal_year_end, false AS backfilled
FROM latest_records LEFT JOIN fx_rates USING (currency)
UNION ALL BY NAME
SELECT entity_name, 2025 AS fiscal_year, folder AS canonical, source_file, currency, fx_rate_to_zar, fx_rate_date,
       COLUMNS('(.*)_millions') AS '\1_m', true AS backfilled
FROM current_financials
WHERE folder IN (SELECT canonical FROM company_registry WHERE source_unchanged)
  AND entity_name NOT IN (SELECT entity_name FROM latest_records WHERE fiscal_year = 2025)
QUALIFY folder = min(folder) OVER (PARTITION BY entity_name)
