-- uses: current_financials
WITH spread AS (
    SELECT *, unnest(['income_statement', 'trade_working_capital', 'fx_exposure']) AS category
    FROM current_financials JOIN current_extracts USING (folder)
), marked AS (
    SELECT *, category = 'income_statement' AS income, category = 'trade_working_capital' AS capital,
           category = 'fx_exposure' AS fx
    FROM spread
)
SELECT category, folder, entity_name, source_file, fiscal_year, fiscal_year_detected, data_vintage_flag, currency,
       fx_rate_to_zar, page_ref, file_selection_flag,
       if(income, revenue_zar_millions, NULL) AS revenue_zar_millions,
       if(income, revenue_millions, NULL) AS revenue_millions,
       if(income, revenue, NULL) AS revenue,
       if(income, cost_of_sales_zar_millions, NULL) AS cost_of_sales_zar_millions,
       if(income, cost_of_sales_millions, NULL) AS cost_of_sales_millions,
       if(income, cost_of_sales, NULL) AS cost_of_sales,
       if(NOT fx, trade_receivables_zar_millions, NULL) AS trade_receivables_zar_millions,
       if(NOT fx, trade_receivables_millions, NULL) AS trade_receivables_millions,
       if(NOT fx, trade_receivables, NULL) AS trade_receivables,
       if(income, trade_payables_zar_millions, NULL) AS trade_payables_zar_millions,
       if(income, trade_payables_millions, NULL) AS trade_payables_millions,
       if(income, trade_payables, NULL) AS trade_payables,
       if(capital, inventory_zar_millions, NULL) AS inventory_zar_millions,
       if(capital, inventory_millions, NULL) AS inventory_millions,
       if(capital, inventory, NULL) AS inventory,
       if(income, operating_expenses, NULL) AS operating_expenses,
       if(capital, imports_exports, NULL) AS imports_exports,
       if(capital, working_capital_notes, NULL) AS working_capital_notes,
       if(fx, foreign_revenue_pct, NULL) AS foreign_revenue_pct,
       if(fx, geographic_revenue_split, NULL) AS geographic_revenue_split,
       if(fx, fx_gains_losses, NULL) AS fx_gains_losses,
       if(fx, fx_exposure_notes, NULL) AS fx_exposure_notes,
       notes
FROM marked
