-- The figures read from each excerpt, without their page references.
-- Its report library, like that of the statements it uses, is whatever the name report_pages stands for.
-- uses: report_selection, yearly_folders, marked_pages, statement_lines
WITH chosen AS (
    SELECT doc_path, target_year, lower(folder) AS canonical FROM report_selection WHERE target_year IS NULL
    UNION ALL SELECT doc_path, target_year, canonical FROM yearly_folders WHERE canonical IS NOT NULL
), excerpted AS (
    FROM marked_pages JOIN chosen USING (doc_path)
    QUALIFY is_relevant OR target_year IS NOT NULL AND count(*) FILTER (is_relevant) OVER (PARTITION BY doc_path) < 15
), counted AS (
    SELECT *, CASE WHEN caption IN ('revenue', 'turnover') THEN 'revenue'
                   WHEN caption IN ('cost of sales', 'cost of revenue') THEN 'cost'
                   WHEN caption IN ('operating expenses', 'operating costs') THEN 'expenses'
                   WHEN caption LIKE 'trade%receivables' THEN 'receivables'
                   WHEN caption LIKE 'trade%payables' THEN 'payables'
                   WHEN caption IN ('inventory', 'inventories') THEN 'inventory'
                   WHEN caption LIKE 'foreign exchange%' OR caption LIKE 'net foreign exchange%' THEN 'exchange'
                   WHEN caption IN ('foreign revenue', 'international revenue') THEN 'foreign' END AS figure
    FROM statement_lines SEMI JOIN excerpted USING (doc_path, page_no)
    QUALIFY (fiscal_year, currency)
        = first_value((fiscal_year, currency)) OVER (PARTITION BY doc_path ORDER BY fiscal_year DESC, page_no)
), first_pages AS (
    FROM counted QUALIFY page_no = min(page_no) OVER (PARTITION BY doc_path, figure)
), figures AS (
    SELECT doc_path, fiscal_year, currency, figure, page_no,
           if(figure IN ('receivables', 'payables', 'inventory'), if(count(value_m) = count(*), sum(value_m), NULL),
              list(value_m ORDER BY line_no)[1]) AS amount
    FROM first_pages GROUP BY doc_path, fiscal_year, currency, figure, page_no
), readings AS (
    SELECT doc_path, fiscal_year, currency, min(page_no) AS page_no,
           map_from_entries(list((figure, amount)) FILTER (figure IS NOT NULL)) AS stated
    FROM figures GROUP BY ALL
), periods AS (
    SELECT DISTINCT doc_path, page_no, try_strptime(regexp_extract(regexp_replace(lower(text), '[\s\pZ]+', ' ', 'g'),
               'ended ([0-9]{1,2} [a-z]+ [0-9]{4})', 1), '%d %B %Y') AS period_end
    FROM filing_pages
)
SELECT doc_path, target_year, canonical, fiscal_year, currency, stated['revenue'] AS revenue,
       abs(stated['cost']) AS cost_of_sales, abs(stated['expenses']) AS operating_expenses,
       stated['receivables'] AS trade_receivables, stated['payables'] AS trade_payables,
       stated['inventory'] AS inventory, stated['foreign'] / nullif(revenue, 0) * 100 AS foreign_revenue_pct,
       stated['exchange'] AS fx_gains_losses, strftime(period_end, '%-d %B %Y') AS fiscal_year_end
FROM chosen LEFT JOIN readings USING (doc_path) LEFT JOIN periods USING (doc_path, page_no)
