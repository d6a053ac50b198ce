-- uses: client_benchmarks, financial_panel
SELECT entity_name, fact, if(fact LIKE '%share_pct%', 'percent', 'rand_zar_m') AS claim_type, fact_value
FROM (SELECT entity_name, COLUMNS('share_pct|zar_m') FROM client_benchmarks)
UNPIVOT (fact_value FOR fact IN (COLUMNS('share_pct|zar_m')))
UNION ALL
SELECT entity_name, 'foreign_revenue_pct', 'percent', foreign_revenue_pct
FROM financial_panel WHERE fiscal_year = 2025 AND foreign_revenue_pct IS NOT NULL
