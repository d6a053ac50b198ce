-- Every spend row beside the published figures from which its wallet is sized.
-- uses: pillar_spend_wide, current_financials, financial_panel
SELECT *
FROM pillar_spend_wide
LEFT JOIN (FROM current_financials QUALIFY folder = min(folder) OVER (PARTITION BY entity_name)) USING (entity_name)
LEFT JOIN (SELECT entity_name, foreign_revenue_pct FROM financial_panel WHERE fiscal_year = 2025) USING (entity_name)
