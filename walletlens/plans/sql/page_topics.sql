WITH tagged AS (
    SELECT DISTINCT doc_path, page_no, concat_ws(', ',
        if(regexp_matches(t, 'foreign currency (risk|translation)|currency risk management'
                             || '|sensitivity to foreign currency|foreign exchange (gain|loss)|net foreign exchange'),
           'fx_exposure', NULL),
        if(regexp_matches(t, 'geographical segment|revenue by (geography|region|geographic)|segment(al)? information'),
           'geographic_foreign_revenue', NULL),
        if(regexp_matches(t, 'inventories|(net|movement in) working capital'), 'inventory_working_capital', NULL),
        if(regexp_matches(t, 'trade (and other )?(receivables|payables)'), 'receivables_payables', NULL),
        if(regexp_matches(t, 'cost of sales|revenue from contracts with customers|disaggregation of revenue'
                             || '|revenue by category'), 'revenue_cos_opex', NULL),
        if(regexp_matches(t, 'letters? of credit|documentary credit|trade finance facilit|import duties|export sales'),
           'trade_imports_exports', NULL)) AS topics
    FROM (SELECT *, lower(text) AS t FROM report_pages)
    WHERE regexp_matches(t, 'r[''’]?000|r million|rm($|[^\pL\pN\pM_])|note [0-9]|notes to the|for the year ended'
                            || '|consolidated statement')
)
SELECT * FROM tagged WHERE topics != ''
