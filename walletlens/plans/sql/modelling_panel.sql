-- uses: financial_panel
SELECT * EXCLUDE (source_file, fiscal_year_end) FROM financial_panel
