-- uses: checked_rows
SELECT ledger, record_id, entity_id, date, amount_zar, reasons FROM checked_rows WHERE reasons != ''
