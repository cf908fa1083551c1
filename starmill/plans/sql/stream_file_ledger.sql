-- uses: tracked_ledger
SELECT * FROM tracked_ledger
