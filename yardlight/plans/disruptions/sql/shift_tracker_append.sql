-- The readable rows of the balanced shift reports.
-- uses: shift_balance_gate
SELECT * EXCLUDE (well_formed)
FROM shift_entries
WHERE value IS NOT NULL AND file_id IN (SELECT file_id FROM shift_balance_gate WHERE outcome = 'balanced')
