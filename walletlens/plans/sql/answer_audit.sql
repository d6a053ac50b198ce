-- uses: claim_matches
SELECT note_id, heading, claim_type, claim_no, stated_value, of_anyone AS verified FROM claim_matches
WHERE kind = 'answers'
