SELECT * FROM $stage_claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY created_at DESC) = 1
