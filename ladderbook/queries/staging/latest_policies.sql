SELECT * FROM $stage_policies
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY created_at DESC) = 1
