SELECT * FROM token_records
QUALIFY row_number() OVER (
    PARTITION BY token_id, source_ip, node_name ORDER BY synced_at DESC NULLS LAST, id DESC) = 1
