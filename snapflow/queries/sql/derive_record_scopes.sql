SELECT record_id, tenant, scope_type, scope_id, scope_type IS NOT NULL AS is_valid FROM scoped_records
