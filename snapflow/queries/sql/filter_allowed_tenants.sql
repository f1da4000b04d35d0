SELECT record_id, snapshot_id, home_tenant, has_list FROM judged_records WHERE is_allowed
