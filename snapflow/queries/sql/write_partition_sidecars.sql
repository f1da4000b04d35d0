SELECT snapshot_id, partition_id, scope_type,
       format('{}/{}/{}/data_0_meta.json', snapshot_id, partition_id, scope_type) AS sidecar_path,
       group_no, delay_s, 'out0' AS account_name, 'derived' AS queue_name
FROM paced_groups
