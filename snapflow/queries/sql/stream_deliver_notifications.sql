SELECT snapshot_id, segment_index, partition_id, scope_type, delay_s,
       if(delay_s <= 60, 'loaded', 'held') AS delivery_state,
       CASE WHEN delay_s = 0 THEN 1 WHEN delay_s <= 60 THEN 2 END AS delivery_turn,
       if(delay_s <= 60, record_count, 0) AS loaded_records
FROM processed_files
