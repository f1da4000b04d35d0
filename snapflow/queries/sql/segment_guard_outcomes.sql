SELECT message_id, snapshot_id, if(is_valid, segment_index, NULL) AS segment_index, outcome FROM guarded_segments
