SELECT record_id, vwap, vstat AS vwap_status, vol AS volume, ostat AS volume_status FROM id_val
