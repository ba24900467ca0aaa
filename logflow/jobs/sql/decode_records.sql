SELECT topic, partition_id, msg_offset, key_text, message FROM decoded_rows
