SELECT record_partition, record_offset, user_name, place, msg, event_time, window_start FROM topic_posts
