SELECT country, window_start, window_end, post_count FROM place_counts
