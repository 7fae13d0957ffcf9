SELECT user_name, place, msg, creation_time,
       arg_min(source, list_position(['archive', 'folder', 'topic'], source)) AS first_source
FROM all_posts
WHERE source <> 'skewed' AND coalesce(user_name, place, msg, creation_time) IS NOT NULL
GROUP BY ALL
