replace(replace(replace(url_pattern, '{date}', target_date::VARCHAR), '{market}', market), '{areas}', areas)
