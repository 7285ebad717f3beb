SELECT DISTINCT person_id FROM watchlist
