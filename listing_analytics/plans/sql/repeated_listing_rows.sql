SELECT id, COUNT(*) AS row_count FROM advertisement GROUP BY id HAVING COUNT(*) >= 2
