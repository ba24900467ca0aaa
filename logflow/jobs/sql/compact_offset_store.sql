SELECT * FROM current_commits
UNION
SELECT * FROM commits WHERE committed_at >= TIMESTAMPTZ '2025-03-13 00:00:00+00'
