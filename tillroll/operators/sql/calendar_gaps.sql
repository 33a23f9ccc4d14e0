SELECT k AS datekey
FROM (SELECT unnest(generate_series(min(datekey), max(datekey))) AS k FROM calendar_days)
WHERE k IS NOT NULL AND k NOT IN (SELECT datekey FROM calendar_days WHERE datekey IS NOT NULL)
