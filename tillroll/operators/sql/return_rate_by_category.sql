SELECT division, gender, category,
       CAST(sum(CASE WHEN salesUnits > 0 THEN salesUnits ELSE 0 END) AS BIGINT) AS soldUnits,
       CAST(-sum(CASE WHEN salesUnits < 0 THEN salesUnits ELSE 0 END) AS BIGINT) AS returnedUnits,
       CASE WHEN sum(CASE WHEN salesUnits > 0 THEN salesUnits ELSE 0 END) = 0 THEN NULL
            ELSE -sum(CASE WHEN salesUnits < 0 THEN salesUnits ELSE 0 END)
                 / sum(CASE WHEN salesUnits > 0 THEN salesUnits ELSE 0 END) END AS returnRate
FROM matched
WHERE salesUnits IS NOT NULL
GROUP BY ALL
