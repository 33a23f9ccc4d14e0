SELECT division, gender, category, datecalendaryear, weekNumber,
       sum(CASE WHEN channel = 'Retail' THEN totalNetSales ELSE 0.0 END) AS netRetail,
       sum(CASE WHEN channel = 'Outlet' THEN totalNetSales ELSE 0.0 END) AS netOutlet,
       sum(CASE WHEN channel = 'Franchise' THEN totalNetSales ELSE 0.0 END) AS netFranchise,
       sum(CASE WHEN channel = 'Digital' THEN totalNetSales ELSE 0.0 END) AS netDigital,
       sum(CASE WHEN channel IS NULL OR channel NOT IN ('Retail', 'Outlet', 'Franchise', 'Digital')
                THEN totalNetSales ELSE 0.0 END) AS netOther
FROM report
GROUP BY ALL
