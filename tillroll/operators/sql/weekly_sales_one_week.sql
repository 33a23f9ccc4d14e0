SELECT * FROM report WHERE weekNumber = 1
