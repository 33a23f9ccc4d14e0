SELECT dateId, datecalendarday, datecalendaryear, weeknumberofseason, first_date,
       daysSinceStart, date, weekNumber
FROM reporting
WHERE weekNumber = 1
