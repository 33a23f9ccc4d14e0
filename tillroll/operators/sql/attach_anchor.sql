SELECT dateId, datecalendarday, datecalendaryear, weeknumberofseason, first_date FROM reporting
