SELECT dateId, datecalendarday, datecalendaryear, weeknumberofseason FROM reporting
