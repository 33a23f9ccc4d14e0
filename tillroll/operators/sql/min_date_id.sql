SELECT min(datekey) AS minDateId FROM calendar_days
