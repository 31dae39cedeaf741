if(birth_date <= @, year(@) - year(birth_date) - (strftime(@, '%m%d') < strftime(birth_date, '%m%d'))::INT, NULL)::INT
