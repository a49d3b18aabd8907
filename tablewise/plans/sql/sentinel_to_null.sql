SELECT * REPLACE (CASE WHEN days_first_drawing = 365243 THEN NULL ELSE days_first_drawing END AS days_first_drawing, CASE WHEN days_first_due = 365243 THEN NULL ELSE days_first_due END AS days_first_due, CASE WHEN days_last_due_1st_version = 365243 THEN NULL ELSE days_last_due_1st_version END AS days_last_due_1st_version, CASE WHEN days_last_due = 365243 THEN NULL ELSE days_last_due END AS days_last_due, CASE WHEN days_termination = 365243 THEN NULL ELSE days_termination END AS days_termination) FROM prior_applications
