SELECT * FROM consolidated WHERE InternetService IS NULL
