SELECT DISTINCT Name AS term FROM stop_terms WHERE Name IS NOT NULL
