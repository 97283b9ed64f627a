SELECT DISTINCT * FROM web_hits
