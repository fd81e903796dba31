SELECT * FROM co
