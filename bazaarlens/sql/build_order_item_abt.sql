SELECT * FROM abt
