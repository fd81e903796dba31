SELECT * FROM tl
