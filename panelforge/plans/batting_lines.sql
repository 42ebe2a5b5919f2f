SELECT * FROM batting_loaded
