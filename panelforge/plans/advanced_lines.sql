SELECT * FROM advanced_loaded
