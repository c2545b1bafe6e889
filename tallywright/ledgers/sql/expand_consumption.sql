SELECT * FROM consumption
