SELECT * FROM conversions
