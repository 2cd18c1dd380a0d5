SELECT * FROM $gold
