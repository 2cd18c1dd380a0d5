SELECT * FROM $silver
