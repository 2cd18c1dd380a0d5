SELECT * FROM $silver WHERE lat BETWEEN -55 AND 13 AND lon BETWEEN -85 AND -65
