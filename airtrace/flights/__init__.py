"""Aircraft trajectory analyses: legs, paths, encounters and networks."""
