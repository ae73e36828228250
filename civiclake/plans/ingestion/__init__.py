"""Jobs that land, validate and load data from the two APIs and staged files into the raw tables."""
