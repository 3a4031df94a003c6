"""Silver and gold layers: clean the four feeds and model them as a star schema."""
