"""DataFrame operators: cleansing, keys, the star, merges, rankings, reports, checks and sketches."""
