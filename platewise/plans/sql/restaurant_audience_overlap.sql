SELECT * FROM audience_overlaps
