SELECT DISTINCT nationality, region FROM nationality_regions
