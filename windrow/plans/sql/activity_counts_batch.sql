SELECT * FROM ({{activity_counts}})
