-- Both feeds, stacked by column name.
SELECT 1 AS feed, * FROM retail_data1
UNION ALL BY NAME
SELECT 2 AS feed, * FROM retail_data2
