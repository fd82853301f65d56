-- uses: kpi_values
SELECT measure, rank, label AS product_name, value FROM kpi_values WHERE rank IS NOT NULL
