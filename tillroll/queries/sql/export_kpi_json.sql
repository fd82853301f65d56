-- uses: kpi_values
SELECT kpi, label, kpi_position,
       row_number() OVER (PARTITION BY kpi ORDER BY rank, label)::INT AS entry_position, value
FROM kpi_values
