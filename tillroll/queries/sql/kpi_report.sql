-- uses: kpi_values
SELECT kpi, label, value, rank FROM kpi_values
